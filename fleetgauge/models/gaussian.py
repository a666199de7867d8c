"""A trivariate Gaussian, fitted in a single aggregation and evaluated as a column expression.

A model is a row with `training_rows`, and `mean_<axis>`, `sd_<axis>` and `corr_<axes>` for the
axes `a`, `b` and `c`. Together the last two define the sample covariance matrix.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

AXES = "abc"

_DETERMINANT = (
    "(1 + 2 * corr_ab * corr_ac * corr_bc"
    " - corr_ab * corr_ab - corr_ac * corr_ac - corr_bc * corr_bc)"
)
_MIN_DETERMINANT = 1e-6


def fit_gaussians(
    df: DataFrame, feature_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Fit one model per group. A constant feature has a standard deviation of exactly zero."""
    cols_by_axis = dict(zip(AXES, feature_cols, strict=True))
    agg_exprs = ["count(*) AS training_rows"]
    for axis, x in cols_by_axis.items():
        agg_exprs.append(f"avg({x}) AS mean_{axis}")
        agg_exprs.append(f"IF(min({x}) < max({x}), stddev_samp({x}), 0) AS sd_{axis}")
    for (x_axis, x), (y_axis, y) in combinations(cols_by_axis.items(), 2):
        correlation = (
            f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"
        )
        agg_exprs.append(f"{correlation} AS corr_{x_axis}{y_axis}")
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def is_invertible() -> Column:
    """Check whether a model's covariance matrix is invertible, so that distances are defined."""
    has_variance = " AND ".join(f"sd_{axis} > 0" for axis in AXES)
    return expr(f"{has_variance} AND nanvl({_DETERMINANT}, 0) >= {_MIN_DETERMINANT}")


def squared_distance(feature_cols: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance of a row's features from the model in that row."""
    a, b, c = (
        f"(({x} - mean_{axis}) / sd_{axis})" for axis, x in zip(AXES, feature_cols)
    )
    return expr(f"""(
            (1 - corr_bc * corr_bc) * {a} * {a}
            + (1 - corr_ac * corr_ac) * {b} * {b}
            + (1 - corr_ab * corr_ab) * {c} * {c}
            + 2 * (corr_ac * corr_bc - corr_ab) * {a} * {b}
            + 2 * (corr_ab * corr_bc - corr_ac) * {a} * {c}
            + 2 * (corr_ab * corr_ac - corr_bc) * {b} * {c}
        ) / {_DETERMINANT}""")
