"""An unsupervised, fleet-wide model of normal sensor values.

It requires no per-device history, so it can score devices that are new or report rarely.
"""

import sys
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log1p, percentile_approx

from fleetgauge.functions.robust import NORMAL_MAD
from fleetgauge.models.features import NORMAL, READING_KEYS, count_verdicts
from fleetgauge.models.gaussian import (
    AXES,
    fit_gaussians,
    is_invertible,
    squared_distance,
)
from fleetgauge.operators.cleaning import is_all_finite
from fleetgauge.schema import SENSORS
from fleetgauge.session import cached

FleetModel = Mapping[str, float]
"""Model parameters from one row of `gaussian.fit_gaussians`, keyed by column name."""

# Chi-squared quantile for 3 degrees of freedom: 97.5% of normal points fall within this threshold.
_INLIER_DISTANCE_SQ = 9.35
_REFITS = 2


def fit_fleet_model(readings: DataFrame) -> FleetModel:
    """Fit an outlier-robust multivariate Gaussian to the readings.

    The model is initialized from each sensor's quartiles, then refitted on the inliers from the
    previous iteration.
    """
    points = readings.filter(is_all_finite()).select(*SENSORS)
    quartiles = points.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75], 100) for name in SENSORS)
    )
    model = {"corr_ab": 0.0, "corr_ac": 0.0, "corr_bc": 0.0}
    for axis, sensor_quartiles in zip(AXES, quartiles.first()):
        q1, median, q3 = sensor_quartiles or (0.0, 0.0, 0.0)
        model[f"mean_{axis}"] = median
        model[f"sd_{axis}"] = (q3 - q1) / (2 * NORMAL_MAD) or 1.0

    for _ in range(_REFITS):
        inliers = _with_distance(points, model).filter(
            col("distance_sq") <= _INLIER_DISTANCE_SQ
        )
        refit = fit_gaussians(inliers, SENSORS, []).filter(is_invertible()).first()
        if refit is None:
            break
        model = {name: refit[name] for name in model}
    return model


def score_readings(readings: DataFrame, model: FleetModel) -> DataFrame:
    """Add an `outlier_score` to each finite reading. Scores are finite; higher is more anomalous."""
    distance = least(greatest("distance_sq", lit(0.0)), lit(sys.float_info.max))
    scored = _with_distance(readings.filter(is_all_finite()), model)
    return scored.withColumn("outlier_score", log1p(distance)).drop("distance_sq")


def compute_roc_auc(scored: DataFrame, reviews: DataFrame) -> float | None:
    """Return ROC AUC for reviewed faults versus normal readings, or None if a class is missing."""
    labelled = scored.join(count_verdicts(reviews), list(READING_KEYS)).select(
        "outlier_score",
        "weight",
        (col("verdict") != NORMAL).cast("double").alias("label"),
    )
    with cached(labelled):
        if labelled.select("label").distinct().count() < 2:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="outlier_score", weightCol="weight", numBins=0
        )
        return evaluator.evaluate(labelled)


def _with_distance(points: DataFrame, model: FleetModel) -> DataFrame:
    with_params = points.withColumns(
        {name: lit(value) for name, value in model.items()}
    )
    return with_params.withColumn("distance_sq", squared_distance(SENSORS)).drop(*model)
