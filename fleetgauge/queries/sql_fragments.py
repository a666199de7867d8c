"""DuckDB SQL fragments shared by the `..._SQL` statements of several modules."""

CURATED = (
    "(FROM readings WHERE NOT (isnan(sensor_a) OR isnan(sensor_b) OR isnan(sensor_c)))"
)
FINITE = "(FROM readings WHERE isfinite(sensor_a) AND isfinite(sensor_b) AND isfinite(sensor_c))"
HOUR_START = "(dt || ' ' || hour || ':00:00+00')::TIMESTAMPTZ"


def median_sql(expr: str, over_clause: str = "") -> str:
    """Build SQL for the exact median: the mean of the lower and upper middle values."""
    return f"(quantile_disc({expr}, 0.5) {over_clause} - quantile_disc(-{expr}, 0.5) {over_clause}) / 2"


def flagged_sql(score: str, threshold: str = "3.5") -> str:
    """Build a predicate matching non-NaN scores whose absolute value is at least `threshold`."""
    return f"(NOT isnan({score}) AND abs({score}) >= {threshold})"


def unpivot_sensors_sql(relation: str) -> str:
    """Unpivot to one row per reading and sensor. The `reading` ID distinguishes duplicate rows."""
    return f"""(
        SELECT *, unnest(['sensor_a', 'sensor_b', 'sensor_c']) AS metric,
            unnest([sensor_a, sensor_b, sensor_c]) AS value
        FROM (SELECT *, row_number() OVER () AS reading FROM {relation})
    )"""


def scores_sql(relation: str, partition_by: str = "dt, hour, device_id, metric") -> str:
    """Add `n`, `median`, `raw_mad`, `mad` and `robust_z` to `relation`, per window partition."""
    over_clause = f"OVER (PARTITION BY {partition_by})"
    return f"""(
        SELECT *,
            if(isfinite(median), {median_sql("abs(value - median)", over_clause)}, 'NaN') AS raw_mad,
            if(raw_mad = 0, 1e-9, raw_mad) AS mad,
            0.6745::DOUBLE * (value - median) / mad AS robust_z
        FROM (SELECT *, count(*) {over_clause} AS n, {median_sql("value", over_clause)} AS median FROM {relation})
    )"""


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, rounded half up to 2 decimal places."""
    return f"((20000 * {numerator} + {denominator}) // (2 * nullif({denominator}, 0)))::DOUBLE / 100"


FINITE_VALUES = unpivot_sensors_sql(f"(FROM {FINITE} WHERE device_id IS NOT NULL)")
FINITE_SCORES = scores_sql(FINITE_VALUES)
SCORES = scores_sql(
    unpivot_sensors_sql(f"(FROM {CURATED} WHERE device_id IS NOT NULL)")
)

ANOMALIES = f"""(
    SELECT timestamp, device_id, sensor_a, sensor_b, sensor_c, metric, median, mad, robust_z,
        dt, hour
    FROM {SCORES} WHERE {flagged_sql("robust_z")}
)"""

HOUR_FILES = r"""(
    SELECT *, path[15:24] AS dt, path[31:32] AS hour
    FROM raw_files
    WHERE regexp_matches(path, '^iot/ingest/dt=\d{4}-\d\d-\d\d/hour=([01]\d|2[0-3])/')
        AND try_cast(path[15:24] AS DATE) IS NOT NULL AND NOT ends_with(path, '/')
)"""
