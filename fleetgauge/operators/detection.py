"""Flag sensor values that are outliers relative to their group's median.

By default, readings are grouped by device and partition hour, regardless of event time. A reading
is included in its own baseline, duplicates are counted, and groups have no minimum size.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from fleetgauge.functions.robust import (
    DEFAULT_THRESHOLD,
    is_flagged,
    replace_zero_mad,
    robust_z,
)
from fleetgauge.operators.baselines import with_baselines
from fleetgauge.operators.cleaning import (
    drop_incomplete,
    drop_null_keys,
    require_columns,
)
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS

SCORE_COLUMNS = ("metric", "median", "mad", "robust_z")


def filter_scorable(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Keep readings with non-null grouping keys and no null or NaN sensor values."""
    require_columns(readings, [*keys, *metrics])
    return drop_null_keys(drop_incomplete(readings, metrics), keys)


def sensor_score(metric: str) -> Column:
    """Return one sensor's robust z-score for a row from `with_baselines`."""
    return robust_z(col(metric), col(f"{metric}_median"), col(f"{metric}_mad"))


def any_flagged(
    threshold: Column | float = DEFAULT_THRESHOLD, metrics: Sequence[str] = SENSORS
) -> Column:
    """Check whether a row from `with_baselines` is flagged on at least one sensor."""
    return reduce(
        or_, (is_flagged(sensor_score(metric), threshold) for metric in metrics)
    )


def unpivot_scores(baselined: DataFrame, metrics: Sequence[str] = SENSORS) -> DataFrame:
    """Unpivot each row with baselines to one row per sensor, with `value` and the score columns."""
    stack_args = ", ".join(
        f"'{name}', `{name}`, `{name}_median`, `{name}_mad`" for name in metrics
    )
    stacked = baselined.selectExpr(
        "*", f"stack({len(metrics)}, {stack_args}) AS (metric, value, median, mad)"
    )
    value = col("value")
    median = col("median")
    mad = col("mad")
    score = robust_z(value, median, mad)
    scored = stacked.withColumns({"mad": replace_zero_mad(mad), "robust_z": score})
    return scored.drop(
        *(f"{name}_{stat}" for name in metrics for stat in ("median", "mad"))
    )


def unpivot_flagged(
    baselined: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return the flagged rows of `unpivot_scores`, filtering before the unpivot to limit fan-out."""
    flagged = baselined.filter(any_flagged(threshold, metrics))
    return unpivot_scores(flagged, metrics).filter(
        is_flagged(col("robust_z"), threshold)
    )


def summarize_series(
    baselined: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Aggregate rows with baselines to `n`, `median`, `mad` and `anomaly_count` per series."""
    sensor_stats = (
        struct(
            lit(sensor).alias("metric"),
            count("*").alias("n"),
            F.max(f"{sensor}_median").alias("median"),
            F.max(f"{sensor}_mad").alias("mad"),
            count_if(is_flagged(sensor_score(sensor), threshold)).alias(
                "anomaly_count"
            ),
        )
        for sensor in SENSORS
    )
    groups = baselined.groupBy(*DEVICE_HOUR_KEYS).agg(
        array(*sensor_stats).alias("series")
    )
    return groups.select(*DEVICE_HOUR_KEYS, inline("series"))


def score_values(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Score every sensor value, returning the input columns, `value` and the score columns."""
    return unpivot_scores(
        with_baselines(filter_scorable(readings, keys, metrics), keys, metrics), metrics
    )


def flag_values(
    readings: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return the rows of `score_values` whose absolute score is at least `threshold`."""
    baselined = with_baselines(filter_scorable(readings, keys, metrics), keys, metrics)
    return unpivot_flagged(baselined, threshold, metrics)


def detect_anomalies(
    readings: DataFrame,
    threshold: Column | float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return the anomaly table, with one row per reading and flagged sensor.

    Args:
        readings: Typed readings, cleaned or not.
        threshold: The minimum absolute score to flag. A column expression may reference the keys.
        keys: The grouping columns.
        metrics: The sensor columns, each scored independently.
    """
    reading_cols = ["timestamp", "device_id", *metrics]
    other_keys = [key for key in keys if key not in reading_cols]
    require_columns(readings, [*reading_cols, *other_keys])
    flagged = flag_values(
        readings.select(*reading_cols, *other_keys), threshold, keys, metrics
    )
    return flagged.select(*reading_cols, *SCORE_COLUMNS, *other_keys)
