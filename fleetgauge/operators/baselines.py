"""Compute the median and median absolute deviation (MAD) per group and sensor.

Nearly all groups fit in one task and need a single shuffle: their values are collected into sorted
arrays. Larger groups are never collected; see `medians`. Their rows are checkpointed once, so
repeated passes over them do not rescan the whole input.

The input must have no null keys and no null or NaN sensors. A MAD of zero is reported as zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    first,
    size,
    sort_array,
    struct,
    transform,
)

from fleetgauge.functions.robust import sorted_baseline
from fleetgauge.operators.medians import compute_large_baselines, large_series
from fleetgauge.operators.skew import (
    SkewSplit,
    broadcast_if_small,
    group_small_side,
    split_by_group_size,
)
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS
from fleetgauge.scratch import checkpoint


def series_baselines(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return one row of `(*keys, metric, n, median, mad)` per group and sensor."""
    small_df, large_df = split_by_group_size(readings, keys)
    baselines = (
        collect_sorted_series(small_df, keys, metrics)
        .withColumn("baseline", sorted_baseline(col("ordered")))
        .select(*keys, "metric", size("ordered").cast("long").alias("n"), "baseline.*")
    )
    if large_df is None:
        return baselines
    with large_series(
        checkpoint(large_df.select(*keys, *metrics)), keys, metrics
    ) as series:
        return baselines.unionByName(series.named(compute_large_baselines(series)))


def with_baselines(
    readings: DataFrame,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Add group-level `<metric>_median` and `<metric>_mad` columns for every sensor.

    All input columns are shuffled, so select only the required ones first.
    """
    return attach_baselines(split_by_group_size(readings, keys), keys, metrics)


def attach_baselines(
    split: SkewSplit, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add the same columns as `with_baselines` to rows already split by group size."""
    small_baselined = _attach_to_small_groups(split.small, keys, metrics)
    if split.large is None:
        return small_baselined
    return small_baselined.unionByName(
        _attach_to_large_groups(split.large, keys, metrics)
    )


def pivot_baselines(
    baselines: DataFrame, keys: Sequence[str], metrics: Sequence[str] = SENSORS
) -> DataFrame:
    """Pivot baselines to one row per group, with median and MAD columns for each sensor."""
    by_sensor = baselines.groupBy(*keys).pivot("metric", list(metrics))
    return by_sensor.agg(first("median").alias("median"), first("mad").alias("mad"))


def collect_sorted_series(
    small_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Collect each small group into sorted arrays, one `(*keys, metric, ordered)` row per sensor."""
    arrays = [sort_array(collect_list(metric)).alias(metric) for metric in metrics]
    collected = group_small_side(small_df, keys).agg(*arrays)
    return collected.unpivot(list(keys), list(metrics), "metric", "ordered")


def _attach_to_small_groups(
    small_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    non_key_cols = [
        name for name in small_df.columns if name not in (*keys, "group_hash")
    ]
    series = array(*(sort_array(col("members")[metric]) for metric in metrics))
    baseline_exprs = [
        f"baselines[{position}].{statistic} AS `{metric}_{statistic}`"
        for position, metric in enumerate(metrics)
        for statistic in ("median", "mad")
    ]
    return (
        group_small_side(small_df, keys)
        .agg(collect_list(struct(*non_key_cols)).alias("members"))
        .withColumn("baselines", transform(series, sorted_baseline))
        .selectExpr("*", *baseline_exprs)
        .selectExpr("inline(members)", "* EXCEPT (group_hash, members, baselines)")
    )


def _attach_to_large_groups(
    large_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    large_df = checkpoint(large_df)
    with large_series(large_df, keys, metrics) as series:
        baselines = series.named(compute_large_baselines(series))
    group_baselines = checkpoint(pivot_baselines(baselines, keys, metrics))
    return large_df.join(broadcast_if_small(group_baselines), list(keys))
