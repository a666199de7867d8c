"""Approximate aggregates from bounded-size sketches, for when exact results are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from fleetgauge.operators.cleaning import filter_finite_device_readings, is_all_finite
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.schema import DEVICE_HOUR_KEYS, HOUR_KEYS, SENSORS
from fleetgauge.scratch import checkpoint_to_parquet

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 1_000

# 2^14 registers take at most 16 KB, and give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


def with_approximate_baselines(readings: DataFrame) -> DataFrame:
    """Like `with_baselines` on finite readings, but estimate each median and MAD from sketches.

    This takes two passes regardless of series length, and never collects a series in one task.
    Each estimate has a rank error of at most 0.1%.
    """
    valid_readings = filter_finite_device_readings(readings).select(
        *DEVICE_HOUR_KEYS, "timestamp", *SENSORS
    )

    def approx_median(value: Column) -> Column:
        return percentile_approx(value, 0.5, _QUANTILE_ACCURACY)

    def join_estimates(df: DataFrame, agg_exprs: list[Column]) -> DataFrame:
        # Estimates depend on the sketch merge order, so they are computed once and checkpointed.
        # The join uses a dedicated key so that no later step can rely on its partitioning, which
        # leaves Spark free to split a skewed device-hour.
        join_key = struct(*DEVICE_HOUR_KEYS).alias("group")
        estimates = broadcast_if_small(
            checkpoint_to_parquet(df.groupBy(join_key).agg(*agg_exprs), "estimates")
        )
        return (
            valid_readings.select("*", join_key).join(estimates, "group").drop("group")
        )

    with_medians = join_estimates(
        valid_readings,
        [approx_median(col(name)).alias(f"{name}_median") for name in SENSORS],
    )
    medians = [F.max(f"{name}_median").alias(f"{name}_median") for name in SENSORS]
    mads = [
        approx_median(expr(f"abs({name} - {name}_median)")).alias(f"{name}_mad")
        for name in SENSORS
    ]
    return join_estimates(with_medians, medians + mads)


def build_device_sketches(curated: DataFrame) -> DataFrame:
    """Return `(dt, hour, record_count, devices)`, with a HyperLogLog sketch of each hour's IDs."""
    # Hash the IDs first: the sketch skips empty strings, which are valid device IDs.
    device_hash = when(col("device_id").isNotNull(), xxhash64("device_id"))
    return curated.groupBy(*HOUR_KEYS).agg(
        count("*").alias("record_count"),
        hll_sketch_agg(device_hash, _HLL_REGISTER_BITS).alias("devices"),
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct devices from `build_device_sketches` output."""
    agg_exprs = (
        coalesce(F.sum("record_count"), lit(0)).alias("record_count"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("approx_devices"),
    )
    level = when(grouping("hour") == 0, "hour").otherwise("day").alias("level")
    per_period = sketches.groupingSets([list(HOUR_KEYS), ["dt"]], *HOUR_KEYS).agg(
        level, *agg_exprs
    )
    overall = sketches.agg(lit("all").alias("level"), *agg_exprs)
    return per_period.unionByName(overall, allowMissingColumns=True).select(
        "level", *HOUR_KEYS, "record_count", "approx_devices"
    )


def estimate_sensor_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate each sensor's percentiles per day and location, as normal ranges for dashboards."""
    keys = ["dt", "location"]
    percentile_exprs = (
        percentile_approx(sensor, list(QUANTILES.values()), _QUANTILE_ACCURACY).alias(
            sensor
        )
        for sensor in SENSORS
    )
    estimates = (
        col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        readings.filter(is_all_finite())
        .groupBy(*keys)
        .agg(count("*").alias("n"), *percentile_exprs)
        .unpivot([*keys, "n"], list(SENSORS), "metric", "estimates")
        .select(*keys, "metric", "n", *estimates)
    )
