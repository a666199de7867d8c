"""Iterative outlier removal using robust z-scores.

A burst of faults inflates the MAD and so masks milder outliers. Removing the flagged values and
rescoring the rest exposes them, and converges to a baseline computed without outliers. Each pass
trims only the two tails, so the remaining values of a series always form one contiguous range.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    count_if,
    get,
    lit,
    min_by,
    size,
    struct,
    when,
)

from fleetgauge.functions.robust import (
    DEFAULT_THRESHOLD,
    NORMAL_MAD,
    evaluate_once,
    is_flagged,
    replace_zero_mad,
    robust_z,
    sorted_baseline,
)
from fleetgauge.operators.baselines import collect_sorted_series
from fleetgauge.operators.cleaning import drop_null_keys, is_all_finite
from fleetgauge.operators.medians import (
    LargeSeries,
    compute_large_baselines,
    large_series,
)
from fleetgauge.operators.skew import split_by_group_size
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS
from fleetgauge.scratch import checkpoint


def trim_outliers_iteratively(
    readings: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    keys: Sequence[str] = DEVICE_HOUR_KEYS,
    metrics: Sequence[str] = SENSORS,
) -> DataFrame:
    """Remove outliers from each series until none are flagged, with no iteration limit.

    Returns `(*keys, metric, rounds, removed, kept, median, mad)`: the number of passes that removed
    values, the counts of removed and retained values, and the baseline of the retained values.
    """
    if threshold <= NORMAL_MAD:
        raise ValueError(
            f"A threshold of {NORMAL_MAD} or less could remove a whole series"
        )
    valid_readings = drop_null_keys(readings, keys).filter(is_all_finite(metrics))
    small, large = split_by_group_size(valid_readings, keys)
    trimmed = _trim_small_series(collect_sorted_series(small, keys, metrics), threshold)
    if large is not None:
        with large_series(
            checkpoint(large.select(*keys, *metrics)), keys, metrics
        ) as series:
            trimmed = trimmed.unionByName(
                series.named(_trim_large_series(series, threshold))
            )
    stat_columns = (
        "rounds",
        "removed",
        "kept",
        "median",
        replace_zero_mad(col("mad")).alias("mad"),
    )
    return trimmed.select(*keys, "metric", *stat_columns)


def _trim_small_series(series: DataFrame, threshold: float) -> DataFrame:
    """Run all passes over a sorted array inside one expression, with no further shuffle.

    The fold runs one step per value, which is always enough; steps after convergence are no-ops.
    Spark copies the state at every step, so it stores the bounds of the remaining slice rather
    than the values.
    """

    def build_state(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    def trim_once(state: Column, values: Column, baseline: Column) -> Column:
        def is_inlier(value: Column) -> Column:
            return ~is_flagged(
                robust_z(value, baseline.median, baseline.mad), threshold
            )

        def build_next_state(inliers: Column) -> Column:
            return build_state(
                start=state.start
                + array_position(values, get(inliers, 0)).cast("int")
                - 1,
                length=size(inliers),
                baseline=baseline,
                passes=state.passes + 1,
                done=size(inliers) == state.length,
            )

        return evaluate_once(F.filter(values, is_inlier), build_next_state)

    def update_state(state: Column, _: Column) -> Column:
        values = F.slice("ordered", state.start, state.length)
        next_state = evaluate_once(
            evaluate_once(values, sorted_baseline),
            lambda stats: trim_once(state, values, stats),
        )
        return when(state.done, state).otherwise(next_state)

    initial_state = build_state(
        start=lit(1),
        length=size("ordered"),
        baseline=lit(None).cast("struct<median: double, mad: double>"),
        passes=lit(0),
        done=lit(False),
    )
    return series.withColumn(
        "last", aggregate("ordered", initial_state, update_state)
    ).selectExpr(
        "* EXCEPT (ordered, last)",
        "last.passes - 1 AS rounds",
        "bigint(size(ordered) - last.length) AS removed",
        "bigint(last.length) AS kept",
        "last.baseline.*",
    )


def _trim_large_series(series: LargeSeries, threshold: float) -> DataFrame:
    """Run the passes as Spark jobs over series that are distributed across many tasks.

    Only the lower and upper bounds of each series' remaining values carry over between passes.
    """
    value = col("value")
    is_inlier = ~is_flagged(robust_z(value, col("median"), col("mad")), threshold)
    remaining, pass_results = series, []
    while True:
        pass_result = checkpoint(
            remaining.beside(compute_large_baselines(remaining))
            .groupBy("series", "median", "mad")
            .agg(
                count_if(is_inlier).alias("kept"),
                count_if(~is_inlier).alias("removed"),
                F.min(when(is_inlier, value)).alias("least"),
                F.max(when(is_inlier, value)).alias("greatest"),
            )
        )
        pass_results.append(pass_result)
        unconverged = pass_result.filter("removed > 0")
        if unconverged.isEmpty():
            break
        inliers = series.beside(unconverged).filter(
            value.between(col("least"), col("greatest"))
        )
        remaining = replace(series, values=inliers.select("series", "value"))

    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("series")
        .agg(
            count_if(col("removed") > 0).cast("int").alias("rounds"),
            F.sum("removed").alias("removed"),
            *(
                min_by(name, "removed").alias(name)
                for name in ("kept", "median", "mad")
            ),
        )
    )
