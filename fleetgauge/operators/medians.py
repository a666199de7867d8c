"""Distributed exact medians for series that are too large for one task.

Each task aggregates its values locally, so only partial aggregates are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    signum,
    try_divide,
    when,
)

from fleetgauge.functions.robust import is_finite
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.scratch import checkpoint
from fleetgauge.session import cached, scoped_settings

_BINS_PER_DOUBLING = 1 << 7
_BINS_PER_RANGE = 1 << 13

# At this many series, a table with a few numeric columns per series takes about 30 MB.
_MAX_BROADCAST_SERIES = 500_000


@dataclass(frozen=True)
class LargeSeries:
    """Series with numeric IDs whose values are distributed across many partitions.

    Attributes:
        names: One row of `(*keys, metric, series)` per series.
        values: Rows of `(series, value)`, with no null or NaN.
        count: The number of series.
    """

    names: DataFrame
    values: DataFrame
    count: int

    def beside(self, series_stats: DataFrame) -> DataFrame:
        """Join the values to a table of numeric statistics with at most one row per series."""
        if self.count <= _MAX_BROADCAST_SERIES:
            series_stats = broadcast(series_stats)
        return self.values.join(series_stats, "series")

    def named(self, series_stats: DataFrame) -> DataFrame:
        """Replace the series ID with its grouping keys and metric name."""
        return self.names.join(series_stats, "series").drop("series")


@contextmanager
def large_series(
    readings: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> Iterator[LargeSeries]:
    """Assign a series ID per group and sensor, and cache only IDs and values for repeated passes."""
    first_series = monotonically_increasing_id() * len(metrics)
    groups = checkpoint(
        readings.select(*keys).distinct().withColumn("first_series", first_series)
    )
    values_df = readings.join(broadcast_if_small(groups), list(keys)).select(
        "first_series", *metrics
    )

    series_id = (col("first_series") + col("position")).alias("series")
    metric_names = posexplode(lit(list(metrics))).alias("position", "metric")
    metric_values = posexplode(array(*metrics)).alias("position", "value")
    skew_join_conf = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
    with cached(values_df), scoped_settings(readings.sparkSession, skew_join_conf):
        yield LargeSeries(
            names=groups.select("*", metric_names).select(*keys, "metric", series_id),
            values=values_df.select("first_series", metric_values).select(
                series_id, "value"
            ),
            count=groups.count() * len(metrics),
        )


def compute_exact_medians(series: LargeSeries) -> DataFrame:
    """Compute exact medians by iterative histogram refinement, returning `(series, n, median)`.

    Each pass counts the values per bin and keeps the bin containing the median. The first pass uses
    logarithmic bins, each of which spans fewer than 2^46 doubles. Every later pass divides the
    range by 2^13, so five passes suffice for any data, and two or three are typical.
    """
    value = col("value")
    low = col("low")
    high = col("high")
    histogram = _build_histogram(
        series.values, ["series"], _magnitude_bin(value)
    ).withColumns(
        {"n": F.sum("inside").over(Window.partitionBy("series")), "below": lit(0)}
    )
    converged = []
    while True:
        ranges = checkpoint(_find_median_range(histogram))
        converged.append(ranges.filter("settled"))
        unconverged = ranges.filter("NOT settled")
        if unconverged.isEmpty():
            break
        candidates = series.beside(unconverged).filter(value.between(low, high))
        histogram = _build_histogram(
            candidates, ["series", "n", "below"], _range_bin(value)
        )

    median = when(col("n") % 2 == 1, low).otherwise((low + high) / 2)
    return reduce(DataFrame.unionByName, converged).select(
        "series", "n", median.alias("median")
    )


def compute_large_baselines(series: LargeSeries) -> DataFrame:
    """Return `(series, n, median, mad)`. The MAD is NaN if the median is not finite."""
    medians = compute_exact_medians(series)
    deviations = series.beside(medians.filter(is_finite(col("median")))).select(
        "series", F.abs(col("value") - col("median")).alias("value")
    )
    mads = compute_exact_medians(replace(series, values=deviations)).selectExpr(
        "series", "median AS mad"
    )
    return medians.join(mads, "series", "left").fillna(math.nan, ["mad"])


def _magnitude_bin(value: Column) -> Column:
    """Return a logarithmic bin index that preserves value order, from -infinity to infinity."""
    min_exponent = math.log2(math.ulp(0.0))
    shifted_log2 = log2(F.abs(value)) - min_exponent + 1
    return when(value == 0, 0.0).otherwise(
        signum(value) * rint(shifted_log2 * _BINS_PER_DOUBLING)
    )


def _range_bin(value: Column) -> Column:
    """Assign equal-width bins from `low` to `high`, or one bin per value when few values remain."""
    fraction = try_divide(value - col("low"), col("high") - col("low"))
    return when(col("inside") <= _BINS_PER_RANGE, value).otherwise(
        rint(fraction * _BINS_PER_RANGE)
    )


def _build_histogram(
    values: DataFrame, keys: Sequence[str], bin_expr: Column
) -> DataFrame:
    return values.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.count("*").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _find_median_range(histogram: DataFrame) -> DataFrame:
    """Reduce each series' histogram to the range containing its two middle values.

    The range has converged (`settled`) once `low` and `high` equal those values: either their bin
    has one distinct value, or they are the maximum of one bin and the minimum of the next.
    """
    count_below = col("below")
    bin_size = col("inside")
    n = col("n")
    running_window = (
        Window.partitionBy("series")
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = histogram.withColumn(
        "below", count_below + F.sum(bin_size).over(running_window) - bin_size
    )
    median_bins = ranked.filter(
        (2 * count_below <= n) & (2 * (count_below + bin_size) >= n)
    )
    low, high = F.max("low"), F.min("high")
    return median_bins.groupBy("series", "n").agg(
        F.min(count_below).alias("below"),
        F.sum(bin_size).alias("inside"),
        least(low, high).alias("low"),
        greatest(low, high).alias("high"),
        (low >= high).alias("settled"),
    )
