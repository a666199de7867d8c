"""The modified z-score of Iglewicz and Hoaglin (1993) and its underlying statistics."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

DEFAULT_THRESHOLD = 3.5

# The MAD of a standard normal distribution, used to scale scores to standard deviations.
NORMAL_MAD = 0.6745

# Replaces a MAD of exactly zero, so that any deviation from a constant series is flagged.
MAD_EPSILON = 1e-9

# Dashboard severity bands, mapped to their absolute score ranges.
SEVERITY_BANDS = {
    "Low (3-4)": (3, 4),
    "Medium (4-6)": (4, 6),
    "High (6-8)": (6, 8),
    "Critical (>8)": (8, math.inf),
}


def is_finite(value: Column) -> Column:
    """Check whether `value` is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def replace_zero_mad(mad: Column) -> Column:
    """Replace a MAD of exactly zero with `MAD_EPSILON`. Smaller positive values are unchanged."""
    return when(mad == 0, MAD_EPSILON).otherwise(mad)


def robust_z(value: Column, median: Column, mad: Column) -> Column:
    """Compute the signed modified z-score of `value`. The result may be infinite or NaN."""
    return NORMAL_MAD * (value - median) / replace_zero_mad(mad)


def is_flagged(score: Column, threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    """Check whether the absolute score is at least `threshold`. NaN is never flagged."""
    return F.abs(score).between(threshold, math.inf)


def severity_level(score: Column) -> Column:
    """Return the band for the absolute score, or null below 3. Boundaries go to the lower band."""
    abs_score = F.abs(score)
    bands = SEVERITY_BANDS.items()
    return coalesce(*(when(abs_score.between(*bounds), name) for name, bounds in bands))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`.

    Spark does not eliminate common subexpressions inside array lambdas, so an expression used
    there would otherwise be recomputed for every reference and every element.
    """
    return transform(array(value), func)[0]


def sorted_median(ordered: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle values if its size is even."""
    size = F.size(ordered)
    mid = shiftright(size, 1)
    upper = get(ordered, mid)
    return when(size % 2 == 1, upper).otherwise((get(ordered, mid - 1) + upper) / 2)


def sorted_baseline(ordered: Column) -> Column:
    """Return `struct(median, mad)` for a sorted array. MAD is NaN if the median is not finite."""

    def build_baseline(median: Column) -> Column:
        deviations = sort_array(transform(ordered, lambda value: F.abs(value - median)))
        mad = when(
            is_finite(median), evaluate_once(deviations, sorted_median)
        ).otherwise(math.nan)
        return struct(median.alias("median"), mad.alias("mad"))

    return evaluate_once(sorted_median(ordered), build_baseline)
