"""Model features (deviations from per-device baselines) and labels (review verdicts)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, count, expr, lit, pmod

from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.operators.baselines import attach_baselines, with_baselines
from fleetgauge.operators.cleaning import (
    drop_null_keys,
    filter_finite_device_readings,
    is_all_finite,
)
from fleetgauge.operators.detection import any_flagged, filter_scorable
from fleetgauge.operators.skew import split_by_group_size
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS

DELTAS = ("delta_a", "delta_b", "delta_c")
READING_KEYS = ("device_id", "timestamp")
NORMAL = "normal"

_READING = (*DEVICE_HOUR_KEYS, "timestamp", *SENSORS)

# Size of the Bloom filter for reviewed readings, in 64-bit words. The false positive rate
# grows with the number of reviews.
_FILTER_WORDS = 1 << 19


def compute_deviations(readings: DataFrame) -> DataFrame:
    """Return finite readings with their baselines and deviations from the medians (`DELTAS`)."""
    return _with_deltas(
        with_baselines(filter_finite_device_readings(readings).select(*_READING))
    )


def compute_deviations_with_flags(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute deviations as in `compute_deviations` and add the detector's `flagged` column.

    The detector includes infinite readings in its baselines, so its medians are computed separately.
    """
    scorable = filter_scorable(readings).select(*_READING)
    with_flags = with_baselines(scorable).select(
        *_READING, any_flagged(threshold).alias("flagged")
    )
    is_finite = is_all_finite()
    groups = split_by_group_size(
        with_flags.filter(is_finite),
        DEVICE_HOUR_KEYS,
        measure=scorable.filter(is_finite),
    )
    return _with_deltas(attach_baselines(groups, DEVICE_HOUR_KEYS, SENSORS))


def _with_deltas(readings_with_baselines: DataFrame) -> DataFrame:
    deltas = {
        delta: expr(f"{name} - {name}_median") for delta, name in zip(DELTAS, SENSORS)
    }
    return readings_with_baselines.withColumns(deltas)


def split_reviews(reviews: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split reviews into a training set (before `cutoff`) and a test set (at or after it)."""
    is_before_cutoff = col("reviewed_at") < lit(cutoff)
    return reviews.filter(is_before_cutoff), reviews.filter(~is_before_cutoff)


def count_verdicts(reviews: DataFrame, *extra_keys: str) -> DataFrame:
    """Count reviews as `weight` per `(device_id, timestamp, verdict)` and any `extra_keys`.

    Rows with a null key or verdict are dropped. Aggregating duplicate reviews into a weight avoids
    a many-to-many join with duplicate readings.
    """
    keys = [*READING_KEYS, "verdict", *extra_keys]
    return drop_null_keys(reviews, keys).groupBy(*keys).agg(count("*").alias("weight"))


def with_verdicts(readings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join readings to their `verdict` and `weight` from `count_verdicts`.

    Few readings have a review, so a bounded-size Bloom filter drops most unreviewed readings before
    the join shuffle. The filter has no false negatives.
    """
    hash_sql = f"xxhash64({', '.join(READING_KEYS)})"
    word_idx = pmod(expr(hash_sql), _FILTER_WORDS)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    review_keys = reviews.select(
        *(col(key).cast(readings.schema[key].dataType) for key in READING_KEYS)
    )
    bloom_filter = review_keys.groupBy(word_idx.alias("marked_word")).agg(
        bit_or(bitmask).alias("marked_bits")
    )
    might_contain = (word_idx == col("marked_word")) & (
        bitmask.bitwiseAND(col("marked_bits")) == bitmask
    )
    candidates = readings.join(broadcast(bloom_filter), might_contain, "semi")
    return candidates.join(count_verdicts(reviews), list(READING_KEYS))
