"""Tune the anomaly score threshold to best match technician verdicts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    nanvl,
    struct,
    try_divide,
    when,
)

from fleetgauge.models.features import NORMAL, READING_KEYS, count_verdicts
from fleetgauge.operators.baselines import with_baselines
from fleetgauge.operators.detection import filter_scorable, sensor_score
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS
from fleetgauge.scratch import checkpoint

CANDIDATES = tuple(half_steps / 2 for half_steps in range(4, 21))


def tune_threshold(
    readings: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    candidates: Sequence[float] = CANDIDATES,
) -> DataFrame:
    """Evaluate each candidate, training on reviews before `cutoff` and testing on the rest.

    Returns `(threshold, tp, fp, fn, train_f1, test_f1, chosen)`, with training set counts.
    The candidate with the highest training F1 is chosen; ties go to the lowest threshold.
    """
    threshold = explode(lit([float(value) for value in candidates])).alias("threshold")
    # A zero-weight placeholder row keeps every candidate in the output when there are no examples.
    placeholder = readings.sparkSession.sql("SELECT 0L AS weight")
    is_train = col("training")
    evaluation = checkpoint(
        _build_labeled_examples(readings, reviews, cutoff)
        .unionByName(placeholder, allowMissingColumns=True)
        .select("*", threshold)
        .groupBy("threshold")
        .agg(
            _confusion_counts(is_train).alias("train"),
            _confusion_counts(~is_train).alias("test"),
        )
        .select("threshold", "train.*", _f1("train"), _f1("test"))
    )
    best_threshold = evaluation.orderBy(desc("train_f1"), "threshold").first().threshold
    return evaluation.withColumn("chosen", col("threshold") == best_threshold)


def _build_labeled_examples(
    readings: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Join each review to the maximum absolute score of its matching readings."""
    abs_scores = (nanvl(F.abs(sensor_score(sensor)), lit(None)) for sensor in SENSORS)
    scores = (
        with_baselines(
            filter_scorable(readings).select(*DEVICE_HOUR_KEYS, "timestamp", *SENSORS)
        )
        .groupBy(*READING_KEYS)
        .agg(F.max(greatest(*abs_scores)).alias("score"))
        .filter("score IS NOT NULL")
    )
    split_reviews = reviews.withColumn("training", col("reviewed_at") < lit(cutoff))
    return count_verdicts(split_reviews, "training").join(scores, list(READING_KEYS))


def _confusion_counts(in_split: Column) -> Column:
    fault = col("verdict") != NORMAL
    flagged = col("score") >= col("threshold")
    conditions = {"tp": fault & flagged, "fp": ~fault & flagged, "fn": fault & ~flagged}
    counts = (
        F.sum(when(in_split & condition, col("weight")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    )
    return struct(*counts)


def _f1(confusion_col: str) -> Column:
    counts = col(confusion_col)
    twice_tp = 2 * counts["tp"]
    score = try_divide(twice_tp, twice_tp + counts["fp"] + counts["fn"])
    return coalesce(score, lit(0.0)).alias(f"{confusion_col}_f1")
