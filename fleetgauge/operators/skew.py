"""Handle data skew by isolating groups that are too large to collect in a single task."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from fleetgauge.session import scoped_settings, choose_task_count

MAX_GROUP_ROWS_SETTING = "spark.fleetgauge.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Target rows per task, summed over all the small groups that the task collects and holds at once.
_TASK_ROWS = 500_000
_KNOWN_ROWS_SETTING = "spark.fleetgauge.knownRows"

# Large groups are tracked by hash slot rather than by key. However many there are, the list
# that is collected and broadcast has at most this many entries.
_SLOTS = 1 << 20

_MAX_BROADCAST_BYTES = 32 << 20
_NO_LIMIT = (1 << 63) - 1


class SkewSplit(NamedTuple):
    """The rows of groups that fit in one task (`small`) and the remaining rows, if any (`large`).

    The small side is partitioned by an added `group_hash` column.
    """

    small: DataFrame
    large: DataFrame | None


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a group that may be collected in one task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def group_size_hint(
    spark: SparkSession, rows: int, total: int
) -> AbstractContextManager:
    """Skip the count job of `split_by_group_size` in this context if all groups are known to fit.

    Args:
        rows: The row count of the largest group.
        total: The total row count across all groups.
    """
    settings = {MAX_GROUP_ROWS_SETTING: str(_NO_LIMIT), _KNOWN_ROWS_SETTING: str(total)}
    return scoped_settings(spark, settings if rows <= get_max_group_rows(spark) else {})


def split_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_rows: int | None = None,
    measure: DataFrame | None = None,
) -> SkewSplit:
    """Split `rows` so that no group on the small side has more than `max_rows` rows.

    All rows of a group go to the same side. A small group whose hash slot collides with a large
    group's goes to the large side. Computing the sizes runs one job, which shuffles only hashes and
    counts, so `rows` is read more than once and should be cheap to read.

    Args:
        rows: The rows to split.
        keys: The grouping columns.
        max_rows: Defaults to the session's `spark.fleetgauge.maxGroupRows`.
        measure: A DataFrame with the same groups to count instead of `rows`, if it is cheaper.
    """
    spark = rows.sparkSession
    if max_rows is None:
        max_rows = get_max_group_rows(spark)
    if max_rows == _NO_LIMIT:
        known_row_count = int(spark.conf.get(_KNOWN_ROWS_SETTING, "0"))
        return SkewSplit(_repartition_by_group(rows, keys, known_row_count), None)
    slot = when(col("count") > max_rows, pmod("group_hash", _SLOTS))
    slot_counts = (
        (rows if measure is None else measure)
        .groupBy(xxhash64(*keys).alias("group_hash"))
        .count()
        .groupBy(slot.alias("crowded_slot"))
        .agg(F.sum("count").alias("rows"))
        .toArrow()
    )
    skewed_counts = slot_counts.drop_null()
    small_row_count = sum(slot_counts["rows"].to_pylist()) - sum(
        skewed_counts["rows"].to_pylist()
    )
    if skewed_counts.num_rows == 0:
        return SkewSplit(_repartition_by_group(rows, keys, small_row_count), None)
    skewed_slots = broadcast(
        spark.createDataFrame(skewed_counts.select(["crowded_slot"]).combine_chunks())
    )
    join_condition = pmod(xxhash64(*keys), _SLOTS) == col("crowded_slot")
    small = _repartition_by_group(
        rows.join(skewed_slots, join_condition, "anti"), keys, small_row_count
    )
    return SkewSplit(small, rows.join(skewed_slots, join_condition, "semi"))


def _repartition_by_group(
    rows: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition by group hash into enough partitions for `count` rows.

    By default, Spark sizes tasks by compressed bytes and caps their number at the session's shuffle
    partition count, so the rows per task would grow with the input.
    """
    hashed = rows.withColumn("group_hash", xxhash64(*keys))
    if count <= _TASK_ROWS:
        return hashed.repartition("group_hash")
    num_tasks = choose_task_count(rows.sparkSession, count, count / _TASK_ROWS)
    return hashed.repartition(num_tasks, "group_hash")


def group_small_side(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group the small side of a split, for aggregates that collect their values.

    These aggregates gain nothing from partial aggregation, so the split has already shuffled the
    rows. The hash is the first grouping column because Spark sorts by a prefix of the first one,
    and date strings share a common prefix.
    """
    return rows.groupBy("group_hash", *keys)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Estimate the size of a materialized lookup table and add a broadcast hint if it is small.

    A larger table uses a shuffle join, in which adaptive query execution splits the skewed keys.
    """
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(lookup) if (size_bytes or 0) <= _MAX_BROADCAST_BYTES else lookup
