"""Spark session setup, partition sizing, and context managers for settings and caching."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Performance and cleanup settings. Results do not depend on them, so any session works.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Let AQE coalesce a cached shuffle, which otherwise keeps all its partitions, however small.
_FIT_CACHE_TO_DATA = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

# Approximate maximum rows per file scan task when the row count is known.
_SCAN_ROWS = 1_000_000
_SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

# Target row count and byte limit for tasks that buffer all their rows in memory. The byte limit
# applies where Spark sizes tasks by compressed bytes, which expand 10x or more when decompressed.
_HELD_ROWS = 250_000
_HELD_BYTES = 8 << 20
_TASK_BYTES_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_TASKS_SETTING = "spark.sql.shuffle.partitions"
_ADAPTIVE_TASKS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str = "fleetgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def choose_task_count(spark: SparkSession, pieces: int, full_tasks: float) -> int:
    """Choose a task count for `pieces` work units totaling `full_tasks` target-size tasks.

    Small workloads use all cores and large ones scale with size, up to one task per work unit.
    """
    target_tasks = max(spark.sparkContext.defaultParallelism, math.ceil(full_tasks))
    return max(1, min(pieces, target_tasks))


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings within the context and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scan_partition_sizing(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily raise the minimum file scan partition count as needed for a row count of `rows`.

    Spark splits by compressed bytes, so a task may read many millions of rows. It buffers all of
    them when shuffling to over 200 partitions, and all their keys when aggregating. A Parquet row
    group is still read by a single task.
    """
    current_partitions = (
        spark.conf.get(_SCAN_TASKS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    min_partitions = math.ceil(rows / _SCAN_ROWS)
    return scoped_settings(
        spark,
        (
            {_SCAN_TASKS_SETTING: str(min_partitions)}
            if min_partitions > int(current_partitions)
            else {}
        ),
    )


def min_tasks_for_rows(rows: int) -> int:
    """Return the minimum task count needed to group or sort the given number of rows in memory."""
    return math.ceil(rows / _HELD_ROWS)


def choose_task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Choose a task count for grouping or sorting so that each task's rows fit in memory."""
    return choose_task_count(spark, rows, min_tasks_for_rows(rows))


def scan_and_shuffle_sizing(spark: SparkSession, rows: int) -> AbstractContextManager:
    """Temporarily size scan and shuffle partitions for tasks that group or sort their whole input.

    The shuffle partition count scales with `rows`, and AQE still coalesces small partitions.
    Session settings that yield smaller tasks are preserved. A Parquet row group is not split.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {}
    for key in _TASK_BYTES_SETTINGS:
        current_value = spark.conf.get(key, None) or str(_HELD_BYTES)
        settings[key] = str(min(parse_bytes(current_value), _HELD_BYTES))
    current_value = spark.conf.get(_ADAPTIVE_TASKS_SETTING, None) or spark.conf.get(
        _SHUFFLE_TASKS_SETTING
    )
    for key in _SHUFFLE_TASKS_SETTING, _ADAPTIVE_TASKS_SETTING:
        settings[key] = str(
            max(int(current_value), choose_task_count_for_rows(spark, rows))
        )
    return scoped_settings(spark, settings)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context, preserving lineage for recomputation after executor loss."""
    if rows.is_cached:
        yield rows
        return
    with scoped_settings(rows.sparkSession, _FIT_CACHE_TO_DATA):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
