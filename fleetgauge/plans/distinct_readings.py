"""A deduplicated readings table that handles duplicates arriving in later partitions."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from fleetgauge.functions.clock import hour_partition_columns, format_hour
from fleetgauge.schema import READING_FIELDS
from fleetgauge.session import (
    scoped_settings,
    min_tasks_for_rows,
    scan_and_shuffle_sizing,
    choose_task_count_for_rows,
)
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.storage import partition_writer, read_parquet

_READING_SCHEMA = """
    timestamp timestamp, device_id string, sensor_a double, sensor_b double, sensor_c double,
    location string
"""
_ARRIVAL_TYPE = "struct<dt: string, hour: string, copies: bigint>"

# Write rows directly to their day's file. A task falls back to sorting if it has more days than this.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class DistinctReadings:
    """Merges full-day loads of curated rows idempotently and in any order.

    Each reading stores its occurrence count per arrival date, so reloading a day replaces that
    day's entry without double counting. The table is partitioned by event date. Duplicates share
    the same event date, so a load rewrites only the few partitions that its readings belong to.

    Readings with a null timestamp, or from a clock that was reset, would accumulate in a few hot
    partitions that every load rewrites. Those not dated within `years` are therefore partitioned
    by arrival date and merged on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, years: range = range(2020, 2050)
    ):
        schema = f"{_READING_SCHEMA}, arrivals array<{_ARRIVAL_TYPE}>, taken_on string"
        self._table = KeyedTable(spark, path, schema, READING_FIELDS, "taken_on")
        self._undated = f"{path}.undated"
        self._years = years

    def load(self, curated: DataFrame) -> None:
        """Upsert the readings in `curated`."""
        event_date = _event_date()
        has_valid_date = event_date.between(
            f"{self._years[0]}-01-01", f"{self._years[-1]}-12-31"
        )
        spark = self._table.spark
        dated = curated.filter(has_valid_date)
        daily_counts = Counter(
            dict(curated.groupBy(when(has_valid_date, event_date)).count().collect())
        )
        undated_count = daily_counts.pop(None, 0)
        daily_counts.update(self._stored_rows(list(daily_counts)))
        with scan_and_shuffle_sizing(spark, daily_counts.total()), scoped_settings(
            spark, _CONCURRENT_WRITERS_CONF
        ):
            self._table.rewrite(
                spark.createDataFrame(
                    pa.table({"taken_on": pa.array(list(daily_counts), pa.string())})
                ),
                lambda existing: _merge_arrivals(existing, dated, daily_counts),
            )
        undated = _aggregate_arrivals(
            curated.filter(has_valid_date.isNull() | ~has_valid_date)
        )
        with scan_and_shuffle_sizing(spark, undated_count), scoped_settings(
            spark, _CONCURRENT_WRITERS_CONF
        ):
            partition_writer(undated, "dt").parquet(self._undated)

    def read(self) -> DataFrame:
        """Return each reading with the `dt` and `hour` of its first arrival and total `copies`."""
        spark = self._table.spark
        schema = f"{_READING_SCHEMA}, arrival {_ARRIVAL_TYPE}, dt string"
        undated = read_parquet(spark, self._undated, schema)
        hashed = undated.withColumn("hash", F.hash(*READING_FIELDS))
        repartitioned = hashed.repartition(
            choose_task_count_for_rows(spark, undated.count()), "hash"
        )
        deduplicated = _deduplicate_with_arrivals(
            repartitioned, ["hash", *READING_FIELDS], "arrivals"
        ).drop("hash", "dt")
        return (
            self._table.read()
            .drop("taken_on")
            .unionByName(deduplicated)
            .selectExpr(
                *READING_FIELDS,
                "array_min(arrivals).dt AS dt",
                "array_min(arrivals).hour AS hour",
                "aggregate(arrivals.copies, 0L, (total, copies) -> total + copies) AS copies",
            )
        )

    def _stored_rows(self, days: list[str]) -> dict[str, int]:
        """Count the stored readings for each of `days`, after recovering any interrupted load."""
        with scan_and_shuffle_sizing(self._table.spark, rows=0):
            self._table.recover()
        existing = self._table.read().filter(col("taken_on").isin(days))
        return dict(existing.groupBy("taken_on").count().collect())


def _event_date() -> Column:
    return hour_partition_columns("timestamp")["dt"]


def _aggregate_arrivals(curated: DataFrame) -> DataFrame:
    first_hour = format_hour(F.min(col("hour").cast("int"))).alias("hour")
    arrival = struct("dt", first_hour, F.count("*").alias("copies")).alias("arrival")
    return curated.groupBy(*READING_FIELDS, "dt").agg(arrival)


def _merge_arrivals(
    existing: DataFrame, curated: DataFrame, daily_counts: Mapping[str, int]
) -> DataFrame:
    """Merge `curated` into the existing readings, replacing the entries of reloaded arrival dates.

    Duplicates are pre-aggregated, so the merge sees at most one incoming row per reading and day.
    """
    incoming = _aggregate_arrivals(curated).withColumn("taken_on", _event_date())
    combined = _repartition_by_day(
        existing.unionByName(incoming, allowMissingColumns=True), daily_counts
    )
    deduplicated = _deduplicate_with_arrivals(
        combined, [*READING_FIELDS, "task"], "fresh"
    )
    existing_arrivals = coalesce("arrivals", array())
    unchanged_arrivals = F.filter(
        existing_arrivals, lambda arrival: ~array_contains("fresh.dt", arrival["dt"])
    )
    arrivals = concat(unchanged_arrivals, "fresh").alias("arrivals")
    return deduplicated.select(
        *READING_FIELDS, arrivals, _event_date().alias("taken_on")
    )


def _repartition_by_day(df: DataFrame, daily_counts: Mapping[str, int]) -> DataFrame:
    """Repartition so that each `task` holds a single event date and therefore writes one file.

    The number of tasks for a day scales with its row count. The broadcast has one row per day.
    """
    task_counts = [min_tasks_for_rows(count) for count in daily_counts.values()]
    task_offsets = [0, *accumulate(task_counts[:-1])]
    task_ranges = pa.table(
        {
            "taken_on": list(daily_counts),
            "first_task": task_offsets,
            "tasks": task_counts,
        }
    )
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(task_ranges)), "taken_on", "left"
    )
    partition_id = col("first_task") + pmod(xxhash64(*READING_FIELDS), "tasks")
    return joined.withColumn("task", partition_id.cast("int")).repartitionById(
        sum(task_counts), "task"
    )


def _deduplicate_with_arrivals(
    df: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """Deduplicate on `keys`, collecting each reading's `arrival` values into `output_column`.

    A row with a null `arrival` takes precedence. A window sorts the rows once, whereas a grouped
    `collect_list` would sort them twice, each time holding the reading as both key and value.
    """
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("arrival"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        output_column: collect_list("arrival").over(full_window),
        "place": row_number().over(window),
    }
    return df.withColumns(window_columns).filter("place = 1").drop("arrival", "place")
