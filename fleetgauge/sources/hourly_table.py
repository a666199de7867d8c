"""Parquet tables partitioned by `dt` and `hour`, and overwritten by hourly partition."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import MapType, StructType

from fleetgauge.hours import Hour, count_by_hour, in_hours, join_hourly_values
from fleetgauge.schema import HOUR_KEYS
from fleetgauge.scratch import checkpoint
from fleetgauge.session import (
    cached,
    scan_partition_sizing,
    scoped_settings,
    choose_task_count,
)
from fleetgauge.sources.storage import exists, partition_writer, read_parquet

# An hour with up to this many rows is always written by one task, as a single file.
_MIN_SPLIT_ROWS = 250_000

# Approximate row limit per write task. Only tasks that do not sort may significantly exceed it.
_TASK_ROWS = 1_000_000

# With 0, a task sorts all its output. With 2, it sorts only once it encounters a second hour.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class HourlyTable:
    """A table whose hourly partitions are overwritten in full, making reruns idempotent.

    Attributes:
        path: The root directory containing the `dt=` partitions.
        schema: The full schema, including `dt` and `hour`.
        order: Sort columns within each hour, ascending with nulls last.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: tuple[str, ...] = ()

    def location(self, hour: Hour) -> str:
        """Return the partition directory for `hour`."""
        if Hour.of_folder(hour.folder) is None:
            raise ValueError(f"Not a real hour: {hour}")
        return f"{self.path}/{hour.folder}/"

    def read(self, hours: Collection[Hour] | None = None) -> DataFrame:
        """Read the whole table, or read only `hours` without listing other days' partitions."""
        if hours is None:
            return read_parquet(self.spark, self.path, self.schema)
        # Spark launches a separate job to list many directories, so list long ranges by day.
        folders = sorted(
            {hour.folder if len(hours) <= 24 else f"dt={hour.dt}" for hour in hours}
        )
        return read_parquet(self.spark, self.path, self.schema, folders).filter(
            in_hours(hours)
        )

    def write(self, rows: DataFrame, hours: Iterable[Hour] = ()) -> dict[Hour, int]:
        """Overwrite `hours` and any other hours present in `rows`, and return their row counts."""
        with cached(rows):
            row_counts = dict.fromkeys(hours, 0) | count_by_hour(rows)
            self.replace(rows, row_counts)
        return row_counts

    def replace(self, rows: DataFrame, row_counts: Mapping[Hour, int]) -> None:
        """Overwrite the hours in `row_counts` with `rows`, leaving other partitions unchanged.

        Args:
            rows: The new data. Rows from other hours are ignored.
            row_counts: Rows per hour, used to size the output files. An hour with 0 rows is
                truncated; dynamic partition overwrite alone would leave its old rows in place.
        """
        rows = rows.select(*self.schema.names)
        nonempty_counts = {hour: count for hour, count in row_counts.items() if count}
        if nonempty_counts:
            output_df = self._arranged(
                rows.filter(in_hours(nonempty_counts)), nonempty_counts
            )
            writer_conf = {_OPEN_FILES_SETTING: "0" if self.order else "2"}
            with (
                scan_partition_sizing(rows.sparkSession, sum(nonempty_counts.values())),
                scoped_settings(rows.sparkSession, writer_conf),
            ):
                partition_writer(output_df, *HOUR_KEYS).parquet(self.path)
        for hour in row_counts.keys() - nonempty_counts.keys():
            if exists(self.spark, self.location(hour)):
                rows.drop(*HOUR_KEYS).limit(0).write.mode("overwrite").parquet(
                    self.location(hour)
                )

    def _arranged(self, rows: DataFrame, row_counts: Mapping[Hour, int]) -> DataFrame:
        """Repartition rows to limit the file count while keeping the rows per task bounded."""
        total_rows = sum(row_counts.values())
        cores = self.spark.sparkContext.defaultParallelism
        rows_per_file = min(max(total_rows // cores, _MIN_SPLIT_ROWS), _TASK_ROWS)
        files = {
            hour: math.ceil(count / rows_per_file) for hour, count in row_counts.items()
        }
        tasks = choose_task_count(
            self.spark, sum(files.values()), total_rows / _TASK_ROWS
        )
        sort_cols = [*HOUR_KEYS, *map(asc_nulls_last, self.order)]
        needs_split = max(files.values()) > 1
        if needs_split and self.order:
            repartitioned_df = _repartition_by_range(rows, tasks, sort_cols)
        elif needs_split or total_rows > _TASK_ROWS:
            repartitioned_df = _repartition_with_salt(
                rows, row_counts, files, min(total_rows // tasks, _MIN_SPLIT_ROWS)
            )
        else:
            repartitioned_df = rows.repartition(tasks, *HOUR_KEYS)
        return (
            repartitioned_df.sortWithinPartitions(*sort_cols)
            if self.order
            else repartitioned_df
        )


def _repartition_by_range(
    rows: DataFrame, tasks: int, sort_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows evenly, splitting duplicate rows across tasks if necessary.

    A unique ID breaks ties. It is checkpointed so that task retries partition rows identically.
    """
    indexed_df = checkpoint(
        rows.withColumn("tie_breaker", monotonically_increasing_id())
    )
    return indexed_df.repartitionByRange(tasks, *sort_cols, "tie_breaker").select(
        *rows.columns
    )


def _repartition_with_salt(
    rows: DataFrame,
    row_counts: Mapping[Hour, int],
    files: Mapping[Hour, int],
    max_shared_rows: int,
) -> DataFrame:
    """Salt each hour's rows across its target number of files, with one task per file.

    A single-file task need not sort by hour, however skewed the salt is. Only unsplit hours, whose
    sizes are known exactly, share a task, up to `max_shared_rows` in total. The salt includes the
    input partition ID, so duplicate rows from different partitions are distributed across tasks.
    """
    task_ranges, tasks, remaining_capacity = {}, 0, 0
    for hour in sorted(row_counts, key=row_counts.get):
        if files[hour] > 1 or row_counts[hour] > remaining_capacity:
            tasks = tasks + files[hour]
            remaining_capacity = max_shared_rows
        task_ranges[hour] = {"first": tasks - files[hour], "count": files[hour]}
        remaining_capacity -= row_counts[hour]
    hashable_cols = [
        field.name for field in rows.schema if not isinstance(field.dataType, MapType)
    ]
    salt = pmod(F.hash(*hashable_cols, spark_partition_id()), "files.count")
    task_id = (col("files.first") + salt).cast("int")
    salted_df = join_hourly_values(rows, "files", task_ranges).withColumn(
        "task_number", task_id
    )
    return salted_df.repartitionById(tasks, "task_number").select(*rows.columns)
