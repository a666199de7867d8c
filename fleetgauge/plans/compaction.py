"""Compact each hour's small, mixed-format files into a few gzipped JSON Lines files."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    least,
    octet_length,
    pmod,
    xxhash64,
)

from fleetgauge.hours import Hour, join_hourly_values
from fleetgauge.operators.cleaning import coerce_fields, is_complete
from fleetgauge.schema import HOUR_KEYS
from fleetgauge.scratch import checkpoint, staged
from fleetgauge.session import choose_task_count
from fleetgauge.sources.ingest import read_records, records_as_json
from fleetgauge.sources.raw_zone import RawZone
from fleetgauge.sources.storage import partition_writer, qualify_path

# Uncompressed size. Gzip is not splittable, so a single task will later parse the whole file.
TARGET_FILE_BYTES = 16 << 20


class CompactionError(RuntimeError):
    """The record counts of the compacted files and the source files do not match."""


def compact(
    source: RawZone,
    target: RawZone,
    hours: Collection[Hour] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact `hours`, preserving all records and fields, and read back to verify record counts.

    Each hourly partition is fully overwritten in `target`; `source` is not modified.

    Returns:
        `(dt, hour, source_files, records, complete_records, output_files)` per hour with records.
    """
    spark = source.spark
    if qualify_path(spark, source.root) == qualify_path(spark, target.root):
        raise ValueError("Compaction needs a root other than that of the originals")

    with staged(records_as_json(source.files(hours)), "lines") as lines:
        source_stats = checkpoint(
            lines.groupBy(*HOUR_KEYS)
            .agg(
                count_distinct("path").alias("source_files"),
                count("*").alias("source_records"),
                F.sum(octet_length("line")).alias("bytes"),
            )
            .withColumn("parts", least("source_files", ceil(col("bytes") / file_bytes)))
        )
        sizes = source_stats.collect()
        parts_by_hour = {Hour(row.dt, row.hour): row.parts for row in sizes}
        num_tasks = choose_task_count(
            spark,
            sum(parts_by_hour.values()),
            sum(row.bytes for row in sizes) / file_bytes,
        )
        repartitioned = (
            join_hourly_values(lines, "parts", parts_by_hour)
            .repartition(num_tasks, *HOUR_KEYS, pmod(xxhash64("path"), "parts"))
            .select("line", *HOUR_KEYS)
        )
        partition_writer(repartitioned, *HOUR_KEYS).text(
            target.ingest_folder, compression="gzip"
        )

    target_stats = (
        coerce_fields(read_records(target.files(parts_by_hour)))
        .groupBy(*HOUR_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(is_complete()).alias("complete_records"),
            count_distinct("path").alias("output_files"),
        )
    )
    report = checkpoint(source_stats.join(target_stats, list(HOUR_KEYS), "left"))
    mismatched_hours = (
        report.filter("records IS DISTINCT FROM source_records")
        .select(*HOUR_KEYS)
        .collect()
    )
    if mismatched_hours:
        raise CompactionError(
            f"Record counts differ in {[Hour(*row).folder for row in mismatched_hours]}"
        )
    return report.select(
        *HOUR_KEYS, "source_files", "records", "complete_records", "output_files"
    )
