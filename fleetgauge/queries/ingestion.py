"""Queries for raw zone ingestion and type coercion."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from fleetgauge.operators import cleaning
from fleetgauge.operators.audits import audit_schema_drift
from fleetgauge.operators.cleaning import coerce_columns, coerce_fields
from fleetgauge.plans.compaction import compact
from fleetgauge.plans.curation import quarantine_incomplete, get_quarantine_table
from fleetgauge.queries.inputs import (
    read_archived_files,
    read_repartitioned_files,
    restore_raw_zone,
)
from fleetgauge.queries.sql_fragments import HOUR_FILES
from fleetgauge.schema import HOUR_KEYS, READINGS_SCHEMA
from fleetgauge.scratch import create_scratch_folder, checkpoint_to_parquet
from fleetgauge.sources import ingest
from fleetgauge.sources.datasets import load_repartitioned
from fleetgauge.sources.json_lines import read_json_lines, skipped_lines
from fleetgauge.sources.raw_zone import RawZone

log = logging.getLogger(__name__)

_OTHER_TIME_FORMATS = (
    "epoch_seconds",
    "epoch_millis",
    "epoch_nanos",
    "month_first",
    "day_first",
)


def scan_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the hourly raw partitions with its hour and stored size."""
    return read_archived_files(spark, data_dir).select(
        "path",
        *HOUR_KEYS,
        octet_length("content").cast("long").alias("size_bytes"),
        col("path").endswith(".gz").alias("is_gzip"),
    )


SCAN_RAW_FILES_SQL = f"""
    SELECT path, dt, hour, octet_length(content) AS size_bytes, ends_with(path, '.gz') AS is_gzip
    FROM {HOUR_FILES}
"""


def decode_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress and decode raw files, reporting corrupt archives, invalid text and line counts."""
    return ingest.decode_files(read_repartitioned_files(spark, data_dir))


def _parse_by_extension(
    spark: SparkSession, data_dir: str, file_format: str
) -> DataFrame:
    """Restore only the files whose extension matches `file_format` and parse them as such."""
    zone = restore_raw_zone(spark, data_dir, ingest.path_matches_format(file_format))
    return ingest.parse_files(zone.files(), file_format)


def _to_readings(parsed: DataFrame, *lineage_cols: str) -> DataFrame:
    return coerce_fields(ingest.extract_records(parsed)).select(
        "path", *lineage_cols, *READINGS_SCHEMA.names
    )


def ingest_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON Lines files and write a per-file report of skipped malformed lines."""
    zone = restore_raw_zone(spark, data_dir, ingest.path_matches_format("jsonl"))
    lines = checkpoint_to_parquet(read_json_lines(zone), "json-lines")
    report_path = f"{create_scratch_folder(spark, 'ingest')}/skipped_lines"
    skipped_lines(lines).write.parquet(report_path)
    log.info("The skipped lines of each file are counted in %s", report_path)
    return lines.filter("parsed").select("path", *READINGS_SCHEMA.names)


def ingest_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files that contain a single JSON array of readings."""
    return _to_readings(_parse_by_extension(spark, data_dir, "json_array"))


def ingest_concatenated_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stream delivery files, which contain concatenated JSON objects with no delimiter."""
    return _to_readings(
        _parse_by_extension(spark, data_dir, "concatenated_json"), "record_no"
    )


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files using each file's own header."""
    return _to_readings(_parse_by_extension(spark, data_dir, "csv"))


def ingest_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire raw zone, detecting each file's format from its content."""
    parsed = ingest.parse_files(restore_raw_zone(spark, data_dir).files())
    return _to_readings(parsed, "record_no", "format")


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each raw file's format, record count and skipped lines, or why it had no records."""
    parsed = ingest.parse_files(read_repartitioned_files(spark, data_dir))
    return ingest.extract_file_outcomes(parsed).drop("size_bytes")


def field_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields present per hour to detect schema drift (new, renamed or missing fields)."""
    return audit_schema_drift(
        ingest.read_records(read_repartitioned_files(spark, data_dir))
    )


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone into a few gzipped JSON Lines files per hour, preserving all records."""
    return compact(
        restore_raw_zone(spark, data_dir),
        RawZone(spark, create_scratch_folder(spark, "compact")),
    )


def coerce_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sensor and time strings to numbers and UTC timestamps; invalid values become null."""
    return coerce_columns(load_repartitioned(spark, data_dir, "text_records"))


COERCE_TEXT_RECORDS_SQL = r"""
    WITH split AS (
        SELECT *, regexp_extract(
            timestamp,
            '^ *(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?'
                || '(Z|[+-]\d\d:\d\d)?)? *$',
            ['day', 'minute', 'second', 'zone']
        ) AS part
        FROM text_records
    )
    SELECT
        try_cast(
            part.day || ' ' || coalesce(nullif(part.minute, ''), '00:00')
                || coalesce(nullif(part.second[:10], ''), ':00')
                || coalesce(nullif(part.zone, ''), 'Z')
            AS TIMESTAMPTZ
        ) AS timestamp,
        device_id,
        if(
            regexp_full_match(
                COLUMNS('sensor_.'), '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *'
            ),
            try_cast(COLUMNS('sensor_.') AS DOUBLE),
            NULL
        ) AS "\0",
        location, dt, hour
    FROM split
"""


def recover_timestamps(
    spark: SparkSession,
    data_dir: str,
    time_formats: Sequence[str] = _OTHER_TIME_FORMATS,
) -> DataFrame:
    """Parse epoch and slash-separated timestamps and report the format each one matched."""
    records = load_repartitioned(spark, data_dir, "text_records")
    timestamps = records.select("timestamp", "device_id", *HOUR_KEYS)
    return cleaning.recover_timestamps(timestamps, time_formats)


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incomplete text records and count the dropped rows by hour and reason."""
    quarantine = get_quarantine_table(spark, create_scratch_folder(spark, "quarantine"))
    return quarantine_incomplete(
        load_repartitioned(spark, data_dir, "text_records"), quarantine
    )


CLEANING_LOSSES_SQL = f"""
    SELECT dt, hour, count(*) AS records,
        count(*) FILTER (sensor_a IS NULL) AS missing_a,
        count(*) FILTER (sensor_b IS NULL) AS missing_b,
        count(*) FILTER (sensor_c IS NULL) AS missing_c,
        count(*) FILTER (NOT complete) AS dropped,
        count(*) FILTER (complete) AS kept,
        count(*) FILTER (complete AND timestamp IS NULL) AS kept_without_time,
        count(*) FILTER (complete AND device_id IS NULL) AS kept_without_device
    FROM (
        SELECT *, sensor_a + sensor_b + sensor_c IS NOT NULL AS complete
        FROM ({COERCE_TEXT_RECORDS_SQL})
    )
    GROUP BY ALL
"""
