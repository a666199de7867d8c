"""Curate readings that arrive as tables rather than as raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, create_map, when
from pyspark.sql.types import StringType, StructField, StructType

from fleetgauge.functions.coerce import to_number
from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.hours import Hour, count_by_hour
from fleetgauge.operators.cleaning import (
    coerce_columns,
    is_complete,
    summarize_cleaning_losses,
    require_columns,
)
from fleetgauge.operators.skew import group_size_hint
from fleetgauge.plans.hourly import detect_and_store_anomalies
from fleetgauge.schema import (
    CURATED_SCHEMA,
    DEVICE_HOUR_KEYS,
    HOUR_KEYS,
    READINGS_SCHEMA,
    SENSORS,
)
from fleetgauge.scratch import checkpoint
from fleetgauge.session import scan_partition_sizing
from fleetgauge.sources.hourly_table import HourlyTable
from fleetgauge.sources.store import Store

_QUARANTINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("missing", *READINGS_SCHEMA.names)]
)


def write_curated_hours(readings: DataFrame, store: Store) -> list[Hour]:
    """Overwrite the curated partition of every hour in `readings`, and return those hours."""
    require_columns(readings, READINGS_SCHEMA.names)
    row_counts = count_by_hour(readings, is_complete())
    _replace_curated(readings, store, row_counts)
    return sorted(row_counts)


def write_curated_and_anomalies(
    readings: DataFrame, store: Store, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Overwrite the curated and anomaly partitions of every hour in `readings`.

    One pass counts the rows per hour, to size output files, and per device-hour, for the detector.
    """
    require_columns(readings, READINGS_SCHEMA.names)
    group_sizes = readings.groupBy(*DEVICE_HOUR_KEYS).agg(
        count_if(is_complete()).alias("rows")
    )
    hourly_stats = (
        group_sizes.groupBy(*HOUR_KEYS).agg(F.sum("rows"), F.max("rows")).collect()
    )
    row_counts = {Hour(dt, hour): row_count for dt, hour, row_count, _ in hourly_stats}
    _replace_curated(readings, store, row_counts)
    max_group_size = max((group_size for *_, group_size in hourly_stats), default=0)
    total_rows = sum(row_counts.values())
    with scan_partition_sizing(store.spark, total_rows), group_size_hint(
        store.spark, max_group_size, total_rows
    ):
        detect_and_store_anomalies(
            readings, store, dict.fromkeys(row_counts, threshold)
        )


def _replace_curated(
    readings: DataFrame, store: Store, row_counts: dict[Hour, int]
) -> None:
    empty_map = create_map().cast(CURATED_SCHEMA["extra"].dataType)
    store.curated.replace(
        readings.filter(is_complete()).withColumn("extra", empty_map), row_counts
    )


def get_quarantine_table(spark: SparkSession, path: str) -> HourlyTable:
    """Return the table of rejected raw records; `missing` lists sensors with no numeric value."""
    return HourlyTable(spark, path, _QUARANTINE_SCHEMA)


def quarantine_incomplete(records: DataFrame, quarantine: HourlyTable) -> DataFrame:
    """Quarantine the raw string records that cleaning drops, and return an hourly loss summary."""
    loss_summary = checkpoint(summarize_cleaning_losses(coerce_columns(records)))
    dropped_counts = {
        Hour(row.dt, row.hour): row.dropped for row in loss_summary.collect()
    }
    missing_sensors = concat_ws(
        ",", *(when(to_number(col(name)).isNull(), name) for name in SENSORS)
    )
    quarantine.replace(
        records.withColumn("missing", missing_sensors).filter("missing != ''"),
        dropped_counts,
    )
    return loss_summary
