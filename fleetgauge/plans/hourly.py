"""The hourly job: read raw files, write the curated and anomaly tables, and emit alerts.

Each step accepts any number of hours and processes them independently, so a single hour, a backfill
and a streaming refresh share the same code. Each step overwrites whole hourly partitions and reads
the previous step's stored output, so recovering from a failure only requires rerunning the hours.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.hours import Hour, join_hourly_values
from fleetgauge.operators.alerts import build_alerts
from fleetgauge.operators.cleaning import (
    MissingFieldsError,
    missing_fields_bitmask,
    coerce_fields,
    compute_hourly_record_stats,
    is_complete,
)
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.schema import CURATED_SCHEMA, DEVICE_HOUR_KEYS
from fleetgauge.scratch import staged
from fleetgauge.session import scan_partition_sizing
from fleetgauge.sources.catalog import Catalog
from fleetgauge.sources.ingest import read_records
from fleetgauge.sources.outbox import Outbox
from fleetgauge.sources.raw_zone import RawZone
from fleetgauge.sources.storage import qualify_path
from fleetgauge.sources.store import Store

log = logging.getLogger(__name__)

ProgressHook = Callable[[str], None]
"""Called with `curated`, `anomalies` and `alerts` after each is stored. Raising aborts the job."""


class HourOutcome(NamedTuple):
    """The processing result for one hour: row counts per step and any missing fields."""

    hour: Hour
    records: int = 0
    missing_fields: tuple[str, ...] = ()
    curated_rows: int = 0
    anomaly_rows: int = 0

    @property
    def status(self) -> str:
        """One of `no_data`, `missing_columns`, `no_rows`, `no_anomalies` and `anomalies`."""
        if not self.records:
            return "no_data"
        if self.missing_fields:
            return "missing_columns"
        if not self.curated_rows:
            return "no_rows"
        return "anomalies" if self.anomaly_rows else "no_anomalies"


def run_hour(
    spark: SparkSession,
    logical_time: datetime | str,
    raw_root: str,
    out_root: str,
    threshold: float = DEFAULT_THRESHOLD,
    target: Outbox | None = None,
    *,
    database: str | None = None,
    time_formats: Sequence[str] = (),
) -> str:
    """Process the hour containing `logical_time`.

    A failed write fails the run before any alert is emitted. A failed alert is only logged.
    See `process_files` for `database` and `time_formats`.

    Returns:
        The path of the hour's anomaly partition, or else `no_data`, `no_rows` or `no_anomalies`.

    Raises:
        MissingFieldsError: A required field is missing from every record. Nothing is written.
    """
    hour = Hour.holding(logical_time)
    store = Store(spark, out_root)
    files = RawZone(spark, raw_root).files([hour])
    options = {"database": database, "time_formats": time_formats}
    (outcome,) = process_files(files, store, {hour: threshold}, **options)
    if outcome.missing_fields:
        raise MissingFieldsError(outcome.missing_fields)
    if outcome.records:
        try:
            sync_alerts(store, {hour: threshold}, target)
        except Exception:
            log.exception("Could not emit the alert for %s", hour.folder)
    return store.anomalies.location(hour) if outcome.anomaly_rows else outcome.status


def process_files(
    files: DataFrame,
    store: Store,
    thresholds: Mapping[Hour, float],
    target: Outbox | None = None,
    on_stored: ProgressHook = lambda table: None,
    *,
    database: str | None = None,
    time_formats: Sequence[str] = (),
) -> list[HourOutcome]:
    """Run all steps for the hours in `thresholds`, given all the files of exactly those hours.

    Hours without records are skipped, so that expired raw files do not erase history. Hours missing
    a required field are also skipped. All other hours are overwritten, even with an empty result.

    Args:
        database: If given, partitions are registered in this database before any alert is emitted.
        time_formats: The names of the `TIME_FORMATS` to accept besides ISO-8601.
    """
    catalog = database and Catalog(store, database)
    if catalog:
        catalog.declare()
    outcomes = {outcome.hour: outcome for outcome in curate(files, store, time_formats)}
    valid_hours = {
        hour: thresholds[hour]
        for hour, outcome in outcomes.items()
        if not outcome.missing_fields
    }
    on_stored("curated")
    with scan_partition_sizing(
        store.spark, sum(outcomes[hour].curated_rows for hour in valid_hours)
    ):
        anomaly_counts = detect_and_store_anomalies(
            store.curated.read(valid_hours), store, valid_hours
        )
    if catalog:
        catalog.add_partitions(valid_hours)
    on_stored("anomalies")
    sync_alerts(store, valid_hours, target)
    on_stored("alerts")
    log_failed_hours(outcomes.values())
    return [
        outcomes.get(hour, HourOutcome(hour))._replace(
            anomaly_rows=anomaly_counts.get(hour, 0)
        )
        for hour in sorted(thresholds)
    ]


def curate(
    files: DataFrame, store: Store, time_formats: Sequence[str] = ()
) -> list[HourOutcome]:
    """Parse files, coerce types, check required fields, and write valid hours' complete rows."""
    typed = coerce_fields(read_records(files), time_formats)
    with staged(
        typed.select(*CURATED_SCHEMA.names, missing_fields_bitmask().alias("absent")),
        "typed",
    ) as readings:
        outcomes = [
            HourOutcome(Hour(dt, hour), records, tuple(missing), curated_rows)
            for dt, hour, records, missing, curated_rows in sorted(
                compute_hourly_record_stats(readings).collect()
            )
        ]
        row_counts = {
            outcome.hour: outcome.curated_rows
            for outcome in outcomes
            if not outcome.missing_fields
        }
        store.curated.replace(readings.filter(is_complete()), row_counts)
    return outcomes


def detect_and_store_anomalies(
    curated: DataFrame, store: Store, thresholds: Mapping[Hour, float]
) -> dict[Hour, int]:
    """Detect and write anomalies using each hour's threshold, and return the counts per hour."""
    if not thresholds:
        return {}
    readings = join_hourly_values(curated, "threshold", thresholds)
    anomalies = detect_anomalies(
        readings, col("threshold"), keys=(*DEVICE_HOUR_KEYS, "threshold")
    )
    return store.anomalies.write(anomalies, thresholds)


def sync_alerts(
    store: Store, thresholds: Mapping[Hour, float], target: Outbox | None
) -> None:
    """Sync the alerts for the given hours with their stored anomalies, if `target` is set."""
    if target is None or not thresholds:
        return
    anomalies = join_hourly_values(
        store.anomalies.read(thresholds), "threshold", thresholds
    )
    table_uri = qualify_path(store.spark, store.anomalies.path)
    target.emit(build_alerts(anomalies, col("threshold"), table_uri), thresholds)


def log_failed_hours(outcomes: Iterable[HourOutcome]) -> None:
    """Log each hour that was skipped for missing required fields, along with the field names."""
    for outcome in outcomes:
        if outcome.missing_fields:
            log.warning(
                "%s lacks fields: %s",
                outcome.hour.folder,
                ", ".join(outcome.missing_fields),
            )
