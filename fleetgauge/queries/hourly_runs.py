"""Queries that execute the hourly job in each of its modes and audit its runs."""

import logging
from collections import Counter
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    format_string,
    left,
    lit,
    map_keys,
    sort_array,
)

from fleetgauge.hours import Hour
from fleetgauge.operators import audits
from fleetgauge.operators.cleaning import missing_fields_bitmask, coerce_fields
from fleetgauge.plans import hourly, reruns
from fleetgauge.plans.backfill import DEFAULT_FIRST_HOUR, backfill
from fleetgauge.plans.inventory import stored_hours
from fleetgauge.plans.reconciliation import reconcile
from fleetgauge.queries.inputs import (
    LOGICAL_TIME,
    read_archived_files,
    read_repartitioned_files,
    create_catalog,
    create_store,
    restore_raw_zone,
)
from fleetgauge.queries.sql_fragments import HOUR_FILES
from fleetgauge.schema import DEVICE_HOUR_KEYS, HOUR_KEYS, READINGS_SCHEMA, SENSORS
from fleetgauge.scratch import checkpoint, checkpoint_to_parquet
from fleetgauge.sources.catalog import TABLES
from fleetgauge.sources.datasets import load
from fleetgauge.sources.ingest import read_records
from fleetgauge.sources.outbox import log_alert
from fleetgauge.sources.raw_zone import INGEST_FOLDER
from fleetgauge.sources.store import ANOMALY_FOLDER, CURATED_FOLDER, Store
from fleetgauge.streaming.file_refresh import FileRefresh
from fleetgauge.streaming.replay import replay_files

log = logging.getLogger(__name__)

_RUNS_WITH_PARTITION = (
    "(SELECT *, logical_ts[:10] AS dt, logical_ts[12:13] AS hour FROM hour_runs)"
)


def hourly_batch_run(
    spark: SparkSession, data_dir: str, logical_time: str = LOGICAL_TIME
) -> DataFrame:
    """Run the hourly job for one hour and return the resulting anomaly table."""
    in_hour = col("path").startswith(
        f"{INGEST_FOLDER}/{Hour.holding(logical_time).folder}/"
    )
    zone = restore_raw_zone(spark, data_dir, in_hour)
    store = create_store(spark)
    outbox = store.outbox(notify=log_alert)
    outcome = hourly.run_hour(spark, logical_time, zone.root, store.root, target=outbox)
    log.info("The run for %s ended with: %s", logical_time, outcome)
    return store.anomalies.read()


def backfill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all past hours in one job and return the resulting anomaly table."""
    zone = restore_raw_zone(spark, data_dir)
    store = create_store(spark)
    backfill(spark, DEFAULT_FIRST_HOUR, None, zone.root, store.root)
    return store.anomalies.read()


def curate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the entire raw zone and return the stored rows with the names of unknown fields."""
    store = create_store(spark)
    hourly.log_failed_hours(
        hourly.curate(restore_raw_zone(spark, data_dir).files(), store)
    )
    extra_fields = array_join(sort_array(map_keys("extra")), ",")
    return store.curated.read().select(
        *READINGS_SCHEMA.names, extra_fields.alias("extra_fields")
    )


def hour_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the job outcome and per-stage row counts for each hour."""
    typed = coerce_fields(read_records(read_repartitioned_files(spark, data_dir)))
    parsed = checkpoint_to_parquet(
        typed.select(
            *DEVICE_HOUR_KEYS, *SENSORS, missing_fields_bitmask().alias("absent")
        ),
        "parsed",
    )
    return audits.audit_hour_status(read_archived_files(spark, data_dir), parsed)


def _build_store_from_runs(spark: SparkSession, data_dir: str) -> Store:
    store = create_store(spark)
    for batch in reruns.split_first_runs(load(spark, data_dir, "hour_runs")):
        reruns.apply_runs(
            batch, read_repartitioned_files(spark, data_dir), store, store.outbox()
        )
    return store


def rerun_hours_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each hour's first run, then its reruns, and return the final row counts."""
    runs = load(spark, data_dir, "hour_runs")
    store = _build_store_from_runs(spark, data_dir)
    count_cols = ["curated_rows", "anomaly_rows", "alerts"]
    return (
        reruns.get_latest_runs(runs)
        .join(stored_hours(store, store.outbox()), list(HOUR_KEYS), "left")
        .selectExpr(
            *HOUR_KEYS, "runs", "run_id AS last_run_id", "threshold", *count_cols
        )
        .fillna(0, count_cols)
    )


def reconcile_anomaly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hours scored at other thresholds to the default and count the changes."""
    store = _build_store_from_runs(spark, data_dir)
    diff_df = reconcile(spark, store.root)
    alerts = store.outbox().table.read().selectExpr(*HOUR_KEYS, "count AS alert_count")
    count_exprs = (
        "stored_rows AS rows_before",
        "missing",
        "surplus",
        "anomaly_rows AS rows_after",
    )
    return (
        stored_hours(store, store.outbox())
        .join(diff_df, list(HOUR_KEYS), "left")
        .selectExpr(*HOUR_KEYS, *count_exprs)
        .fillna(0)
        .join(alerts, list(HOUR_KEYS), "left")
    )


def run_hours_into_catalog(
    spark: SparkSession,
    data_dir: str,
    logical_time: str = LOGICAL_TIME,
    rerun_threshold: float = 8.0,
) -> DataFrame:
    """Count catalog table rows after a backfill, an hourly run, a file refresh and a rerun.

    The hourly run and the rerun both process the hour of `logical_time`. The rerun uses
    `rerun_threshold`.
    """
    catalog = create_catalog(spark, "run_hours_into_catalog")
    hour = Hour.holding(logical_time)
    catalog.declare()
    folder = f"{INGEST_FOLDER}/{hour.folder}/"
    is_later = left("path", lit(len(folder))) > folder
    zone = restore_raw_zone(spark, data_dir, ~is_later)
    archive = read_repartitioned_files(spark, data_dir)
    out_root = catalog.store.root
    database = catalog.database
    previous_hour = datetime.fromisoformat(logical_time) - timedelta(hours=1)
    refresh = FileRefresh(spark, out_root, zone, database=database)
    stages = (
        lambda: backfill(
            spark,
            DEFAULT_FIRST_HOUR,
            previous_hour,
            zone.root,
            out_root,
            database=database,
        ),
        lambda: hourly.run_hour(
            spark, logical_time, zone.root, out_root, database=database
        ),
        lambda: replay_files(refresh, archive.filter(is_later), deliveries=2),
        lambda: hourly.run_hour(
            spark, logical_time, zone.root, out_root, rerun_threshold, database=database
        ),
    )
    snapshots = []
    for stage_number, run_stage in enumerate(stages, start=1):
        run_stage()
        curated, anomalies = (
            catalog.table(table).groupBy(*HOUR_KEYS).agg(count("*").alias(name))
            for table, name in zip(TABLES, ("curated_rows", "anomaly_rows"))
        )
        counts = curated.join(anomalies, list(HOUR_KEYS), "full").fillna(0)
        snapshots.append(
            checkpoint(counts.select(lit(stage_number).alias("stage"), "*"))
        )
    return reduce(DataFrame.union, snapshots)


class _BackfillInterrupted(Exception):
    """Raised to interrupt a backfill between two writes."""


def resume_stopped_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill halfway, resume it and return the stored row counts.

    The failure is injected after the second step writes its curated rows and before it writes
    anything else, which is the worst case for consistency between the tables.
    """
    zone = restore_raw_zone(spark, data_dir)
    store = create_store(spark)
    backfill_args = spark, DEFAULT_FIRST_HOUR, None, zone.root, store.root
    options = {
        "target": store.outbox(),
        "ledger": f"{store.root}/ledger",
        "hours_per_step": max(1, (len(zone.hours()) + 1) // 2),
    }
    write_counts = Counter()

    def interrupt_second_step(table: str) -> None:
        write_counts[table] += 1
        if write_counts["curated"] == 2:
            raise _BackfillInterrupted

    try:
        backfill(*backfill_args, **options, on_stored=interrupt_second_step)
    except _BackfillInterrupted:
        backfill(*backfill_args, **options)
    return stored_hours(store, store.outbox())


def run_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's hour, input and output prefixes, and input file count and size."""
    runs = load(spark, data_dir, "hour_runs")
    file_stats = audits.count_files_seen_by_runs(
        runs, read_archived_files(spark, data_dir)
    )
    folders = {
        "raw": INGEST_FOLDER,
        "curated": CURATED_FOLDER,
        "anomaly": ANOMALY_FOLDER,
    }
    prefixes = (
        format_string(f"{folder}/dt=%s/hour=%s/", *HOUR_KEYS).alias(f"{name}_prefix")
        for name, folder in folders.items()
    )
    return file_stats.select(
        "run_id", "hour_start", *HOUR_KEYS, *prefixes, "files", "size_bytes"
    )


RUN_INPUTS_SQL = f"""
    SELECT run_id, (runs.dt || ' ' || runs.hour || ':00:00+00')::TIMESTAMPTZ AS hour_start,
        runs.dt, runs.hour,
        printf('iot/ingest/dt=%s/hour=%s/', runs.dt, runs.hour) AS raw_prefix,
        printf('iot/curated/dt=%s/hour=%s/', runs.dt, runs.hour) AS curated_prefix,
        printf('iot/anomalies/dt=%s/hour=%s/', runs.dt, runs.hour) AS anomaly_prefix,
        count(path) AS files, coalesce(sum(octet_length(content)), 0)::BIGINT AS size_bytes
    FROM {_RUNS_WITH_PARTITION} AS runs LEFT JOIN {HOUR_FILES} AS found
        ON found.dt = runs.dt AND found.hour = runs.hour AND landed_at <= started_at
    GROUP BY run_id, runs.dt, runs.hour
"""


def missed_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files missed by every run of their hour, to identify hours that need a rerun."""
    return audits.find_missed_files(
        read_archived_files(spark, data_dir), load(spark, data_dir, "hour_runs")
    )


MISSED_FILES_AUDIT_SQL = f"""
    SELECT path, dt, hour, landed_at, max(started_at) AS last_run_at,
        (epoch_us(landed_at) - epoch_us(last_run_at)) // 1000000 AS late_seconds
    FROM {HOUR_FILES} LEFT JOIN {_RUNS_WITH_PARTITION} USING (dt, hour)
    GROUP BY path, dt, hour, landed_at
    HAVING last_run_at IS NULL OR landed_at > last_run_at
"""


def rerun_missed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess only the hours with missed files and return the stored row counts."""
    runs = load(spark, data_dir, "hour_runs")
    store = create_store(spark)
    reruns.rerun_hours_with_missed_files(
        runs, read_repartitioned_files(spark, data_dir), store, store.outbox()
    )
    return stored_hours(store, store.outbox())
