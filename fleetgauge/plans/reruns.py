"""Apply a run log so that each hour's stored output reflects its latest run.

A run processes the hour given by its `logical_ts`, reads the files that landed by its `started_at`,
and may override the default `threshold`. Runs are ordered by `started_at`, then `run_id`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, min_by, struct, unix_micros

from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.hours import Hour, count_by_hour, in_hours, join_hourly_values
from fleetgauge.operators.audits import with_run_partition, find_missed_files
from fleetgauge.plans.hourly import HourOutcome, process_files
from fleetgauge.schema import HOUR_KEYS
from fleetgauge.sources.outbox import Outbox
from fleetgauge.sources.store import Store


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each hour's run count and latest run.

    The output columns are `(dt, hour, runs, started_at, run_id, threshold)`.
    """
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD)).alias("threshold")
    latest = F.max(struct("started_at", "run_id", threshold)).alias("latest")
    per_hour = (
        with_run_partition(runs)
        .groupBy(*HOUR_KEYS)
        .agg(count("*").alias("runs"), latest)
    )
    return per_hour.select(*HOUR_KEYS, "runs", "latest.*")


def split_first_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a run log into each hour's first run and the subsequent retries and reruns."""
    first_run_id = min_by("run_id", struct("started_at", "run_id")).alias("run_id")
    first_runs = with_run_partition(runs).groupBy(*HOUR_KEYS).agg(first_run_id)
    return runs.join(first_runs, "run_id", "semi"), runs.join(
        first_runs, "run_id", "anti"
    )


def apply_runs(
    runs: DataFrame, files: DataFrame, store: Store, outbox: Outbox
) -> list[HourOutcome]:
    """Apply runs that are newer than all previously applied runs. `files` must have `landed_at`.

    Only the latest run of each hour is executed. Its input includes every file the earlier runs
    read, so it would overwrite anything they wrote.
    """
    latest_runs = (
        get_latest_runs(runs).withColumn("started", unix_micros("started_at")).collect()
    )
    thresholds = {Hour(run.dt, run.hour): run.threshold for run in latest_runs}
    start_times = {Hour(run.dt, run.hour): run.started for run in latest_runs}
    input_files = join_hourly_values(files, "started", start_times).filter(
        "unix_micros(landed_at) <= started"
    )
    return process_files(input_files, store, thresholds, outbox)


def rerun_hours_with_missed_files(
    runs: DataFrame, files: DataFrame, store: Store, outbox: Outbox
) -> list[HourOutcome]:
    """Reprocess each hour that has a file missed by every run, using its latest run's threshold."""
    latest_thresholds = {
        Hour(run.dt, run.hour): run.threshold for run in get_latest_runs(runs).collect()
    }
    stale_hours = count_by_hour(find_missed_files(files, runs))
    thresholds = {
        hour: latest_thresholds.get(hour, DEFAULT_THRESHOLD) for hour in stale_hours
    }
    return process_files(files.filter(in_hours(stale_hours)), store, thresholds, outbox)
