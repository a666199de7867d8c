"""Queries that replay recorded input through each streaming job, with a mid-run restart."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.alerts import read_messages
from fleetgauge.queries.inputs import readings
from fleetgauge.schema import HOUR_KEYS
from fleetgauge.scratch import create_scratch_folder
from fleetgauge.sources.datasets import load, load_repartitioned
from fleetgauge.sources.raw_zone import RawZone
from fleetgauge.streaming.curation import HourlyAlerts, StreamCuration
from fleetgauge.streaming.detection import WindowDetection
from fleetgauge.streaming.device_state import DeviceState
from fleetgauge.streaming.file_refresh import FileRefresh
from fleetgauge.streaming.history import HistoryScoring
from fleetgauge.streaming.job import StreamJob
from fleetgauge.streaming.panel import SensorPanel
from fleetgauge.streaming.raw_delivery import RawDelivery
from fleetgauge.streaming.replay import replay_files, replay_records
from fleetgauge.streaming.resends import ResendDeduplicator
from fleetgauge.streaming.silence import SilenceAlarms


def _run_stream_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> StreamJob:
    job = job_class(spark, create_scratch_folder(spark, job_class.name), **options)
    replay_records(job, load(spark, data_dir, "stream_records"))
    return job


def _get_replay_result(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _run_stream_job(job_class, spark, data_dir).result()


def incremental_file_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the tables incrementally as raw files land and return the final anomalies."""
    raw_zone = RawZone(spark, create_scratch_folder(spark, "raw"))
    job = FileRefresh(spark, create_scratch_folder(spark, FileRefresh.name), raw_zone)
    replay_files(job, load_repartitioned(spark, data_dir, "raw_files"))
    return job.result()


def stream_to_raw_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to hourly raw partitions and count stored and rejected records per hour."""
    return _get_replay_result(RawDelivery, spark, data_dir)


def stream_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode, cast and clean the stream into the curated table, quarantining invalid records."""
    return _get_replay_result(StreamCuration, spark, data_dir)


def stream_quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by arrival hour and reason."""
    return _run_stream_job(StreamCuration, spark, data_dir).quarantine_reasons()


def stream_detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in one-hour event-time windows with 10 minutes of allowed lateness."""
    return _get_replay_result(WindowDetection, spark, data_dir)


def stream_hourly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stream into the curated and anomaly tables, with one alert per arrival hour."""
    alerts = _get_replay_result(HourlyAlerts, spark, data_dir)
    return alerts.select(*HOUR_KEYS, "count", "max_abs_robust_z", "top_devices")


def stream_notify_closed_hours(
    spark: SparkSession, data_dir: str, threshold: float = 5.0
) -> DataFrame:
    """Send notifications as each hour of the stream closes and return the delivered messages."""
    notifications = []

    def record_notification(subject: str, message: str) -> None:
        notifications.append({"subject": subject, "message": message})

    _run_stream_job(
        HourlyAlerts, spark, data_dir, threshold=threshold, notify=record_notification
    )
    schema = pa.schema({"subject": pa.string(), "message": pa.string()})
    return read_messages(
        spark.createDataFrame(pa.Table.from_pylist(notifications, schema))
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records resent within 10 minutes of the previous copy and count the resends."""
    return _get_replay_result(ResendDeduplicator, spark, data_dir).drop("payload")


STREAM_DROP_RESENDS_SQL = """
    WITH marked AS (
        SELECT *,
            coalesce(epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER copies) > 600000000, true)
                AS is_kept
        FROM stream_records
        WINDOW copies AS (PARTITION BY partition_key, payload ORDER BY arrived_at, sequence_number)
    ), numbered AS (
        SELECT *, count(*) FILTER (is_kept) OVER copies AS run FROM marked
        WINDOW copies AS (PARTITION BY partition_key, payload ORDER BY arrived_at, sequence_number)
    )
    SELECT sequence_number, partition_key, arrived_at,
        count(*) OVER (PARTITION BY partition_key, payload, run) - 1 AS resends
    FROM numbered QUALIFY is_kept
"""


def stream_sensor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain reading counts, active devices and mean sensor values per five-minute window."""
    return _get_replay_result(SensorPanel, spark, data_dir)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each device's latest reading and reading count."""
    return _get_replay_result(DeviceState, spark, data_dir)


def stream_silence_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a partition key is inactive for more than an hour, and record when it resumes."""
    return _get_replay_result(SilenceAlarms, spark, data_dir)


STREAM_SILENCE_ALARMS_SQL = """
    SELECT partition_key, arrived_at AS last_seen,
        lead(arrived_at) OVER (PARTITION BY partition_key ORDER BY arrived_at) AS resumed_at
    FROM stream_records
    QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > arrived_at + INTERVAL 60 MINUTE
"""


def stream_score_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous readings on arrival, using each device's baseline from the previous day."""
    job = HistoryScoring(spark, create_scratch_folder(spark, HistoryScoring.name))
    job.store_baselines(readings(spark, data_dir))
    replay_records(job, load(spark, data_dir, "stream_records"))
    return job.result()
