"""Baseline, scoring, anomaly detection and alerting queries over the readings table."""

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.robust import DEFAULT_THRESHOLD, replace_zero_mad
from fleetgauge.hours import Hour, count_by_hour, join_hourly_values
from fleetgauge.operators import alerts, detection
from fleetgauge.operators.baselines import series_baselines
from fleetgauge.operators.peeling import trim_outliers_iteratively
from fleetgauge.plans import hourly
from fleetgauge.queries.inputs import create_store, readings
from fleetgauge.queries.sql_fragments import (
    ANOMALIES,
    CURATED,
    SCORES,
    flagged_sql,
    scores_sql,
    unpivot_sensors_sql,
)
from fleetgauge.schema import DEVICE_HOUR_KEYS, HOUR_KEYS, LOCATION_HOUR_KEYS
from fleetgauge.session import scan_partition_sizing
from fleetgauge.sources.outbox import log_alert
from fleetgauge.sources.store import Store

_SCORE_COLUMNS = ("timestamp", "metric", "value", "median", "mad", "robust_z")


def device_hour_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and MAD per device, hour and sensor."""
    baselines = series_baselines(detection.filter_scorable(readings(spark, data_dir)))
    return baselines.withColumn("mad", replace_zero_mad(baselines["mad"]))


DEVICE_HOUR_BASELINES_SQL = f"""
    SELECT DISTINCT dt, hour, device_id, metric, n, median, mad FROM {SCORES}
"""


def robust_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor value's robust z-score against its device-hour baseline."""
    scores = detection.score_values(readings(spark, data_dir).drop("location"))
    return scores.select(*DEVICE_HOUR_KEYS, *_SCORE_COLUMNS)


ROBUST_ZSCORES_SQL = f"""
    SELECT dt, hour, device_id, timestamp, metric, value, median, mad, robust_z FROM {SCORES}
"""


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensor values that are outliers for their device and hour."""
    return detection.detect_anomalies(readings(spark, data_dir))


DETECT_ANOMALIES_SQL = f"SELECT * FROM {ANOMALIES}"


def detect_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers against the baseline of all devices in the same location and hour."""
    flagged = detection.flag_values(readings(spark, data_dir), keys=LOCATION_HOUR_KEYS)
    return flagged.select(*LOCATION_HOUR_KEYS, "device_id", *_SCORE_COLUMNS)


DETECT_BY_LOCATION_SQL = f"""
    SELECT dt, hour, location, device_id, timestamp, metric, value, median, mad, robust_z
    FROM {scores_sql(unpivot_sensors_sql(CURATED), "dt, hour, location, metric")}
    WHERE location IS NOT NULL AND {flagged_sql("robust_z")}
"""


def iterative_outlier_peeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers iteratively and return the trimmed baseline of each series."""
    return trim_outliers_iteratively(readings(spark, data_dir))


def top_devices_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top three devices by anomaly count in each hour."""
    return alerts.top_devices_per_hour(detect_anomalies(spark, data_dir))


TOP_DEVICES_PER_HOUR_SQL = f"""
    SELECT dt, hour,
        row_number() OVER (PARTITION BY dt, hour ORDER BY count(*) DESC, device_id)::INT AS rank,
        device_id, count(*) AS anomaly_count
    FROM {ANOMALIES} GROUP BY dt, hour, device_id QUALIFY rank <= 3
"""


def _build_store_with_alerts(spark: SparkSession, data_dir: str) -> Store:
    readings_df = readings(spark, data_dir)
    store = create_store(spark)
    row_counts = count_by_hour(readings_df)
    thresholds = dict.fromkeys(row_counts, DEFAULT_THRESHOLD)
    with scan_partition_sizing(spark, sum(row_counts.values())):
        hourly.detect_and_store_anomalies(readings_df, store, thresholds)
    hourly.sync_alerts(store, thresholds, store.outbox())
    return store


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the anomalies, queue one alert per affected hour and deliver the alerts to the log."""
    outbox = _build_store_with_alerts(spark, data_dir).outbox(notify=log_alert)
    outbox.deliver()
    return outbox.table.read()


def alert_redelivery(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Simulate a flaky notifier and report each alert's attempts, deliveries and status.

    The alert for hour of day h fails on its first h mod 4 delivery attempts.
    """
    store = _build_store_with_alerts(spark, data_dir)
    attempts = Counter()
    deliveries = Counter()

    def flaky_notify(_subject: str, message: str) -> None:
        hour = Hour.holding(json.loads(message)["hour"])
        attempts[hour] += 1
        if attempts[hour] <= int(hour.hour) % 4:
            raise ConnectionError("The notifier is down")
        deliveries[hour] += 1

    for _ in range(max_attempts):
        store.outbox(flaky_notify).deliver()
    status_df = join_hourly_values(store.outbox().status(), "attempts", attempts)
    status_df = join_hourly_values(
        status_df, "deliveries", {hour: deliveries[hour] for hour in attempts}
    )
    return status_df.select(*HOUR_KEYS, "subject", "attempts", "deliveries", "status")
