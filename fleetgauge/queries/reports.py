"""Standard reports computed directly from the readings table.

Date-filtered reports clean and score only the requested days.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import reports
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.queries.inputs import DAY, EARLIER_DAY, curated, readings
from fleetgauge.queries.sql_fragments import ANOMALIES, CURATED, percent_sql

_DAY_CURATED = f"(FROM {CURATED} WHERE dt = '{DAY}')"
_DAY_ANOMALIES = f"(FROM {ANOMALIES} WHERE dt = '{DAY}')"


def _detect_anomalies_for_day(
    spark: SparkSession, data_dir: str, day: str
) -> DataFrame:
    return detect_anomalies(reports.filter_on_day(readings(spark, data_dir), day))


def recent_readings(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the 10 latest curated readings for `day`."""
    return reports.recent_readings(curated(spark, data_dir), day)


RECENT_READINGS_SQL = f"""
    SELECT * FROM {_DAY_CURATED}
    ORDER BY timestamp DESC, device_id, sensor_a, sensor_b, sensor_c, location, hour LIMIT 10
"""


def recent_anomalies(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the 10 latest anomaly rows for `day`."""
    return reports.recent_anomalies(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


RECENT_ANOMALIES_SQL = f"""
    SELECT * FROM {_DAY_ANOMALIES}
    ORDER BY timestamp DESC, device_id, sensor_a, sensor_b, sensor_c, metric, median, mad,
        robust_z, hour
    LIMIT 10
"""


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated readings per day."""
    return reports.daily_record_counts(curated(spark, data_dir))


DAILY_RECORD_COUNTS_SQL = f"""
    SELECT dt, count(*) AS record_count FROM {CURATED} GROUP BY dt ORDER BY dt DESC
"""


def anomalies_by_hour(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Count anomaly rows per hour for `day`."""
    return reports.anomalies_by_hour(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


ANOMALIES_BY_HOUR_SQL = f"""
    SELECT dt, hour, count(*) AS anomaly_count FROM {_DAY_ANOMALIES} GROUP BY ALL ORDER BY ALL
"""


def top_anomalous_devices(
    spark: SparkSession, data_dir: str, day: str = DAY
) -> DataFrame:
    """Return the top 10 devices by anomaly count for `day`."""
    return reports.top_anomalous_devices(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


TOP_ANOMALOUS_DEVICES_SQL = f"""
    SELECT device_id, count(*) AS anomaly_count FROM {_DAY_ANOMALIES}
    GROUP BY ALL ORDER BY anomaly_count DESC, device_id LIMIT 10
"""


def anomalies_by_metric(
    spark: SparkSession, data_dir: str, day: str = DAY
) -> DataFrame:
    """Count anomaly rows per sensor for `day`."""
    return reports.anomalies_by_metric(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


ANOMALIES_BY_METRIC_SQL = f"""
    SELECT metric, count(*) AS anomaly_count FROM {_DAY_ANOMALIES}
    GROUP BY ALL ORDER BY anomaly_count DESC, metric
"""


def most_severe_anomalies(
    spark: SparkSession, data_dir: str, day: str = DAY
) -> DataFrame:
    """Return the 20 most severe anomalies with `abs(robust_z) > 5` for `day`."""
    return reports.most_severe_anomalies(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


MOST_SEVERE_ANOMALIES_SQL = f"""
    SELECT device_id, metric, robust_z, timestamp FROM {_DAY_ANOMALIES} WHERE abs(robust_z) > 5
    ORDER BY abs(robust_z) DESC, device_id, metric, robust_z, timestamp LIMIT 20
"""


def hourly_anomaly_trend(
    spark: SparkSession, data_dir: str, since: str = EARLIER_DAY
) -> DataFrame:
    """Return the hourly anomaly count and mean severity from `since` onward."""
    anomalies = detect_anomalies(
        reports.filter_since_day(readings(spark, data_dir), since)
    )
    return reports.hourly_anomaly_trend(anomalies, since)


HOURLY_ANOMALY_TREND_SQL = f"""
    SELECT dt, hour, count(*) AS anomaly_count, avg(abs(robust_z)) AS avg_severity
    FROM {ANOMALIES} WHERE dt >= '{EARLIER_DAY}' GROUP BY ALL ORDER BY ALL
"""


def daily_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate anomalies by day: row count, affected devices, and mean and maximum severity."""
    return reports.daily_anomaly_summary(detect_anomalies(readings(spark, data_dir)))


DAILY_ANOMALY_SUMMARY_SQL = f"""
    SELECT dt, count(*) AS total_anomalies, count(DISTINCT device_id) AS affected_devices,
        avg(severity) AS avg_severity, max(severity) AS max_severity
    FROM (SELECT *, abs(robust_z) AS severity FROM {ANOMALIES}) GROUP BY ALL ORDER BY ALL DESC
"""


def device_health(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Compute device anomaly rates, joining each reading to all anomalies of its device-hour."""
    return reports.device_health(
        curated(spark, data_dir), _detect_anomalies_for_day(spark, data_dir, day), day
    )


DEVICE_HEALTH_SQL = f"""
    SELECT device_id, location, count(device_id) AS total_readings, count(metric) AS anomaly_count,
        {percent_sql("anomaly_count", "total_readings")} AS anomaly_rate_percent
    FROM {_DAY_CURATED} LEFT JOIN {_DAY_ANOMALIES} USING (device_id, hour)
    GROUP BY device_id, location ORDER BY anomaly_rate_percent DESC, device_id, location
"""


def silent_devices(
    spark: SparkSession, data_dir: str, earlier_day: str = EARLIER_DAY, day: str = DAY
) -> DataFrame:
    """Return devices seen on `earlier_day` but not on `day`, with SQL `NOT IN` null semantics."""
    return reports.silent_devices(curated(spark, data_dir), earlier_day, day)


SILENT_DEVICES_SQL = f"""
    SELECT device_id, location FROM {CURATED}
    WHERE dt = '{EARLIER_DAY}' AND device_id NOT IN (SELECT device_id FROM {_DAY_CURATED})
    GROUP BY ALL
"""


def sensor_distribution(
    spark: SparkSession, data_dir: str, since: str = EARLIER_DAY
) -> DataFrame:
    """Return each sensor's daily mean and dispersion statistics from `since` onward."""
    return reports.sensor_distribution(curated(spark, data_dir), since)


def _moments_sql(sensor: str) -> str:
    """Build SQL for a sensor's mean and standard deviation.

    DuckDB's `stddev_samp` raises on infinite values, so the expression emulates Spark's NaN result.
    """
    stddev_expr = (
        f"stddev_samp(if(isfinite({sensor}), {sensor}, 0)) + sum({sensor} * 0)"
    )
    return f"avg({sensor}) AS avg_{sensor}, {stddev_expr} AS stddev_{sensor}"


SENSOR_DISTRIBUTION_SQL = f"""
    SELECT dt, {_moments_sql("sensor_a")},
        min(sensor_a) AS min_sensor_a, max(sensor_a) AS max_sensor_a,
        {_moments_sql("sensor_b")}, {_moments_sql("sensor_c")}
    FROM {CURATED} WHERE dt >= '{EARLIER_DAY}' GROUP BY ALL ORDER BY ALL
"""


def severity_distribution(
    spark: SparkSession, data_dir: str, day: str = DAY
) -> DataFrame:
    """Count anomaly rows per severity band for `day`."""
    return reports.severity_distribution(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


# Each severity band is defined by its inclusive upper bound.
SEVERITY_DISTRIBUTION_SQL = f"""
    WITH bands (severity_level, up_to) AS (
        VALUES ('Low (3-4)', 4), ('Medium (4-6)', 6), ('High (6-8)', 8),
            ('Critical (>8)', 'inf'::DOUBLE)
    )
    SELECT (SELECT arg_min(severity_level, up_to) FROM bands WHERE abs(robust_z) <= up_to)
            AS severity_level,
        count(*) AS anomaly_count
    FROM {_DAY_ANOMALIES} GROUP BY 1 ORDER BY 2 DESC, 1
"""


def anomaly_timeseries(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return anomaly counts per exact timestamp on `day` for the anomaly chart."""
    return reports.anomaly_timeseries(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


ANOMALY_TIMESERIES_SQL = f"""
    SELECT timestamp, count(*) AS anomaly_count FROM {_DAY_ANOMALIES} GROUP BY ALL ORDER BY ALL
"""


def sensor_timeseries(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return mean sensor values per exact timestamp on `day` for the sensor chart."""
    return reports.sensor_timeseries(curated(spark, data_dir), day)


SENSOR_TIMESERIES_SQL = rf"""
    SELECT timestamp, avg(COLUMNS('sensor_.')) AS "avg_\0" FROM {_DAY_CURATED}
    GROUP BY ALL ORDER BY ALL
"""


def total_anomalies(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the anomaly row count for `day` as a single value."""
    return reports.total_anomalies(_detect_anomalies_for_day(spark, data_dir, day), day)


TOTAL_ANOMALIES_SQL = f"SELECT count(*) AS total_anomalies FROM {_DAY_ANOMALIES}"


def active_devices(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the distinct count of reporting devices for `day` as a single value."""
    return reports.active_devices(curated(spark, data_dir), day)


ACTIVE_DEVICES_SQL = (
    f"SELECT count(DISTINCT device_id) AS active_devices FROM {_DAY_CURATED}"
)


def average_severity(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the mean anomaly severity for `day` as a single value."""
    return reports.average_severity(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


AVERAGE_SEVERITY_SQL = (
    f"SELECT round(avg(abs(robust_z)), 2) AS avg_severity FROM {_DAY_ANOMALIES}"
)


def recent_critical_anomalies(
    spark: SparkSession, data_dir: str, day: str = DAY
) -> DataFrame:
    """Return the 50 latest anomalies with `abs(robust_z) > 6` for `day`."""
    return reports.recent_critical_anomalies(
        _detect_anomalies_for_day(spark, data_dir, day), day
    )


RECENT_CRITICAL_ANOMALIES_SQL = f"""
    SELECT timestamp, device_id, metric, robust_z FROM {_DAY_ANOMALIES} WHERE abs(robust_z) > 6
    ORDER BY timestamp DESC, device_id, metric, robust_z LIMIT 50
"""


def table_row_counts(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Return the curated and anomaly row counts for `day`."""
    anomalies = _detect_anomalies_for_day(spark, data_dir, day)
    return reports.table_row_counts(curated(spark, data_dir), anomalies, day)


TABLE_ROW_COUNTS_SQL = f"""
    SELECT * FROM (
        VALUES ('iot_curated', (SELECT count(*) FROM {_DAY_CURATED})),
            ('iot_anomalies', (SELECT count(*) FROM {_DAY_ANOMALIES}))
    ) AS counts (table_name, row_count)
"""


def data_quality(spark: SparkSession, data_dir: str, day: str = DAY) -> DataFrame:
    """Count records, devices and null sensor values per hour in uncleaned readings for `day`."""
    return reports.data_quality(readings(spark, data_dir), day)


DATA_QUALITY_SQL = rf"""
    SELECT dt, hour, count(*) AS total_records, count(DISTINCT device_id) AS unique_devices,
        count(*) - count(COLUMNS('sensor_.')) AS "null_\0"
    FROM readings WHERE dt = '{DAY}' GROUP BY ALL ORDER BY ALL
"""


def partition_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of every curated partition, for cost planning."""
    return reports.partition_volume(curated(spark, data_dir))


PARTITION_VOLUME_SQL = f"""
    SELECT dt, hour, count(*) AS record_count, 100 * record_count AS estimated_bytes
    FROM {CURATED} GROUP BY dt, hour ORDER BY ALL DESC
"""
