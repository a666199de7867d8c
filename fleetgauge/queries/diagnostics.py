"""Device and anomaly detector diagnostics, computed from the readings table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import audits, diagnostics
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.queries.inputs import DAY, curated, readings
from fleetgauge.queries.sql_fragments import (
    ANOMALIES,
    CURATED,
    FINITE_SCORES,
    HOUR_START,
    SCORES,
    flagged_sql,
    percent_sql,
    scores_sql,
)

_FLAGGED_PREDICATE = flagged_sql("robust_z")


def device_health_per_reading(
    spark: SparkSession, data_dir: str, day: str = DAY
) -> DataFrame:
    """Compute each device's percentage of flagged readings on `day`, counting each reading once."""
    return diagnostics.device_health_per_reading(readings(spark, data_dir), day)


DEVICE_HEALTH_PER_READING_SQL = f"""
    SELECT device_id, location, count(DISTINCT reading) AS total_readings,
        count(DISTINCT reading) FILTER ({_FLAGGED_PREDICATE}) AS flagged_readings,
        {percent_sql("flagged_readings", "total_readings")} AS anomaly_rate_percent
    FROM {SCORES} WHERE dt = '{DAY}' GROUP BY device_id, location
"""


def silent_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, list the devices that have no readings but reported the previous day."""
    return diagnostics.silent_devices_daily(curated(spark, data_dir))


SILENT_DEVICES_DAILY_SQL = f"""
    WITH days AS (
        SELECT dt, (dt::DATE + 1)::TEXT AS silent_dt, device_id, count(*) AS previous_readings,
            max(hour) AS last_hour
        FROM {CURATED} WHERE device_id IS NOT NULL GROUP BY dt, device_id
    )
    SELECT silent_dt, device_id, previous_readings, last_hour
    FROM days ANTI JOIN days AS later ON later.device_id = days.device_id
        AND later.dt = days.silent_dt
    WHERE silent_dt <= (SELECT max(dt) FROM days)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies, affected devices and alert hours at each candidate threshold."""
    return diagnostics.threshold_sweep(readings(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
    WITH grid AS (
        SELECT threshold, unnest(['sensor_a', 'sensor_b', 'sensor_c']) AS metric
        FROM (SELECT unnest([3, 3.5, 4, 5, 6, 8])::DOUBLE AS threshold)
    )
    SELECT threshold, grid.metric, count(robust_z) AS anomaly_count,
        count(DISTINCT device_id) AS affected_devices, count(DISTINCT dt || hour) AS alert_hours
    FROM grid LEFT JOIN {SCORES} AS scores
        ON scores.metric = grid.metric AND {flagged_sql("robust_z", "threshold")}
    GROUP BY ALL
"""


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each hourly partition whose event time falls outside that hour."""
    return audits.count_late_readings(curated(spark, data_dir))


LATE_READING_AUDIT_SQL = f"""
    SELECT dt, hour,
        count(*) FILTER (timestamp >= opens AND timestamp < opens + INTERVAL 1 HOUR) AS on_time,
        count(*) FILTER (timestamp < opens) AS late,
        count(*) FILTER (timestamp >= opens + INTERVAL 1 HOUR) AS early,
        count(*) FILTER (timestamp IS NULL) AS undated,
        max((epoch_us(opens) - epoch_us(timestamp)) // 1000000) FILTER (timestamp < opens)
            AS max_late_seconds
    FROM (SELECT *, {HOUR_START} AS opens FROM {CURATED}) GROUP BY ALL
"""


def event_time_rescoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomaly flags that change when readings are scored by event-time hour."""
    return diagnostics.event_time_rescoring(readings(spark, data_dir))


_DATED_FOLDER_SCORES = f"""(
    SELECT dt, hour, device_id, timestamp, metric, value, robust_z AS folder_z,
        date_trunc('hour', timestamp AT TIME ZONE 'UTC') AS event_hour
    FROM {FINITE_SCORES} WHERE timestamp IS NOT NULL
)"""
EVENT_TIME_RESCORING_SQL = f"""
    SELECT dt, hour, device_id, timestamp, metric, value, folder_z, robust_z AS event_z,
        if({_FLAGGED_PREDICATE}, 'added', 'cleared') AS change
    FROM {scores_sql(_DATED_FOLDER_SCORES, "event_hour, device_id, metric")}
    WHERE {_FLAGGED_PREDICATE} != {flagged_sql("folder_z")}
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at one value for most of an hour and count the resulting anomalies."""
    return diagnostics.stuck_sensors(readings(spark, data_dir))


STUCK_SENSORS_SQL = f"""
    SELECT device_id, metric, count(DISTINCT dt || hour) AS judged_hours,
        count(DISTINCT dt || hour) FILTER (raw_mad = 0) AS stuck_hours,
        count(*) FILTER (raw_mad = 0 AND {_FLAGGED_PREDICATE}) AS inflated_anomalies,
        max({HOUR_START}) FILTER (raw_mad = 0) AS last_stuck_hour
    FROM {FINITE_SCORES} WHERE n >= 10 GROUP BY ALL HAVING stuck_hours > 0
"""


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive anomalous hours into episodes."""
    return diagnostics.find_anomaly_episodes(
        detect_anomalies(readings(spark, data_dir))
    )


ANOMALY_EPISODES_SQL = f"""
    SELECT device_id, metric, min(opens) AS first_hour, max(opens) AS last_hour,
        count(DISTINCT opens) AS hours, count(*) AS anomaly_count,
        max(abs(robust_z)) AS max_severity
    FROM (
        SELECT *, {HOUR_START} AS opens,
            dense_rank() OVER (PARTITION BY device_id, metric ORDER BY dt, hour) AS nth_hour
        FROM {ANOMALIES}
    )
    GROUP BY device_id, metric, epoch(opens) - 3600 * nth_hour
"""


def anomaly_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of flagged sensors and directions per day and location."""
    return diagnostics.anomaly_signatures(readings(spark, data_dir))


ANOMALY_SIGNATURES_SQL = f"""
    SELECT dt, location, signature, count(*) AS flagged_readings,
        count(DISTINCT device_id) AS devices
    FROM (
        SELECT reading, dt, location, device_id,
            string_agg(if({_FLAGGED_PREDICATE}, if(robust_z > 0, 'H', 'L'), 'N'), '' ORDER BY metric)
                AS signature
        FROM {SCORES} GROUP BY ALL
    )
    WHERE signature != 'NNN' GROUP BY ALL
"""


def baseline_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts by scoring each hour's median against the previous hour's baseline."""
    return diagnostics.baseline_shifts(readings(spark, data_dir))


BASELINE_SHIFTS_SQL = f"""
    WITH series AS (
        SELECT DISTINCT dt, hour, {HOUR_START} AS opens, device_id, metric, median, raw_mad
        FROM {FINITE_SCORES} WHERE n >= 10
    )
    SELECT later.dt, later.hour, later.device_id, later.metric, later.median,
        earlier.median AS previous_median, earlier.raw_mad AS previous_mad,
        0.6745::DOUBLE * (later.median - earlier.median) / earlier.raw_mad AS shift_z
    FROM series AS later JOIN series AS earlier ON earlier.device_id = later.device_id
        AND earlier.metric = later.metric AND earlier.opens + INTERVAL 1 HOUR = later.opens
    WHERE earlier.raw_mad != 0 AND abs(shift_z) >= 3.5
"""


def location_wide_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which most devices at a location are flagged on the same sensor."""
    return diagnostics.location_wide_incidents(readings(spark, data_dir))


LOCATION_WIDE_INCIDENTS_SQL = f"""
    SELECT dt, hour, location, metric, count(DISTINCT device_id) AS devices,
        count(DISTINCT device_id) FILTER ({_FLAGGED_PREDICATE}) AS flagged_devices
    FROM {SCORES} WHERE location IS NOT NULL
    GROUP BY ALL HAVING flagged_devices >= greatest(3, devices / 2)
"""


def device_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices whose clocks need correcting because they run ahead or have been reset."""
    return audits.clock_faults(curated(spark, data_dir))


DEVICE_CLOCK_FAULTS_SQL = f"""
    WITH judged AS (
        SELECT device_id, {HOUR_START} AS opens, epoch_us(timestamp) - epoch_us(opens) AS micros,
            micros >= 3600e6 AS is_ahead, micros < -365 * 86400e6 AS is_reset
        FROM {CURATED} WHERE device_id IS NOT NULL
    )
    SELECT device_id, count(*) AS readings, count(*) FILTER (is_ahead) AS ahead,
        count(*) FILTER (is_reset) AS reset,
        max(micros // 1000000 - 3600) FILTER (is_ahead) AS max_ahead_seconds,
        max(opens) FILTER (is_ahead OR is_reset) AS last_faulty_hour
    FROM judged GROUP BY device_id HAVING ahead + reset > 0
"""


def device_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hourly reporting gaps per device, which the daily report is too coarse to detect."""
    return audits.reporting_gaps(curated(spark, data_dir))


DEVICE_REPORTING_GAPS_SQL = f"""
    WITH active AS (SELECT DISTINCT device_id, {HOUR_START} AS opens FROM {CURATED})
    SELECT active.device_id, active.opens + INTERVAL 1 HOUR AS first_silent_hour,
        later.opens AS resumed_hour,
        (epoch(resumed_hour) - epoch(first_silent_hour))::BIGINT // 3600 AS silent_hours
    FROM active ASOF JOIN active AS later
        ON later.device_id = active.device_id AND active.opens < later.opens
    WHERE silent_hours > 0
"""
