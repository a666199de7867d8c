"""Device diagnostics based on detected anomalies, and checks for faults the detector misses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from fleetgauge.functions.clock import (
    HOUR,
    add_days,
    hours_since_epoch,
    hour_start,
    format_hour,
    periods_since_epoch,
)
from fleetgauge.functions.robust import DEFAULT_THRESHOLD, is_flagged, robust_z
from fleetgauge.operators.baselines import (
    attach_baselines,
    series_baselines,
    with_baselines,
)
from fleetgauge.operators.cleaning import drop_null_keys, filter_finite_device_readings
from fleetgauge.operators.detection import (
    any_flagged,
    flag_values,
    filter_scorable,
    sensor_score,
    summarize_series,
    unpivot_scores,
)
from fleetgauge.operators.reports import filter_on_day, percent
from fleetgauge.operators.skew import split_by_group_size
from fleetgauge.schema import DEVICE_HOUR_KEYS, HOUR_KEYS, LOCATION_HOUR_KEYS, SENSORS

SWEEP_THRESHOLDS = (3.0, 3.5, 4.0, 5.0, 6.0, 8.0)

# Smaller samples give unreliable estimates of a sensor's median and MAD.
MIN_SAMPLE_SIZE = 10


def device_health_per_reading(
    readings: DataFrame, day: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute the anomaly rate per device and location, counting each reading once."""
    scorable = filter_scorable(filter_on_day(readings, day)).select(
        *DEVICE_HOUR_KEYS, "location", *SENSORS
    )
    return (
        with_baselines(scorable)
        .groupBy("device_id", "location")
        .agg(
            count("*").alias("total_readings"),
            count_if(any_flagged(threshold)).alias("flagged_readings"),
        )
        .withColumn(
            "anomaly_rate_percent", percent("flagged_readings", "total_readings")
        )
    )


def silent_devices_daily(curated: DataFrame) -> DataFrame:
    """For each day up to the latest, list devices that reported the day before but not that day."""
    device_readings = drop_null_keys(curated, ["device_id"])
    daily_activity = device_readings.groupBy("device_id", "dt").agg(
        count("*").alias("previous_readings"),
        format_hour(F.max(col("hour").cast("int"))).alias("last_hour"),
    )
    next_seen = lead("dt").over(Window.partitionBy("device_id").orderBy("dt"))
    silent_dt = col("silent_dt")
    return (
        daily_activity.withColumns(
            {"silent_dt": add_days(col("dt"), 1), "next_seen": next_seen}
        )
        .filter(~silent_dt.eqNullSafe(col("next_seen")))
        .filter(col("dt") < device_readings.agg(F.max("dt")).scalar())
        .select(silent_dt, "device_id", "previous_readings", "last_hour")
    )


def threshold_sweep(
    readings: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count anomalies, affected devices and alert hours per candidate threshold and sensor."""
    threshold = explode(lit([float(value) for value in thresholds])).alias("threshold")
    counts = (
        flag_values(readings.select(*DEVICE_HOUR_KEYS, *SENSORS), min(thresholds))
        .select(*DEVICE_HOUR_KEYS, "metric", "robust_z", threshold)
        .filter(is_flagged(col("robust_z"), col("threshold")))
        .groupBy("threshold", "metric")
        .agg(
            count("*").alias("anomaly_count"),
            count_distinct("device_id").alias("affected_devices"),
            count_distinct(*HOUR_KEYS).alias("alert_hours"),
        )
    )
    metric = explode(lit(list(SENSORS))).alias("metric")
    grid = (
        readings.sparkSession.range(1, numPartitions=1)
        .select(threshold)
        .select("*", metric)
    )
    return grid.join(counts, ["threshold", "metric"], "left").fillna(0)


def event_time_rescoring(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find values whose anomaly flag changes when scored by event hour instead of arrival hour.

    `change` is `cleared` if the value is flagged only in its arrival hour, and `added` if it is
    flagged only in its event hour.
    """
    valid_df = filter_finite_device_readings(readings).select(
        *DEVICE_HOUR_KEYS,
        "timestamp",
        *SENSORS,
        periods_since_epoch("timestamp", HOUR).alias("event_hour"),
    )
    arrival_scores = array(*map(sensor_score, SENSORS)).alias("folder_scores")
    arrival_scored = with_baselines(valid_df).select(*valid_df.columns, arrival_scores)

    keys = ("event_hour", "device_id")
    has_timestamp = col("timestamp").isNotNull()
    split = split_by_group_size(
        arrival_scored.filter(has_timestamp),
        keys,
        measure=valid_df.filter(has_timestamp),
    )
    position = array_position(lit(list(SENSORS)), col("metric")).cast("int")
    scores = unpivot_scores(attach_baselines(split, keys, SENSORS)).select(
        *DEVICE_HOUR_KEYS,
        "timestamp",
        "metric",
        "value",
        element_at("folder_scores", position).alias("folder_z"),
        col("robust_z").alias("event_z"),
    )
    arrival_flag, event_flag = (
        is_flagged(col(z), threshold) for z in ("folder_z", "event_z")
    )
    change = when(arrival_flag, "cleared").otherwise("added")
    return scores.filter(arrival_flag != event_flag).withColumn("change", change)


def stuck_sensors(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find sensors that repeat one value for most of an hour.

    The MAD of such an hour is zero, so any other value in it gets a very large score. These are
    counted as `inflated_anomalies`.
    """
    valid_df = filter_finite_device_readings(readings).select(
        *DEVICE_HOUR_KEYS, *SENSORS
    )
    series_stats = summarize_series(with_baselines(valid_df), threshold).filter(
        f"n >= {MIN_SAMPLE_SIZE}"
    )
    is_stuck = col("mad") == 0
    summary = series_stats.groupBy("device_id", "metric").agg(
        count("*").alias("judged_hours"),
        count_if(is_stuck).alias("stuck_hours"),
        F.sum(when(is_stuck, col("anomaly_count"))).alias("inflated_anomalies"),
        F.max(when(is_stuck, hour_start())).alias("last_stuck_hour"),
    )
    return summary.filter("stuck_hours > 0")


def find_anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """Merge a sensor's consecutive flagged hours into episodes, so a persistent fault is one row.

    The window input has one row per flagged hour, so the time range bounds each partition.
    """
    flagged_hours = anomalies.groupBy(*DEVICE_HOUR_KEYS, "metric").agg(
        count("*").alias("anomaly_count"),
        F.max(F.abs("robust_z")).alias("max_severity"),
    )
    sensor_window = Window.partitionBy("device_id", "metric").orderBy("number")
    return (
        flagged_hours.withColumn("number", hours_since_epoch())
        .withColumn("episode", col("number") - row_number().over(sensor_window))
        .groupBy("device_id", "metric", "episode")
        .agg(
            hour_start(F.min("number")).alias("first_hour"),
            hour_start(F.max("number")).alias("last_hour"),
            count("*").alias("hours"),
            F.sum("anomaly_count").alias("anomaly_count"),
            F.max("max_severity").alias("max_severity"),
        )
        .drop("episode")
    )


def anomaly_signatures(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count each combination of flagged sensors and directions, per day and location.

    A signature has one letter per sensor: `H` for high, `L` for low and `N` for not flagged.
    """

    def encode_score(score: Column) -> Column:
        return (
            when(~is_flagged(score, threshold), "N").when(score > 0, "H").otherwise("L")
        )

    baselined = with_baselines(
        filter_scorable(readings).select(*DEVICE_HOUR_KEYS, "location", *SENSORS)
    )
    return (
        baselined.withColumn(
            "signature", concat(*(encode_score(sensor_score(name)) for name in SENSORS))
        )
        .filter(col("signature") != "N" * len(SENSORS))
        .groupBy("dt", "location", "signature")
        .agg(
            count("*").alias("flagged_readings"),
            count_distinct("device_id").alias("devices"),
        )
    )


def location_wide_incidents(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD, min_devices: int = 3
) -> DataFrame:
    """Find the hours in which at least half of a location's devices are flagged on the same sensor.

    At least `min_devices` must be flagged, which suggests a location issue, not a device fault.
    """
    baselined = with_baselines(
        filter_scorable(readings).select(*DEVICE_HOUR_KEYS, "location", *SENSORS)
    )
    flags = (
        bool_or(is_flagged(sensor_score(name), threshold)).alias(name)
        for name in SENSORS
    )
    flagged_devices = col("flagged_devices")
    return (
        drop_null_keys(baselined, ["location"])
        .groupBy(*LOCATION_HOUR_KEYS, "device_id")
        .agg(*flags)
        .unpivot(list(LOCATION_HOUR_KEYS), list(SENSORS), "metric", "flagged")
        .groupBy(*LOCATION_HOUR_KEYS, "metric")
        .agg(count("*").alias("devices"), count_if("flagged").alias("flagged_devices"))
        .filter(
            (flagged_devices >= min_devices) & (2 * flagged_devices >= col("devices"))
        )
    )


def baseline_shifts(
    readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Detect level shifts by scoring each hour's median against the previous hour's baseline.

    A level shift also moves the hour's own baseline, so the anomaly detector misses it.
    """
    baselines = series_baselines(filter_finite_device_readings(readings)).filter(
        col("n") >= MIN_SAMPLE_SIZE
    )
    sensor_window = Window.partitionBy("device_id", "metric").orderBy("number")
    lag_cols = ("number", "median", "mad")
    lag_exprs = {f"previous_{name}": lag(name).over(sensor_window) for name in lag_cols}
    shift_z = robust_z(col("median"), col("previous_median"), col("previous_mad"))
    return (
        baselines.withColumn("number", hours_since_epoch())
        .withColumns(lag_exprs)
        .filter("previous_number = number - 1 AND previous_mad != 0")
        .withColumn("shift_z", shift_z)
        .filter(is_flagged(col("shift_z"), threshold))
        .select(
            *DEVICE_HOUR_KEYS,
            "metric",
            "median",
            "previous_median",
            "previous_mad",
            "shift_z",
        )
    )
