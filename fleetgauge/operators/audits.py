"""Ingestion audits for schema drift, late-arriving data and job run coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_union,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lead,
    lit,
    map_keys,
    octet_length,
    sequence,
    size,
    unix_seconds,
    when,
)

from fleetgauge.functions.clock import (
    HOUR,
    floor_timestamp,
    hours_since_epoch,
    hour_partition_columns,
    hour_start,
    seconds_between,
    shift_timestamp,
)
from fleetgauge.functions.coerce import to_instant
from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.operators.cleaning import drop_null_keys, compute_hourly_record_stats
from fleetgauge.operators.detection import flag_values
from fleetgauge.schema import DEVICE_HOUR_KEYS, HOUR_KEYS, REQUIRED_FIELDS, SENSORS


def audit_schema_drift(records: DataFrame) -> DataFrame:
    """Count the records and files that contain each field, per hour.

    A required field missing from every record in an hour is still listed, with counts of 0.
    """
    schema_counts = records.groupBy(
        *HOUR_KEYS, "path", map_keys("fields").alias("names")
    ).count()
    field = explode(array_union("names", lit(list(REQUIRED_FIELDS)))).alias("field")
    is_present = array_contains("names", col("field"))
    field_counts = (
        schema_counts.select("*", field)
        .groupBy(*HOUR_KEYS, "field")
        .agg(
            F.sum(when(is_present, col("count")).otherwise(0)).alias("records"),
            count_distinct(when(is_present, col("path"))).alias("files"),
            F.sum("count").alias("checked"),
        )
    )
    return field_counts.select(
        *HOUR_KEYS,
        "field",
        col("field").isin(*REQUIRED_FIELDS).alias("is_required"),
        "records",
        "files",
        # Every record is checked for the required fields, so the max is the hour's record count.
        F.max("checked").over(Window.partitionBy(*HOUR_KEYS)).alias("hour_records"),
    )


def audit_hour_status(
    files: DataFrame, readings: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the hourly job's expected status for every hour in the range spanned by `files`.

    Args:
        files: The raw files. Only `dt` and `hour` are used.
        readings: Their typed records, as expected by `compute_hourly_record_stats`.
            Scanned multiple times.
    """
    hour_spine = (
        files.agg(
            sequence(F.min(hours_since_epoch()), F.max(hours_since_epoch())).alias(
                "numbers"
            )
        )
        .select(explode("numbers").alias("number"))
        .withColumns(hour_partition_columns(hour_start(col("number"))))
    )
    flagged = flag_values(readings.select(*DEVICE_HOUR_KEYS, *SENSORS), threshold)
    anomaly_counts = flagged.groupBy(*HOUR_KEYS).agg(count("*").alias("flagged"))
    hourly_stats = (
        hour_spine.join(compute_hourly_record_stats(readings), list(HOUR_KEYS), "left")
        .join(anomaly_counts, list(HOUR_KEYS), "left")
        .fillna(0)
    )
    has_missing_fields = size("missing_fields") > 0
    status = (
        when(col("records") == 0, "no_data")
        .when(has_missing_fields, "missing_columns")
        .when(col("curated_rows") == 0, "no_rows")
        .when(col("flagged") == 0, "no_anomalies")
        .otherwise("anomalies")
    )
    return hourly_stats.select(
        *HOUR_KEYS,
        status.alias("status"),
        when(has_missing_fields, array_join("missing_fields", ",")).alias(
            "missing_columns"
        ),
        "records",
        "curated_rows",
        when(has_missing_fields, 0).otherwise(col("flagged")).alias("anomaly_rows"),
    )


def count_late_readings(curated: DataFrame) -> DataFrame:
    """Count on-time, late, early and undated readings per partition hour, based on event time."""
    event_hour = col("taken")
    arrival_hour = col("arrived")
    counts = (
        curated.withColumns(
            {"taken": floor_timestamp("timestamp", HOUR), "arrived": hour_start()}
        )
        .groupBy(*HOUR_KEYS)
        .agg(
            count_if(event_hour == arrival_hour).alias("on_time"),
            count_if(event_hour < arrival_hour).alias("late"),
            count_if(event_hour > arrival_hour).alias("early"),
            count_if(isnull("timestamp")).alias("undated"),
            F.min("timestamp").alias("oldest"),
        )
    )
    max_lateness = when(col("late") > 0, seconds_between("oldest", hour_start()))
    return counts.withColumn("max_late_seconds", max_lateness).drop("oldest")


def clock_faults(
    curated: DataFrame, reset_age: timedelta = timedelta(days=365)
) -> DataFrame:
    """Find devices with faulty clocks and summarize the faults of each.

    A reading is `ahead` if its event time is after its arrival hour. It counts as a clock `reset`
    if it predates that hour by more than `reset_age`, which is too long to be a delivery delay.
    """
    hour_end = shift_timestamp("arrived", HOUR)
    is_ahead = col("timestamp") >= hour_end
    is_reset = col("timestamp") < shift_timestamp("arrived", -reset_age)
    device_readings = drop_null_keys(curated, ["device_id"]).withColumn(
        "arrived", hour_start()
    )
    fault_stats = device_readings.groupBy("device_id").agg(
        count("*").alias("readings"),
        count_if(is_ahead).alias("ahead"),
        count_if(is_reset).alias("reset"),
        F.max(when(is_ahead, seconds_between(hour_end, "timestamp"))).alias(
            "max_ahead_seconds"
        ),
        F.max(when(is_ahead | is_reset, col("arrived"))).alias("last_faulty_hour"),
    )
    return fault_stats.filter("last_faulty_hour IS NOT NULL")


def reporting_gaps(curated: DataFrame) -> DataFrame:
    """Find gaps of one or more hours between each device's active hours.

    The window input has one row per device and hour, so the time range bounds each partition.
    """
    active_hours = (
        drop_null_keys(curated, ["device_id"]).select(*DEVICE_HOUR_KEYS).distinct()
    )
    epoch_hour = col("number")
    next_active_hour = col("resumed")
    device_window = Window.partitionBy("device_id").orderBy(epoch_hour)
    return (
        active_hours.withColumn("number", hours_since_epoch())
        .withColumn("resumed", lead(epoch_hour).over(device_window))
        .filter(next_active_hour > epoch_hour + 1)
        .select(
            "device_id",
            hour_start(epoch_hour + 1).alias("first_silent_hour"),
            hour_start(next_active_hour).alias("resumed_hour"),
            (next_active_hour - epoch_hour - 1).alias("silent_hours"),
        )
    )


def with_run_partition(runs: DataFrame) -> DataFrame:
    """Add `hour_start`, `dt` and `hour` for the UTC hour containing each run's logical time."""
    with_hour = runs.withColumn(
        "hour_start", floor_timestamp(to_instant(col("logical_ts")), HOUR)
    )
    return with_hour.withColumns(hour_partition_columns("hour_start"))


def count_files_seen_by_runs(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the count and total size of the files in each run's partition when the run started.

    File arrivals and run starts are unioned into one timeline, so a running total covers all runs
    in an hour without the fan-out of joining runs to files. The timeline is bucketed by second and
    each bucket is summed separately, so an hour with many files is not processed by a single task.
    """
    arrivals = files.select(
        *HOUR_KEYS,
        col("landed_at").alias("at"),
        octet_length("content").cast("long").alias("size"),
    )
    arrival_totals = arrivals.groupBy(*HOUR_KEYS, "at").agg(
        count("*").alias("files"), F.sum("size").alias("size_bytes")
    )
    run_starts = with_run_partition(runs).select(
        "run_id", *HOUR_KEYS, col("started_at").alias("at")
    )
    timeline = (
        arrival_totals.unionByName(run_starts, allowMissingColumns=True)
        .fillna(0, ["files", "size_bytes"])
        .withColumn("second", unix_seconds("at"))
    )
    measures = ("files", "size_bytes")
    bucket_keys = [*HOUR_KEYS, "second"]

    hour_window = Window.partitionBy(*HOUR_KEYS).orderBy("second")
    prior_totals = (
        timeline.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *bucket_keys,
            *(
                (F.sum(name).over(hour_window) - col(name)).alias(f"{name}_before")
                for name in measures
            ),
        )
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy("at")
    return (
        timeline.withColumns(
            {name: F.sum(name).over(bucket_window) for name in measures}
        )
        .filter("run_id IS NOT NULL")
        .join(prior_totals, bucket_keys)
        .select(
            "run_id",
            hour_start().alias("hour_start"),
            *HOUR_KEYS,
            *((col(name) + col(f"{name}_before")).alias(name) for name in measures),
        )
    )


def find_missed_files(files: DataFrame, runs: DataFrame) -> DataFrame:
    """List the files that landed after the last run of their hour, or whose hour had no run."""
    last_runs = (
        with_run_partition(runs)
        .groupBy(*HOUR_KEYS)
        .agg(F.max("started_at").alias("last_run_at"))
    )
    # One row per hour is small enough to broadcast, which avoids shuffling high-volume hours.
    return (
        files.join(broadcast(last_runs), list(HOUR_KEYS), "left")
        .filter("last_run_at IS NULL OR landed_at > last_run_at")
        .select("path", *HOUR_KEYS, "landed_at", "last_run_at")
        .withColumn("late_seconds", seconds_between("last_run_at", "landed_at"))
    )
