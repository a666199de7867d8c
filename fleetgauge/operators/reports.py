"""Standard reports over the curated and anomaly tables.

Days are `YYYY-MM-DD` strings matching the `dt` partition, so every day filter prunes partitions.
Top-k results are deterministic: the remaining columns break ties, ascending with nulls last.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnull,
    lit,
)

from fleetgauge.functions.robust import severity_level
from fleetgauge.schema import (
    ANOMALIES_SCHEMA,
    ANOMALY_TABLE,
    CURATED_TABLE,
    DEVICE_HOUR_KEYS,
    HOUR_KEYS,
    READINGS_SCHEMA,
    SENSORS,
)


def today() -> str:
    """Return the current UTC day."""
    return datetime.now(timezone.utc).date().isoformat()


def filter_on_day(df: DataFrame, day: str | None = None) -> DataFrame:
    """Filter to the rows of `day`, which defaults to today."""
    return df.filter(col("dt") == (day or today()))


def filter_since_day(df: DataFrame, day: str) -> DataFrame:
    """Filter to the rows on or after `day`."""
    return df.filter(col("dt") >= day)


def percent(numerator: str, denominator: str) -> Column:
    """Return `100 * numerator / denominator`, rounded half up to 2 decimal places.

    The result is null if `denominator` is 0. Rounding uses integer arithmetic, since a ratio such
    as 1.005 cannot be represented exactly as a double.
    """
    hundredths = f"(20000 * CAST({numerator} AS decimal(20, 0)) + {denominator}) div nullif({denominator}, 0) div 2"
    return expr(hundredths) / 100


def recent_readings(curated: DataFrame, day: str, k: int = 10) -> DataFrame:
    """Return the `k` most recent readings of a day."""
    return _top_k(
        filter_on_day(curated, day),
        desc_nulls_last("timestamp"),
        READINGS_SCHEMA.names,
        k,
    )


def recent_anomalies(anomalies: DataFrame, day: str, k: int = 10) -> DataFrame:
    """Return the `k` most recent anomaly rows of a day."""
    return _top_k(
        filter_on_day(anomalies, day),
        desc_nulls_last("timestamp"),
        ANOMALIES_SCHEMA.names,
        k,
    )


def daily_record_counts(curated: DataFrame) -> DataFrame:
    """Count the readings of each day, latest day first."""
    return curated.groupBy("dt").agg(_rows("record_count")).orderBy(desc("dt"))


def anomalies_by_hour(anomalies: DataFrame, day: str) -> DataFrame:
    """Count a day's anomaly rows per hour."""
    return (
        filter_on_day(anomalies, day)
        .groupBy(*HOUR_KEYS)
        .agg(_rows("anomaly_count"))
        .orderBy("hour")
    )


def top_anomalous_devices(anomalies: DataFrame, day: str, k: int = 10) -> DataFrame:
    """Return the `k` devices with the most anomaly rows on a day."""
    return _rank_by_anomaly_count(filter_on_day(anomalies, day), "device_id").limit(k)


def anomalies_by_metric(anomalies: DataFrame, day: str) -> DataFrame:
    """Count a day's anomaly rows per sensor, highest count first."""
    return _rank_by_anomaly_count(filter_on_day(anomalies, day), "metric")


def most_severe_anomalies(
    anomalies: DataFrame, day: str, threshold: float = 5.0, k: int = 20
) -> DataFrame:
    """Return a day's `k` most severe anomalies with severity strictly above `threshold`."""
    severe = filter_on_day(anomalies, day).filter(_severity() > threshold)
    return _top_k(
        severe, _severity().desc(), ["device_id", "metric", "robust_z", "timestamp"], k
    )


def hourly_anomaly_trend(anomalies: DataFrame, start_day: str) -> DataFrame:
    """Return the hourly anomaly count and mean severity from `start_day` onward."""
    return (
        filter_since_day(anomalies, start_day)
        .groupBy(*HOUR_KEYS)
        .agg(_rows("anomaly_count"), avg(_severity()).alias("avg_severity"))
        .orderBy(*HOUR_KEYS)
    )


def daily_anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Summarize each day's anomalies, latest day first."""
    summary = anomalies.groupBy("dt").agg(
        _rows("total_anomalies"),
        count_distinct("device_id").alias("affected_devices"),
        avg(_severity()).alias("avg_severity"),
        F.max(_severity()).alias("max_severity"),
    )
    return summary.orderBy(desc("dt"))


def device_health(curated: DataFrame, anomalies: DataFrame, day: str) -> DataFrame:
    """Compute the anomaly rate per device and location over same-hour reading-anomaly pairs.

    A reading counts once for every anomaly row of its device and hour, and once if there is none,
    so the rate is near 100 for any device that is flagged in most hours. For the true share of
    flagged readings see `diagnostics.device_health_per_reading`. The pairs are counted by
    multiplying two counts; the many-to-many join is never materialized.
    """
    grouped_readings = filter_on_day(curated, day).groupBy(
        *DEVICE_HOUR_KEYS, "location"
    )
    anomaly_counts = (
        filter_on_day(anomalies, day).groupBy(*DEVICE_HOUR_KEYS).agg(_rows("flagged"))
    )
    return (
        grouped_readings.agg(count("device_id").alias("readings"))
        .join(anomaly_counts, list(DEVICE_HOUR_KEYS), "left")
        .groupBy("device_id", "location")
        .agg(
            expr("sum(readings * coalesce(flagged, 1))").alias("total_readings"),
            expr("sum(readings * coalesce(flagged, 0))").alias("anomaly_count"),
        )
        .withColumn("anomaly_rate_percent", percent("anomaly_count", "total_readings"))
        .orderBy(
            desc_nulls_last("anomaly_rate_percent"),
            *_ascending(["device_id", "location"]),
        )
    )


def silent_devices(
    curated: DataFrame, earlier_day: str, day: str, ignore_null_ids: bool = False
) -> DataFrame:
    """Return each device and location seen on `earlier_day` whose device is absent on `day`.

    This follows SQL's `NOT IN` semantics: a null `device_id` on `day` could be any device, so the
    result is then empty. Set `ignore_null_ids` to disregard such readings. This is implemented as
    an anti-join with explicit null checks, as Spark's own `NOT IN` broadcasts all the day's devices.
    """
    has_id = col("device_id").isNotNull()
    if ignore_null_ids:
        curated = curated.filter(has_id)
    later_devices = filter_on_day(curated, day).select("device_id")
    earlier_devices = (
        filter_on_day(curated, earlier_day).select("device_id", "location").distinct()
    )
    passes_null_check = (
        has_id & ~later_devices.filter(~has_id).exists()
    ) | ~later_devices.exists()
    return earlier_devices.join(later_devices.distinct(), "device_id", "anti").filter(
        passes_null_check
    )


def sensor_distribution(curated: DataFrame, start_day: str) -> DataFrame:
    """Return each sensor's daily mean and sample stddev, plus the first sensor's min and max."""
    stats_per_sensor = [
        ("avg", "stddev", "min", "max"),
        ("avg", "stddev"),
        ("avg", "stddev"),
    ]
    agg_exprs = [
        expr(f"{statistic}({sensor}) AS {statistic}_{sensor}")
        for sensor, sensor_stats in zip(SENSORS, stats_per_sensor)
        for statistic in sensor_stats
    ]
    return (
        filter_since_day(curated, start_day).groupBy("dt").agg(*agg_exprs).orderBy("dt")
    )


def severity_distribution(anomalies: DataFrame, day: str) -> DataFrame:
    """Count a day's anomaly rows per severity level, highest count first."""
    with_severity = filter_on_day(anomalies, day).withColumn(
        "severity_level", severity_level(col("robust_z"))
    )
    return _rank_by_anomaly_count(with_severity, "severity_level")


def anomaly_timeseries(anomalies: DataFrame, day: str) -> DataFrame:
    """Count a day's anomaly rows per exact timestamp."""
    counts = (
        filter_on_day(anomalies, day).groupBy("timestamp").agg(_rows("anomaly_count"))
    )
    return counts.orderBy(asc_nulls_last("timestamp"))


def sensor_timeseries(curated: DataFrame, day: str) -> DataFrame:
    """Return a day's mean sensor values per exact timestamp."""
    means = (avg(sensor).alias(f"avg_{sensor}") for sensor in SENSORS)
    series = filter_on_day(curated, day).groupBy("timestamp").agg(*means)
    return series.orderBy(asc_nulls_last("timestamp"))


def total_anomalies(anomalies: DataFrame, day: str | None = None) -> DataFrame:
    """Count the anomaly rows on `day` (default: today)."""
    return filter_on_day(anomalies, day).agg(_rows("total_anomalies"))


def active_devices(curated: DataFrame, day: str | None = None) -> DataFrame:
    """Return the exact number of distinct devices that reported on `day` (default: today)."""
    return filter_on_day(curated, day).agg(
        count_distinct("device_id").alias("active_devices")
    )


def average_severity(anomalies: DataFrame, day: str | None = None) -> DataFrame:
    """Return the mean severity on `day` (default: today) to 2 decimals; null if no anomalies."""
    return filter_on_day(anomalies, day).agg(
        F.round(avg(_severity()), 2).alias("avg_severity")
    )


def recent_critical_anomalies(
    anomalies: DataFrame, day: str | None = None, threshold: float = 6.0, k: int = 50
) -> DataFrame:
    """Return the `k` latest anomalies on `day` (default: today) with severity > `threshold`."""
    critical = filter_on_day(anomalies, day).filter(_severity() > threshold)
    columns = ["timestamp", "device_id", "metric", "robust_z"]
    return _top_k(critical, desc_nulls_last("timestamp"), columns, k)


def table_row_counts(curated: DataFrame, anomalies: DataFrame, day: str) -> DataFrame:
    """Return a day's row counts for the curated and anomaly tables."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        return filter_on_day(df, day).select(
            lit(name).alias("table_name"), _rows("row_count")
        )

    return count_rows(CURATED_TABLE, curated).union(
        count_rows(ANOMALY_TABLE, anomalies)
    )


def data_quality(readings: DataFrame, day: str) -> DataFrame:
    """Count a day's records, devices and null sensor values per hour, for any readings table."""
    checks = (
        filter_on_day(readings, day)
        .groupBy(*HOUR_KEYS)
        .agg(
            _rows("total_records"),
            count_distinct("device_id").alias("unique_devices"),
            *(count_if(isnull(sensor)).alias(f"null_{sensor}") for sensor in SENSORS),
        )
    )
    return checks.orderBy("hour")


def partition_volume(curated: DataFrame, bytes_per_row: int = 100) -> DataFrame:
    """Estimate the size of every partition from an assumed row size, latest first."""
    return (
        curated.groupBy(*HOUR_KEYS)
        .agg(_rows("record_count"))
        .withColumn("estimated_bytes", col("record_count") * bytes_per_row)
        .orderBy(desc("dt"), desc("hour"))
    )


def _severity() -> Column:
    return F.abs("robust_z")


def _rows(name: str) -> Column:
    return count("*").alias(name)


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in columns]


def _top_k(
    rows: DataFrame, order_by: Column, columns: Sequence[str], k: int
) -> DataFrame:
    return rows.select(*columns).orderBy(order_by, *_ascending(columns)).limit(k)


def _rank_by_anomaly_count(anomalies: DataFrame, key: str) -> DataFrame:
    counts = anomalies.groupBy(key).agg(_rows("anomaly_count"))
    return counts.orderBy(desc("anomaly_count"), asc_nulls_last(key))
