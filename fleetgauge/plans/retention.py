"""Reduce storage costs by rolling up old curated partitions per device and sensor."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from fleetgauge.hours import Hour, count_by_hour
from fleetgauge.schema import DEVICE_HOUR_KEYS, HOUR_KEYS, SENSORS
from fleetgauge.sources.hourly_table import HourlyTable
from fleetgauge.sources.store import Store

SUMMARY_FOLDER = "iot/summaries"

_FIGURES = ("n", "min_value", "max_value", "avg_value")
_SUMMARIES = """
    dt string, hour string, device_id string, metric string,
    n bigint, min_value double, max_value double, avg_value double
"""


class RetentionError(RuntimeError):
    """Raised when the stored summaries do not cover all rows that are about to expire."""


def roll_up_and_expire(
    spark: SparkSession, out_root: str, cutoff_day: str
) -> list[Hour]:
    """Roll up curated partitions before `cutoff_day`, validate row counts, then truncate them.

    A summary is never overwritten by one covering fewer rows, so a run interrupted while truncating
    a partition is safe to retry. Returns the hours that were truncated.
    """
    curated = Store(spark, out_root).curated
    summaries = _get_summary_table(spark, out_root)
    expiring_counts = count_by_hour(curated.read().filter(col("dt") < cutoff_day))

    def find_incomplete_hours() -> list[Hour]:
        summary_df = summaries.read(expiring_counts).filter(col("metric") == SENSORS[0])
        totals = summary_df.groupBy(*HOUR_KEYS).sum("n").collect()
        counts = {Hour(dt, hour): n for dt, hour, n in totals}
        return sorted(
            hour for hour, rows in expiring_counts.items() if counts.get(hour, 0) < rows
        )

    if pending_hours := find_incomplete_hours():
        summaries.write(summarise(curated.read(pending_hours)))
        if incomplete := find_incomplete_hours():
            raise RetentionError(
                f"Summaries lack rows of {[hour.folder for hour in incomplete]}"
            )
    curated.replace(curated.read([]), dict.fromkeys(expiring_counts, 0))
    return sorted(expiring_counts)


def read_sensor_history(spark: SparkSession, out_root: str) -> DataFrame:
    """Return the statistics, `tier` (`summary` or `detail`) and `detail_rows` of each series."""
    summary_df = (
        _get_summary_table(spark, out_root).read().withColumn("tier", lit("summary"))
    )
    detail_df = summarise(Store(spark, out_root).curated.read()).withColumn(
        "tier", lit("detail")
    )
    detail_rows = F.sum(when(col("tier") == "detail", col("n")).otherwise(0))
    # A partially expired hour exists in both tiers. Prefer the summary, which is complete.
    return (
        summary_df.unionByName(detail_df)
        .groupBy(*DEVICE_HOUR_KEYS, "metric")
        .agg(
            F.max(struct("tier", *_FIGURES)).alias("best"),
            detail_rows.alias("detail_rows"),
        )
        .select(*DEVICE_HOUR_KEYS, "metric", "best.*", "detail_rows")
    )


def summarise(curated: DataFrame) -> DataFrame:
    """Aggregate readings to count, min, max and mean per device, hour and sensor."""

    def build_stats(sensor: str) -> Column:
        aggregates = count("*"), F.min(sensor), F.max(sensor), avg(sensor)
        fields = (
            aggregate.alias(name) for aggregate, name in zip(aggregates, _FIGURES)
        )
        return struct(lit(sensor).alias("metric"), *fields)

    stats_df = curated.groupBy(*DEVICE_HOUR_KEYS).agg(
        array(*map(build_stats, SENSORS)).alias("series")
    )
    return stats_df.select(*DEVICE_HOUR_KEYS, inline("series"))


def _get_summary_table(spark: SparkSession, out_root: str) -> HourlyTable:
    return HourlyTable(
        spark, f"{out_root}/{SUMMARY_FOLDER}", StructType.fromDDL(_SUMMARIES)
    )
