"""Helpers for hourly partitions, the unit of ingestion, scoring, storage and overwrite.

Jobs keep lists of hours and a few per-hour metrics on the driver. These grow with the time range
(8,760 entries per year), not with data volume.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, expr

from fleetgauge.functions.quoting import sql_literal
from fleetgauge.schema import HOUR_KEYS


class Hour(NamedTuple):
    """A UTC hour, identified by its partition values. Instances sort chronologically."""

    dt: str
    hour: str

    @classmethod
    def holding(cls, timestamp: datetime | str) -> "Hour":
        """Return the hour containing a datetime or ISO-8601 string. Naive timestamps are UTC."""
        if isinstance(timestamp, str):
            timestamp = datetime.fromisoformat(timestamp)
        if timestamp.tzinfo is not None:
            timestamp = timestamp.astimezone(timezone.utc)
        return cls(timestamp.date().isoformat(), f"{timestamp.hour:02d}")

    @classmethod
    def of_folder(cls, partition_path: str) -> "Hour | None":
        """Parse `dt=YYYY-MM-DD/hour=HH`. Return None for any other format or an invalid hour."""
        try:
            hour = cls.holding(datetime.strptime(partition_path, "dt=%Y-%m-%d/hour=%H"))
        except ValueError:
            return None
        return hour if hour.folder == partition_path else None

    @property
    def folder(self) -> str:
        """The partition path relative to the table root."""
        return f"dt={self.dt}/hour={self.hour}"


def in_hours(hours: Iterable[Hour]) -> Column:
    """Check whether a row's `dt` and `hour` are in `hours`. Supports partition pruning."""
    quoted_paths = ", ".join(sql_literal(hour.folder) for hour in hours)
    return expr(
        f"concat('dt=', dt, '/hour=', hour) IN ({quoted_paths})"
        if quoted_paths
        else "false"
    )


def create_hours_df(spark: SparkSession, hours: Iterable[Hour]) -> DataFrame:
    """Create a DataFrame with `dt` and `hour` columns from `hours`."""
    return spark.createDataFrame(_hours_to_arrow(hours))


def join_hourly_values(
    df: DataFrame, column_name: str, values_by_hour: Mapping[Hour, object]
) -> DataFrame:
    """Inner join per-hour values onto `df` as a new column, dropping rows from unmatched hours.

    The lookup table is safe to broadcast: ten years of hourly values take only a few MB.
    """
    column = (
        pa.array(values_by_hour.values())
        if values_by_hour
        else pa.array([], pa.int64())
    )
    lookup_df = df.sparkSession.createDataFrame(
        _hours_to_arrow(values_by_hour).append_column(column_name, column)
    )
    return df.join(broadcast(lookup_df), list(HOUR_KEYS))


def count_by_hour(df: DataFrame, condition: Column | None = None) -> dict[Hour, int]:
    """Count all rows, or only those matching `condition`, for every hour present in `df`."""
    count_expr = F.count("*") if condition is None else count_if(condition)
    counts = df.groupBy(*HOUR_KEYS).agg(count_expr).collect()
    return {Hour(dt, hour): count for dt, hour, count in counts}


def _hours_to_arrow(hours: Iterable[Hour]) -> pa.Table:
    schema = pa.schema([(key, pa.string()) for key in HOUR_KEYS])
    return pa.Table.from_pylist([hour._asdict() for hour in hours], schema)
