"""UTC date and time arithmetic on columns.

All values are computed from the Unix epoch, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    floor,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for watermarks and time windows."""
    return f"{to_microseconds(duration)} microseconds"


def _floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide using decimals, since doubles would lose microsecond precision."""
    return floor(dividend.cast("decimal(19, 0)") / divisor).cast("long")


def periods_since_epoch(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to `timestamp`, rounded down."""
    return _floor_divide(unix_micros(timestamp), to_microseconds(period))


def floor_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Round `timestamp` down to a multiple of `period`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_microseconds(period)))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift `timestamp` by exactly `duration`, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_microseconds(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end`, rounded down to whole seconds."""
    return _floor_divide(unix_micros(end) - unix_micros(start), to_microseconds(SECOND))


def hour_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Derive the `dt` and `hour` partition columns from `timestamp`."""
    epoch_hours = (unix_seconds(floor_timestamp(timestamp, HOUR)) / HOUR.seconds).cast(
        "long"
    )
    return {
        "dt": date_from_unix_date(floor(epoch_hours / 24).cast("int")).cast("string"),
        "hour": format_hour(pmod(epoch_hours, 24)),
    }


def format_hour(hour_of_day: Column) -> Column:
    """Format an hour of the day as a zero-padded, two-digit string.

    Compute the min or max `hour` as a number and format it afterwards: on strings, Spark falls
    back to a sort-based aggregation over all rows.
    """
    return lpad(hour_of_day.cast("string"), 2, "0")


def hours_since_epoch() -> Column:
    """Convert a row's `dt` and `hour` to hours since the epoch."""
    return unix_date(col("dt").cast("date")).cast("long") * 24 + col("hour").cast("int")


def hour_start(epoch_hours: Column | None = None) -> Column:
    """Convert `epoch_hours` to a timestamp, defaulting to the row's `dt` and `hour`."""
    return timestamp_seconds(
        (hours_since_epoch() if epoch_hours is None else epoch_hours) * HOUR.seconds
    )


def add_days(date_str: Column, days: int) -> Column:
    """Add `days` to a `YYYY-MM-DD` date string."""
    return date_add(date_str.cast("date"), days).cast("string")
