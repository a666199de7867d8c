"""Parse raw strings as numbers and timestamps. Invalid input becomes null instead of raising.

Spark's casts alone are too lenient for device data: they accept `71F` and `0x1p4` as numbers, and
assign today's date to a bare `07:41:09`. Each cast is therefore guarded by a regex.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    inline,
    length,
    lit,
    overlay,
    regexp_replace,
    rpad,
    struct,
    substring,
    timestamp_micros,
    trim,
    when,
)

from fleetgauge.schema import READING_FIELDS, SENSORS

_NUMBER_PATTERN = (
    r"(?i)\A *+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?) *+\z"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_OF_DAY_PATTERN}{_TIMEZONE_PATTERN}?)?\z"
)
_SLASH_TIMESTAMP_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"

_MICROSECOND_DIGITS = 16
_DATE_LENGTH = len("YYYY-MM-DD")
_MINUTE_LENGTH = len("YYYY-MM-DDTHH:MM")


def to_number(text: Column) -> Column:
    """Parse a decimal number or infinity, ignoring surrounding spaces. `NaN` becomes null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_instant(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp, defaulting to UTC rather than the session time zone."""
    text = trim(text)
    # Spark only accepts a time zone after the seconds field, so fill in omitted fields first.
    with_seconds = (
        when(substring(text, _MINUTE_LENGTH + 1, 1) == ":", text)
        .when(length(text) == _DATE_LENGTH, concat(text, lit("T00:00:00")))
        .otherwise(overlay(text, lit(":00"), _MINUTE_LENGTH + 1, 0))
    )
    has_timezone = text.endswith("Z") | substring(with_seconds, -len("+HH:MM"), 1).isin(
        "+", "-"
    )
    with_timezone = concat(with_seconds, when(has_timezone, "").otherwise("Z"))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_timezone.try_cast("timestamp_ltz")
    )


def _parse_epoch(digits: int, text: Column) -> Column:
    """Parse an epoch timestamp of length `digits`. Digits past the tenth are fractional seconds."""
    micros = rpad(text, _MICROSECOND_DIGITS, "0").try_cast("long")
    return when(text.rlike(rf"\A\d{{{digits}}}\z"), timestamp_micros(micros))


def _parse_slash_timestamp(as_iso: str, text: Column) -> Column:
    return when(
        text.rlike(_SLASH_TIMESTAMP_PATTERN),
        to_instant(regexp_replace(text, _SLASH_TIMESTAMP_PATTERN, as_iso)),
    )


# Timestamp formats that callers can enable in addition to ISO-8601. All are parsed as UTC.
TIME_FORMATS: dict[str, Callable[[Column], Column]] = {
    "epoch_seconds": partial(_parse_epoch, 10),
    "epoch_millis": partial(_parse_epoch, 13),
    "epoch_micros": partial(_parse_epoch, 16),
    "epoch_nanos": partial(_parse_epoch, 19),
    "month_first": partial(_parse_slash_timestamp, "$3-$1-$2 $4"),
    "day_first": partial(_parse_slash_timestamp, "$3-$2-$1 $4"),
}


def parse_timestamps_by_format(
    text: Column, time_formats: Sequence[str] = ()
) -> dict[str, Column]:
    """Parse a timestamp as `iso` and with each of the named `TIME_FORMATS`, in priority order."""
    parsed_by_format = {name: TIME_FORMATS[name](trim(text)) for name in time_formats}
    return {"iso": to_instant(text), **parsed_by_format}


def parse_reading(fields: Column, time_formats: Sequence[str] = ()) -> Column:
    """Expand a map or struct of strings into the six typed columns of a reading.

    Using a generator stops the optimizer from duplicating the parsing in each downstream filter.
    """
    columns = {name: fields[name] for name in READING_FIELDS}
    columns["timestamp"] = coalesce(
        *parse_timestamps_by_format(columns["timestamp"], time_formats).values()
    )
    columns.update({sensor: to_number(columns[sensor]) for sensor in SENSORS})
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
