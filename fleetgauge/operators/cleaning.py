"""Cast raw records to typed columns and drop readings that cannot be scored."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    getbit,
    lit,
    map_filter,
    struct,
    when,
)

from fleetgauge.functions.coerce import parse_timestamps_by_format, parse_reading
from fleetgauge.functions.quoting import sql_name
from fleetgauge.functions.robust import is_finite
from fleetgauge.schema import HOUR_KEYS, READING_FIELDS, REQUIRED_FIELDS, SENSORS


class MissingFieldsError(ValueError):
    """Raised when required fields are missing from every input record."""

    def __init__(self, fields: Sequence[str]):
        super().__init__(f"No record has these required fields: {', '.join(fields)}")
        self.fields = tuple(fields)


def require_columns(
    readings: DataFrame, required_cols: Collection[str] = REQUIRED_FIELDS
) -> None:
    """Raise `MissingFieldsError` if `readings` is missing any required column."""
    missing_cols = [name for name in required_cols if name not in readings.columns]
    if missing_cols:
        raise MissingFieldsError(missing_cols)


def coerce_columns(records: DataFrame) -> DataFrame:
    """Cast the reading columns from strings. Invalid values become null; no rows are dropped."""
    other_cols = [name for name in records.columns if name not in READING_FIELDS]
    return records.select(parse_reading(struct(*READING_FIELDS)), *other_cols)


def recover_timestamps(records: DataFrame, time_formats: Sequence[str]) -> DataFrame:
    """Parse `timestamp` with the first matching format; add `timestamp_text` and `time_format`."""
    parsed_by_format = parse_timestamps_by_format(col("timestamp"), time_formats)
    matched_formats = (
        when(ts.isNotNull(), name) for name, ts in parsed_by_format.items()
    )
    return records.select(
        col("timestamp").alias("timestamp_text"),
        coalesce(*parsed_by_format.values()).alias("timestamp"),
        coalesce(*matched_formats).alias("time_format"),
        *(name for name in records.columns if name != "timestamp"),
    )


def coerce_fields(records: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Add typed reading columns parsed from the `fields` map, with unknown fields in `extra`."""
    extra = map_filter("fields", lambda name, _: ~name.isin(*READING_FIELDS))
    typed = records.select("*", parse_reading(col("fields"), time_formats))
    return typed.withColumn("extra", extra)


def is_complete(metrics: Sequence[str] = SENSORS) -> Column:
    """Check that no sensor value in a reading is null or NaN. Infinite values are allowed."""
    conditions = (
        f"{name} IS NOT NULL AND NOT isnan({name})" for name in map(sql_name, metrics)
    )
    return expr(" AND ".join(conditions))


def is_all_finite(metrics: Sequence[str] = SENSORS) -> Column:
    """Check that every sensor value in a reading is finite, as required for means and models."""
    return reduce(and_, (is_finite(col(name)) for name in metrics))


def drop_incomplete(readings: DataFrame, metrics: Sequence[str] = SENSORS) -> DataFrame:
    """Drop rows with null or NaN sensors. Keep duplicates, null timestamps and null device IDs."""
    return readings.filter(is_complete(metrics))


def drop_null_keys(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null grouping key, which Spark would otherwise treat as its own group."""
    return readings.filter(" AND ".join(f"{sql_name(key)} IS NOT NULL" for key in keys))


def filter_finite_device_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null `device_id` and finite values for all three sensors."""
    return drop_null_keys(readings, ["device_id"]).filter(is_all_finite())


def missing_fields_bitmask() -> Column:
    """Return a bitmask of the required fields missing from a record's `fields` map."""
    bits = (
        f"IF(map_contains_key(fields, '{name}'), 0, {1 << position})"
        for position, name in enumerate(REQUIRED_FIELDS)
    )
    return expr(" + ".join(bits))


def compute_hourly_record_stats(readings: DataFrame) -> DataFrame:
    """Return `(dt, hour, records, missing_fields, curated_rows)` for typed records.

    `readings` must have an `absent` column from `missing_fields_bitmask`. A field is missing when
    no record in the hour contains it, even as null. Such an hour has no curated rows.
    """
    hourly_counts = readings.groupBy(*HOUR_KEYS).agg(
        count("*").alias("records"),
        bit_and("absent").alias("absent"),
        count_if(is_complete()).alias("complete"),
    )
    required = lit(list(REQUIRED_FIELDS))
    return hourly_counts.select(
        *HOUR_KEYS,
        "records",
        F.filter(required, lambda _, bit: getbit("absent", bit) == 1).alias(
            "missing_fields"
        ),
        when(col("absent") == 0, col("complete")).otherwise(0).alias("curated_rows"),
    )


def summarize_cleaning_losses(readings: DataFrame) -> DataFrame:
    """Count, per hour, dropped rows by cause and kept rows with a null timestamp or device ID."""
    is_valid = is_complete()
    missing_counts = (
        count_if(~is_complete([sensor])).alias(sensor.replace("sensor", "missing"))
        for sensor in SENSORS
    )
    return readings.groupBy(*HOUR_KEYS).agg(
        count("*").alias("records"),
        *missing_counts,
        count_if(~is_valid).alias("dropped"),
        count_if(is_valid).alias("kept"),
        count_if(is_valid & col("timestamp").isNull()).alias("kept_without_time"),
        count_if(is_valid & col("device_id").isNull()).alias("kept_without_device"),
    )
