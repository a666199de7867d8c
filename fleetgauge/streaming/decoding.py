"""Decode stream records into typed readings. Works on both streaming and batch DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetgauge.functions.clock import hour_partition_columns
from fleetgauge.functions.coerce import parse_reading
from fleetgauge.operators.cleaning import drop_incomplete
from fleetgauge.sources.payloads import parse_payloads


def decode_records(records: DataFrame) -> DataFrame:
    """Add `parsed`, the six reading columns, and the arrival `dt` and `hour`, keeping all rows."""
    return (
        parse_payloads(records, "payload")
        .select("*", parse_reading(col("fields")))
        .withColumns(hour_partition_columns("arrived_at"))
        .drop("fields")
    )


def decode_complete_readings(records: DataFrame) -> DataFrame:
    """Decode records, and keep those that are a single JSON object with three numeric sensors."""
    return drop_incomplete(decode_records(records))
