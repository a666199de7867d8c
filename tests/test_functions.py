"""Tests for type coercion, date arithmetic and the wire format on synthetic edge cases."""

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import col

from fleetgauge.functions.clock import (
    HOUR,
    floor_timestamp,
    hour_partition_columns,
    hour_start,
    seconds_between,
)
from fleetgauge.functions.coerce import to_instant, to_number
from fleetgauge.functions.robust import severity_level
from fleetgauge.hours import Hour
from tests.support.compare import collect_dicts
from tests.support.samples import at, make_df


def apply_column_function(spark, column_fn, inputs, data_type="string") -> dict:
    df = make_df(spark, [(value,) for value in inputs], f"input {data_type}")
    outputs = collect_dicts(df.withColumn("output", column_fn(col("input"))))
    return {row["input"]: row["output"] for row in outputs}


def test_to_number_parses_valid_strings_and_nulls_invalid(spark):
    valid = {"1.5": 1.5, " +2 ": 2, ".5": 0.5, "5.": 5, "1E3": 1000, "-1e-2": -0.01}
    infinite = {
        "inf": math.inf,
        "+INF": math.inf,
        "-Infinity": -math.inf,
        "1e999": math.inf,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1e",
        "NaN",
        "71F",
        "2.5d",
        "21,5",
        "0x1p4",
        "true",
        "２２",
        "1\n",
    ]
    expected = valid | infinite | dict.fromkeys(invalid)
    assert apply_column_function(spark, to_number, expected) == expected


def test_to_instant_parses_valid_strings_and_nulls_invalid(spark):
    valid = {
        "2025-08-20": at(),
        "2025-08-20T22:01": at(22, 1),
        "2025-08-20T22:01Z": at(22, 1),
        "2025-08-20 22:01-05:30": at(27, 31),
        " 2025-08-20 22:01:02 ": at(22, 1, 2),
        "2025-08-20T22:01:02+02:00": at(20, 1, 2),
        "2025-08-20T22:01:02.5": at(22, 1, 2, 500_000),
        "2025-08-20T22:01:02.123456999999Z": at(22, 1, 2, 123_456),
    }
    out_of_range = [
        "2025-02-30",
        "2025-08-20T24:00",
        "2025-08-20T22:01:60Z",
        "0000-01-01",
    ]
    malformed = [
        None,
        "",
        "now",
        "2025",
        "22:01:02",
        "1755601234",
        "2025-08-20Z",
        "2025-08-20T22:0",
    ]
    expected = valid | dict.fromkeys(
        [*out_of_range, *malformed, "2025-08-20T22:01:02+00:00Z"]
    )
    assert apply_column_function(spark, to_instant, expected) == expected


def test_timestamps_floor_to_hour_before_and_after_epoch(spark):
    timestamps = [
        at(),
        at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
    ]
    df = make_df(
        spark, [(timestamp,) for timestamp in timestamps], "moment timestamp"
    ).withColumns(hour_partition_columns("moment"))
    derived_columns = {
        "floor": floor_timestamp("moment", HOUR),
        "start": hour_start(),
        "seconds": seconds_between(hour_start(), "moment"),
    }
    for row in collect_dicts(df.withColumns(derived_columns)):
        assert Hour(row["dt"], row["hour"]) == Hour.holding(row["moment"])
        expected_start = row["moment"].replace(minute=0, second=0, microsecond=0)
        assert row["floor"] == row["start"] == expected_start
        assert row["seconds"] == (row["moment"] - row["floor"]).seconds


@pytest.mark.parametrize(
    "text",
    ["2025-08-20T05:00:00Z", "2025-08-20T05:59:59.9+00:00", "2025-08-20T07:30+02:00"],
)
def test_timestamp_maps_to_utc_hour_partition(text):
    assert Hour.holding(text).folder == "dt=2025-08-20/hour=05"


@pytest.mark.parametrize(
    "folder",
    ["dt=2025-08-20/hour=5", "dt=2025-02-30/hour=05", "dt=2025-08-20/hour=24", "a/b"],
)
def test_invalid_partition_path_parses_to_none(folder):
    assert Hour.of_folder(folder) is None


def test_boundary_score_maps_to_lower_severity_level(spark):
    expected = {
        2.9: None,
        3: "Low (3-4)",
        -4: "Low (3-4)",
        6: "Medium (4-6)",
        8: "High (6-8)",
    }
    expected |= dict.fromkeys([8.1, -math.inf], "Critical (>8)")
    assert apply_column_function(spark, severity_level, expected, "double") == expected
