"""Compare results as multisets of rows, treating NaNs as equal and tolerating float rounding."""

import math
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_dicts(result) -> list[dict]:
    """Collect a DataFrame or an Arrow table as dicts, with all timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if not isinstance(result, pa.Table):
        return list(result)
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
        for f in result.schema
    ]
    return result.cast(pa.schema(fields)).to_pylist()


def collect_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Collect the given columns of a result as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_dicts(result)),
        key=_sort_key,
    )


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two results have the same rows, comparing only the columns of `actual`."""
    actual, expected = collect_dicts(actual), collect_dicts(expected)
    assert len(actual) == len(expected)
    columns = list(actual[0]) if actual else []
    actual_rows = [tuple(row[name] for name in columns) for row in actual]
    expected_rows = [tuple(row[name] for name in columns) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_matches, got, wanted)
        ), f"{columns}: {got} != {wanted}"


def _matches(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that rounding errors cannot misalign compared rows."""
    exact_keys, float_keys = [], []
    for position, value in enumerate(row):
        if isinstance(value, float):
            float_keys.append(
                (position, 1, 0) if math.isnan(value) else (position, 0, value)
            )
        elif isinstance(value, datetime):
            exact_keys.append((position, 0, value.astimezone(timezone.utc)))
        else:
            exact_keys.append(
                (position, 1, 0) if value is None else (position, 0, value)
            )
    return exact_keys, float_keys
