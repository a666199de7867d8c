"""Fixtures for the sample tables as Python rows and their brute-force reference results."""

import sys
import tomllib
from pathlib import Path

import pytest

from fleetgauge.queries import find_queries
from tests.support import brute_force
from tests.support.compare import collect_dicts

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


@pytest.fixture(autouse=True)
def check_result_columns(monkeypatch):
    """Validate the output column names and types of every query that a test calls."""

    def with_schema_check(name, query):
        def wrapper(*args, **kwargs):
            result = query(*args, **kwargs)
            assert result.dtypes == [
                tuple(field.split()) for field in RESULT_COLUMNS[name].split(",")
            ]
            return result

        return wrapper

    for name, query in find_queries().items():
        monkeypatch.setattr(
            sys.modules[query.__module__], name, with_schema_check(name, query)
        )


@pytest.fixture(scope="session")
def reading_rows(sql):
    return collect_dicts(sql("FROM readings"))


@pytest.fixture(scope="session")
def finite_rows(reading_rows):
    finite = filter(brute_force.is_finite, reading_rows)
    return [row for row in finite if row["device_id"] is not None]


@pytest.fixture(scope="session")
def finite_series(finite_rows):
    """Return finite sensor values grouped by `(dt, hour, device_id, metric)`."""
    groups = brute_force.group_by(finite_rows, "dt", "hour", "device_id")
    return {
        (*key, sensor): [row[sensor] for row in rows]
        for key, rows in groups.items()
        for sensor in brute_force.SENSORS
    }


@pytest.fixture(scope="session")
def raw_files(sql):
    return brute_force.filter_hourly_files(collect_dicts(sql("FROM raw_files")))


@pytest.fixture(scope="session")
def raw_records(raw_files):
    return brute_force.records(raw_files)


@pytest.fixture(scope="session")
def raw_anomalies(raw_records):
    return brute_force.anomalies(brute_force.curated(raw_records))
