"""Shared test fixtures. The sample tables are read from the folder set in TEST_DATA_DIR."""

import os

import duckdb
import pytest

from fleetgauge.operators.skew import MAX_GROUP_ROWS_SETTING
from fleetgauge.session import build_session, scoped_settings
from fleetgauge.sources.datasets import SCHEMAS
from fleetgauge.sources.store import Store

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session with an unusual time zone, to catch results that depend on the zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("fleetgauge-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The path to the sample tables. TEST_DATA_SET overrides the default folder, sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return f"{os.environ['TEST_DATA_DIR']}/{os.environ.get('TEST_DATA_SET', 'sf0.01')}"


@pytest.fixture(scope="session")
def sql(data_dir):
    """A function that runs DuckDB SQL over the sample tables and returns an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return lambda statement: connection.sql(statement).to_arrow_table()


@pytest.fixture
def store(spark, tmp_path):
    """A `Store` with an empty output root."""
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def max_group_rows(spark):
    """A context manager factory that sets the row count above which a group counts as skewed."""
    return lambda limit: scoped_settings(spark, {MAX_GROUP_ROWS_SETTING: str(limit)})
