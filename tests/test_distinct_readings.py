"""Tests for task sizing and deduplication edge cases when merging synthetic loads."""

import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetgauge import session
from fleetgauge.plans.distinct_readings import DistinctReadings
from fleetgauge.sources import keyed_table
from fleetgauge.sources.storage import partition_writer, touch
from tests.support.compare import collect_sorted_tuples
from tests.support.samples import DAY, at, reading, make_readings_df, series

NEXT_DAY = "2025-08-21"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def table(spark, tmp_path):
    return DistinctReadings(spark, str(tmp_path / "once"))


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the target task size to 100 rows."""
    monkeypatch.setattr(session, "_HELD_ROWS", 100, raising=False)
    monkeypatch.setattr(session, "_HELD_BYTES", 2_000, raising=False)
    min_partition_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with session.scoped_settings(spark, min_partition_conf):
        yield


def rows_by_task(folder: Path) -> Counter:
    counts = Counter()
    for file in folder.rglob("part-*"):
        counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return counts


def test_task_count_scales_with_incoming_and_affected_stored_rows(
    spark, table, tmp_path, small_tasks
):
    original_conf = spark.conf.getAll
    for batch, output_dir in (series(range(3_000)), "once"), (
        [reading(dt=NEXT_DAY)],
        "once.staged",
    ):
        table.load(make_readings_df(spark, batch))
        for task_row_counts in map(
            rows_by_task, (tmp_path / output_dir, tmp_path / "once")
        ):
            assert task_row_counts.total() == 3_000
            assert max(task_row_counts.values()) < 200
    assert spark.conf.getAll == original_conf


def test_multi_day_load_avoids_small_files(spark, table, tmp_path, small_tasks):
    rows = [
        row
        for days_ago in range(12)
        for row in series(range(75), timestamp=at(-24 * days_ago))
    ]
    for day, expected_file_count in (DAY, 1), (NEXT_DAY, 2):
        table.load(make_readings_df(spark, [row | {"dt": day} for row in rows]))
        files_per_day = Counter(
            file.parent for file in (tmp_path / "once").rglob("part-*")
        )
        assert list(files_per_day.values()) == [expected_file_count] * 12
    assert collect_sorted_tuples(table.read(), "dt", "copies") == [(DAY, 2)] * len(rows)


def test_task_count_scales_with_null_timestamp_rows(
    spark, table, tmp_path, small_tasks
):
    table.load(make_readings_df(spark, series(range(3_000), timestamp=None)))
    table.read().write.parquet(str(tmp_path / "read"))
    task_row_counts = rows_by_task(tmp_path / "read")
    assert task_row_counts.total() == 3_000
    assert max(task_row_counts.values()) < 200


@pytest.mark.parametrize(("usual", "expected"), [("128m", 8 << 20), ("1m", 1 << 20)])
def test_load_caps_input_split_size(spark, table, monkeypatch, usual, expected):
    split_sizes = []

    def spy_partition_writer(rows, *columns):
        split_sizes.append(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        return partition_writer(rows, *columns)

    monkeypatch.setattr(keyed_table, "partition_writer", spy_partition_writer)
    with session.scoped_settings(spark, {MAX_PARTITION_BYTES_KEY: usual}):
        table.load(make_readings_df(spark, [reading()]))
    assert split_sizes == [str(expected)]


@pytest.mark.parametrize("timestamp", [at(5), None], ids=["dated", "undated"])
def test_deduplicates_nulls_signed_zeros_and_infinities(spark, table, timestamp):
    def load_batch(day, signed_zero):
        rows = [
            *(
                reading(1.0, device_id=name, location=name)
                for name in (None, None, "", " ")
            ),
            reading(signed_zero),
            reading(math.inf),
        ]
        table.load(
            make_readings_df(
                spark, [row | {"dt": day, "timestamp": timestamp} for row in rows]
            )
        )

    table.load(make_readings_df(spark, []))
    assert table.read().isEmpty()
    for day, signed_zero in (NEXT_DAY, 0.0), (DAY, -0.0), (NEXT_DAY, -0.0):
        load_batch(day, signed_zero)
    assert Counter(
        collect_sorted_tuples(table.read(), "device_id", "sensor_a", "dt", "copies")
    ) == {
        (None, 1, DAY, 4): 1,
        ("", 1, DAY, 2): 1,
        (" ", 1, DAY, 2): 1,
        ("d1", 0, DAY, 2): 1,
        ("d1", math.inf, DAY, 2): 1,
    }


def test_load_handles_many_days_with_one_reading_each(spark, table):
    for day in DAY, NEXT_DAY:
        rows = [reading(timestamp=at(-24 * days_ago), dt=day) for days_ago in range(30)]
        table.load(make_readings_df(spark, rows))
    assert collect_sorted_tuples(table.read(), "dt", "copies") == [(DAY, 2)] * 30


def test_next_load_recovers_interrupted_load(spark, table, tmp_path, monkeypatch):
    def crash_while_rewriting(*args):
        touch(*args)
        for file in (tmp_path / "once").rglob("part-*"):
            file.write_bytes(b"cut short")
        raise InterruptedError

    table.load(make_readings_df(spark, [reading()]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed_table, "touch", crash_while_rewriting)
        table.load(make_readings_df(spark, [reading(dt=NEXT_DAY)]))
    table.load(make_readings_df(spark, [reading(dt="2025-08-22")]))
    assert collect_sorted_tuples(table.read(), "dt", "copies") == [(DAY, 3)]
