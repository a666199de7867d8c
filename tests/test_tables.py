"""Tests for hourly tables, keyed tables and the catalog, using synthetic rows."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit
from fleetgauge.plans.curation import (
    quarantine_incomplete,
    get_quarantine_table,
    write_curated_hours,
)
from fleetgauge.plans.distinct_readings import DistinctReadings
from fleetgauge.sources import hourly_table, keyed_table
from fleetgauge.sources.datasets import SCHEMAS
from fleetgauge.sources.hourly_table import HourlyTable
from fleetgauge.sources.keyed_table import JournaledTable, KeyedTable
from fleetgauge.sources.storage import touch
from tests.support.compare import collect_sorted_tuples
from tests.support.samples import DAY, at, make_df, reading, make_readings_df


def test_write_overwrites_only_affected_hour_partitions(spark, store):
    initial_rows = [reading(1, hour=hour) for hour in ("04", "05", "06")]
    write_curated_hours(make_readings_df(spark, initial_rows), store)
    write_curated_hours(
        make_readings_df(spark, [reading(2, hour="05"), reading(None, hour="06")]),
        store,
    )
    assert collect_sorted_tuples(store.curated.read(), "hour", "sensor_a") == [
        ("04", 1),
        ("05", 2),
    ]


def test_clearing_invalid_hour_partition_raises(spark, store):
    with pytest.raises(ValueError, match="Not a real hour"):
        write_curated_hours(
            make_readings_df(spark, [reading(None, hour="05/../..")]), store
        )


@pytest.mark.parametrize("order", [(), ("id",)], ids=["unordered", "ordered"])
def test_large_hour_partition_is_written_by_multiple_tasks(spark, tmp_path, order):
    partition_columns = {"dt": lit(DAY), "hour": lit("05")}
    df = spark.range(600_000).withColumns(
        {"extra": create_map(lit("n"), "id"), **partition_columns}
    )
    table = HourlyTable(spark, str(tmp_path), df.schema, order)
    table.write(df.repartition(8))
    ids_per_file = [
        pq.read_table(path)["id"].to_pylist()
        for path in sorted(tmp_path.rglob("part-*"))
    ]
    ids = [row_id for file_ids in ids_per_file for row_id in file_ids]
    assert len(ids_per_file) > 1
    assert (ids if order else sorted(ids)) == list(range(600_000))


@pytest.mark.parametrize(
    "sizes", [[900] * 24, [9_000, *[10, 990] * 11]], ids=["even hours", "uneven hours"]
)
def test_large_load_keeps_rows_per_task_below_twice_the_target(
    spark, tmp_path, monkeypatch, sizes
):
    monkeypatch.setattr(hourly_table, "_TASK_ROWS", 1_000)
    input_rows = [
        (n, DAY, f"{hour:02d}") for hour, size in enumerate(sizes) for n in range(size)
    ]
    df = make_df(spark, input_rows, "id long, dt string, hour string")
    table = HourlyTable(spark, str(tmp_path), df.schema)
    table.write(df)
    rows_per_task = Counter()
    for file in tmp_path.rglob("part-*"):
        rows_per_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert max(rows_per_task.values()) < 2_000
    assert sorted(map(tuple, table.read().collect())) == sorted(input_rows)


def test_quarantined_records_preserve_raw_text(spark, tmp_path):
    rows = [
        ("junk", "d1", a, b, "3", None, DAY, "05")
        for a, b in [("1", "2"), (" 71F", None)]
    ]
    quarantine = get_quarantine_table(spark, str(tmp_path))
    quarantine_incomplete(make_df(spark, rows, SCHEMAS["text_records"]), quarantine)
    assert collect_sorted_tuples(
        quarantine.read(), "timestamp", "sensor_a", "missing"
    ) == [("junk", " 71F", "sensor_a,sensor_b")]


def test_interrupted_upsert_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    schema = "key string, value int, part int"
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ("key",), "part")
    table.upsert(make_df(spark, [("a", 1, 0), (None, 1, 0), ("b", 1, 1)], schema))

    def crash_while_rewriting(session, marker):
        touch(session, marker)
        for file in Path(table.path, "part=0").glob("part-*"):
            file.write_bytes(b"")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(keyed_table, "touch", crash_while_rewriting)
        table.upsert(make_df(spark, [(None, 2, 0)], schema))
    table.upsert(make_df(spark, [("c", 3, 1)], schema))
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        (None, 2),
    ]


def test_small_upsert_preserves_existing_files_until_journal_is_full(spark, tmp_path):
    schema = "key string, value int, part int"
    base_table = KeyedTable(
        spark, str(tmp_path / "table"), f"{schema}, batch bigint", ("key",), "part"
    )
    table = JournaledTable(base_table, slots=2)
    table.upsert(make_df(spark, [("a", 0, 0), ("b", 0, 0), (None, 0, 1)], schema), 0)
    initial_files = set(tmp_path.rglob("part-*"))
    table.upsert(make_df(spark, [("a", 1, 0)], schema), 1)
    assert initial_files < set(tmp_path.rglob("part-*"))
    for batch_id, key in (2, None), (2, None), (3, "c"):
        table.upsert(make_df(spark, [(key, batch_id, 1)], schema), batch_id)
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        ("a", 1),
        ("b", 0),
        ("c", 3),
        (None, 2),
    ]


def test_loading_undated_readings_preserves_existing_files(spark, tmp_path):
    table = DistinctReadings(spark, str(tmp_path / "distinct"))
    invalid_timestamps = [None, at().replace(year=1970)]
    table.load(
        make_readings_df(
            spark, [reading(timestamp=ts) for ts in [at(), *invalid_timestamps]]
        )
    )
    initial_files = set(tmp_path.rglob("part-*"))
    table.load(
        make_readings_df(
            spark, [reading(timestamp=ts, dt="2025-08-21") for ts in invalid_timestamps]
        )
    )
    assert initial_files < set(tmp_path.rglob("part-*"))
    assert collect_sorted_tuples(table.read(), "copies") == [(1,), (2,), (2,)]


def test_distinct_readings_loads_are_idempotent_and_order_independent(spark, tmp_path):
    null_fields = {"timestamp": None, "device_id": None}
    first_day_rows = [reading(hour="07"), reading(hour="06"), reading(**null_fields)]
    next_day_rows = [
        reading(dt="2025-08-21", hour="01"),
        reading(dt="2025-08-21", **null_fields),
    ]
    table = DistinctReadings(spark, str(tmp_path / "distinct"))
    for batch in next_day_rows, first_day_rows, next_day_rows:
        table.load(make_readings_df(spark, batch))
    assert collect_sorted_tuples(table.read(), "device_id", "dt", "hour", "copies") == [
        ("d1", DAY, "06", 3),
        (None, DAY, "05", 2),
    ]
