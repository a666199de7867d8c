"""Tests for per-task memory usage during table writes, using synthetic readings."""

from collections import Counter, defaultdict
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, timestamp_seconds, unix_seconds

from fleetgauge import session
from fleetgauge.operators import skew
from fleetgauge.operators.baselines import series_baselines
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.plans import retention
from fleetgauge.plans.curation import write_curated_hours, write_curated_and_anomalies
from fleetgauge.sources import hourly_table
from fleetgauge.sources.hourly_table import HourlyTable
from fleetgauge.sources.storage import partition_writer
from tests.support.compare import collect_sorted_tuples
from tests.support.samples import DAY, at, reading, make_readings_df, series


@pytest.fixture
def writes_sorted(spark, monkeypatch):
    """Record whether the query plan for each hourly table write sorts all rows in a task."""
    sort_flags = []

    def partition_writer_spy(df, *columns):
        table_name = f"planned_{uuid4().hex}"
        partition_keys = ", ".join(columns)
        schema_ddl = df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING PARQUET PARTITIONED BY ({partition_keys})"
        )
        plan_df = spark.sql(
            f"EXPLAIN INSERT INTO {table_name} BY NAME SELECT * FROM {{rows}}", rows=df
        )
        assert "WriteFiles" in plan_df.first().plan
        sort_flags.append("Sort [" in plan_df.first().plan)
        return partition_writer(df, *columns)

    monkeypatch.setattr(hourly_table, "partition_writer", partition_writer_spy)
    return sort_flags


def count_hourly_rows_per_task(table):
    """Return row counts by hour partition for each task that wrote to `table`."""
    counts_by_task = defaultdict(Counter)
    for file in Path(table.path).rglob("part-*"):
        counts_by_task[file.name.split("-")[1]][file.parent.name] += pq.read_metadata(
            file
        ).num_rows
    return list(counts_by_task.values())


def fleet(num_devices):
    """Generate four readings per device, one of which is an anomaly."""
    return [
        row
        for n in range(num_devices)
        for row in series([1, 2, 3, 99], device_id=f"d{n}")
    ]


def count_devices_per_task(df):
    device_partitions = df.select("device_id", spark_partition_id()).collect()
    return list(
        Counter(partition_id for _, partition_id in set(device_partitions)).values()
    )


def assign_timestamp_per_task(df):
    """Set each row's timestamp from its Spark partition ID to identify the task that read it."""
    return df.withColumn("timestamp", timestamp_seconds(spark_partition_id()))


def test_readings_and_summaries_are_written_without_full_sort(
    spark, store, writes_sorted
):
    old_rows = [
        row
        for hour in "0123"
        for row in series([1, 5], dt="2025-08-19", hour=f"0{hour}")
    ]
    write_curated_hours(
        make_readings_df(spark, old_rows[::2] + series([7]) + old_rows[1::2]), store
    )
    retention.roll_up_and_expire(spark, store.root, DAY)
    assert writes_sorted == [False, False]
    history_df = retention.read_sensor_history(spark, store.root).filter(
        "metric = 'sensor_a'"
    )
    stats = collect_sorted_tuples(history_df, "tier", "n", "avg_value")
    assert stats == [("detail", 1, 7), *[("summary", 2, 3)] * 4]


def test_only_small_hour_partitions_share_a_task(spark, store, monkeypatch):
    monkeypatch.setattr(hourly_table, "_MIN_SPLIT_ROWS", 250)
    monkeypatch.setattr(hourly_table, "_TASK_ROWS", 1_000)
    hour_sizes = enumerate([2_100, *[40, 900] * 11])
    rows = [
        row
        for hour, size in hour_sizes
        for row in series(range(size), hour=f"{hour:02d}")
    ]
    input_df = make_readings_df(spark, sorted(rows, key=lambda row: row["sensor_a"]))
    write_curated_hours(input_df, store)
    shared_task_sizes = [
        counts.total()
        for counts in count_hourly_rows_per_task(store.curated)
        if len(counts) > 1
    ]
    assert max(shared_task_sizes) <= 250
    stored_df = store.curated.read()
    assert collect_sorted_tuples(
        stored_df, "hour", "sensor_a"
    ) == collect_sorted_tuples(input_df, "hour", "sensor_a")


def test_scoring_parallelism_scales_with_fleet_size(spark, store, monkeypatch):
    devices_per_task = []
    monkeypatch.setattr(skew, "_TASK_ROWS", 40)
    monkeypatch.setattr(
        HourlyTable,
        "write",
        lambda *args: devices_per_task.extend(count_devices_per_task(args[1])),
    )
    write_curated_and_anomalies(make_readings_df(spark, fleet(400)), store)
    assert sum(devices_per_task) == 400
    assert max(devices_per_task) <= 25


def test_only_anomalies_are_sorted_and_written_in_timestamp_order(
    spark, store, monkeypatch, writes_sorted
):
    monkeypatch.setattr(hourly_table, "_TASK_ROWS", 40)
    rows = []
    for hour in (f"{n:02d}" for n in range(24)):
        rows += series(range(9), hour=hour)
        rows += [reading(999.0, timestamp=ts, hour=hour) for ts in (at(2), None, at(1))]
    write_curated_and_anomalies(make_readings_df(spark, rows), store)
    assert writes_sorted == [False, True]
    stored_df = spark.read.parquet(store.anomalies.path)
    indexed_timestamps = stored_df.select(
        "_metadata.row_index", unix_seconds("timestamp")
    ).collect()
    expected = enumerate([at(1).timestamp(), at(2).timestamp(), None])
    assert Counter(map(tuple, indexed_timestamps)) == dict.fromkeys(expected, 24)


@pytest.mark.parametrize(
    ("operator", "limit"), [(detect_anomalies, 5), (series_baselines, 6)]
)
def test_small_groups_are_distributed_across_tasks_with_or_without_skew(
    spark, monkeypatch, max_group_rows, operator, limit
):
    monkeypatch.setattr(skew, "_TASK_ROWS", 40)
    rows = fleet(400) + series([1, 2, 3, 4, 5, 99], device_id="hot")
    with max_group_rows(limit):
        devices_per_task = count_devices_per_task(
            operator(make_readings_df(spark, rows))
        )
    assert sum(devices_per_task) == 401
    assert max(devices_per_task) <= 25


def test_duplicate_readings_are_written_without_sorting(
    spark, store, monkeypatch, writes_sorted
):
    monkeypatch.setattr(hourly_table, "_TASK_ROWS", 1_000)
    rows = [reading()] * 5_000 + [reading(hour=f"{hour:02d}") for hour in range(24)]
    original_conf = spark.conf.getAll
    write_curated_hours(make_readings_df(spark, rows).coalesce(1), store)
    assert writes_sorted == [False]
    assert all(
        len(counts) == 1
        for counts in count_hourly_rows_per_task(store.curated)
        if "hour=05" in counts
    )
    assert Counter(collect_sorted_tuples(store.curated.read(), "hour")) == Counter(
        (r["hour"],) for r in rows
    )
    assert spark.conf.getAll == original_conf


def test_duplicate_anomalies_are_sorted_across_multiple_tasks(
    spark, store, monkeypatch
):
    monkeypatch.setattr(hourly_table, "_TASK_ROWS", 200)
    timestamps = [at(1), *[at(2)] * 1_000, at(3), *[None] * 1_000]
    rows = [reading(999.0, timestamp=ts) for ts in reversed(timestamps)] + [
        reading()
    ] * 3_000
    write_curated_and_anomalies(make_readings_df(spark, rows).coalesce(1), store)
    assert (
        max(counts.total() for counts in count_hourly_rows_per_task(store.anomalies))
        < 400
    )
    files = sorted(Path(store.anomalies.path).rglob("part-*"))
    stored_timestamps = [
        ts for file in files for ts in pq.read_table(file)["timestamp"].to_pylist()
    ]
    assert stored_timestamps == timestamps


def test_scan_parallelism_scales_with_input_size(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_SCAN_ROWS", 100)
    num_devices = 125 * spark.sparkContext.defaultParallelism
    path = str(tmp_path / "load.parquet")
    arrow_table = make_readings_df(spark, fleet(num_devices)).toArrow()
    pq.write_table(arrow_table, path, row_group_size=40, write_statistics=False)
    with session.scoped_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        original_conf = spark.conf.getAll
        write_curated_and_anomalies(
            assign_timestamp_per_task(spark.read.parquet(path)), store
        )
        assert spark.conf.getAll == original_conf
    readings_per_task = Counter(
        collect_sorted_tuples(store.curated.read(), "timestamp")
    )
    anomalies_per_task = Counter(
        collect_sorted_tuples(store.anomalies.read(), "timestamp")
    )
    assert (readings_per_task.total(), anomalies_per_task.total()) == (
        4 * num_devices,
        num_devices,
    )
    assert max(readings_per_task.values()) <= 240
    assert max(anomalies_per_task.values()) <= 60
