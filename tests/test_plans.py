"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import rpad

from fleetgauge.hours import Hour
from fleetgauge.operators import reports, skew
from fleetgauge.operators.baselines import series_baselines
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.plans.curation import write_curated_and_anomalies
from fleetgauge.schema import DEVICE_HOUR_KEYS, STREAM_RECORDS_SCHEMA
from fleetgauge.scratch import create_scratch_folder
from fleetgauge.session import scoped_settings
from fleetgauge.sources.storage import qualify_path
from fleetgauge.sources.store import Store
from fleetgauge.streaming.decoding import decode_complete_readings
from tests.support.samples import DAY, make_readings_df, series

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("stored")))
    rows = series([1, 2, 3, 99]) + series([1, 2, 3, 99], dt="2025-08-19")
    write_curated_and_anomalies(make_readings_df(spark, rows), store)
    return store


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_detection_shuffles_once_stays_in_jvm_and_prunes_columns(stored, plan_of):
    plan = plan_of(detect_anomalies(stored.curated.read()))
    assert plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas|Join", plan)
    assert not re.search("ReadSchema: .*(location|extra)", plan)


def test_large_group_rows_are_not_shuffled(stored, plan_of, max_group_rows):
    with max_group_rows(3):
        split_plan = plan_of(
            skew.split_by_group_size(stored.curated.read(), DEVICE_HOUR_KEYS).large
        )
        plan = plan_of(detect_anomalies(stored.curated.read()))
    large_group_plan = (
        split_plan + plan[re.search(r"BroadcastHashJoin .*Inner", plan).start() :]
    )
    assert "LeftSemi" in large_group_plan
    assert "Exchange hashpartitioning" not in large_group_plan


def test_day_and_hour_filters_prune_partitions(stored, plan_of):
    plan = plan_of(reports.recent_readings(stored.curated.read(), DAY))
    assert "TakeOrderedAndProject" in plan
    assert re.search(rf"PartitionFilters: \[[^]]*{DAY}", plan)
    assert all(
        DAY in file for file in stored.curated.read([Hour(DAY, "05")]).inputFiles()
    )


def test_reports_do_not_require_broadcasting_devices(spark, stored, plan_of):
    curated_df = stored.curated.read()
    anomalies_df = stored.anomalies.read()
    with scoped_settings(spark, NO_AUTOMATIC_BROADCAST):
        plans = plan_of(reports.silent_devices(curated_df, "2025-08-19", DAY))
        plans += plan_of(reports.device_health(curated_df, anomalies_df, DAY))
    assert not re.search("BroadcastExchange|Cartesian", plans)


def test_payload_is_parsed_once(spark, tmp_path, plan_of):
    records_df = spark.read.schema(STREAM_RECORDS_SCHEMA).parquet(str(tmp_path))
    assert plan_of(decode_complete_readings(records_df)).count("from_json") == 1


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of):
    def explain_lookup_join(lookup_size_mb):
        lookup_df = spark.range(lookup_size_mb * 1024).withColumn(
            "text", rpad("id", 1024, "x")
        )
        with scoped_settings(spark, NO_AUTOMATIC_BROADCAST):
            return plan_of(
                spark.range(9).join(skew.broadcast_if_small(lookup_df), "id")
            )

    assert "Broadcast" in explain_lookup_join(1)
    assert "Broadcast" not in explain_lookup_join(40)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(f"{qualify_path(spark, checkpoint_dir)}/")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "test"
        )


@pytest.mark.parametrize("operator", [detect_anomalies, series_baselines])
def test_large_groups_add_one_input_scan(spark, max_group_rows, operator):
    rows = series([1, 2, 3, 4, 5, 99]) + series([1, 2, 99], device_id="d2")
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    readings_df = make_readings_df(spark, rows).coalesce(1)
    with max_group_rows(5):
        result = operator(
            readings_df.mapInArrow(count_scanned_rows, readings_df.schema)
        ).collect()
    assert {row.device_id for row in result} == {"d1", "d2"}
    assert scanned_rows.value == 3 * len(rows)
