"""Tests for reconciliation, retention and repeated alerts, using synthetic readings."""

from pathlib import Path

import pytest

from fleetgauge.cli import main
from fleetgauge.hours import Hour
from fleetgauge.plans import retention
from fleetgauge.plans.curation import write_curated_hours
from tests.support.compare import collect_sorted_tuples
from tests.support.samples import DAY, make_readings_df, series

OLD_DAY = "2025-08-19"


def list_data_files(store, pattern):
    return set(Path(store.root).glob(f"iot/{pattern}/*.parquet"))


def test_retrying_interrupted_expiry_preserves_complete_summary(spark, store):
    write_curated_hours(
        make_readings_df(spark, series([1, 2, 6], dt=OLD_DAY) + series([7])), store
    )
    recent_files = list_data_files(store, f"curated/dt={DAY}/*")
    assert retention.roll_up_and_expire(spark, store.root, DAY) == [Hour(OLD_DAY, "05")]
    write_curated_hours(make_readings_df(spark, series([2], dt=OLD_DAY)), store)
    for _ in range(2):
        assert main(["expire", "--out", store.root, "--before", DAY]) == 0
    history_df = retention.read_sensor_history(spark, store.root).filter(
        "metric = 'sensor_a'"
    )
    stats = collect_sorted_tuples(history_df, "tier", "n", "avg_value", "detail_rows")
    assert stats == [("detail", 1, 7, 1), ("summary", 3, 3, 0)]
    assert list_data_files(store, f"curated/dt={DAY}/*") == recent_files


def test_incomplete_summary_aborts_expiry(spark, store, monkeypatch):
    write_curated_hours(make_readings_df(spark, series([1, 2], dt=OLD_DAY)), store)
    original_summarise = retention.summarise
    monkeypatch.setattr(
        retention, "summarise", lambda df: original_summarise(df.filter("sensor_a = 1"))
    )
    with pytest.raises(retention.RetentionError):
        retention.roll_up_and_expire(spark, store.root, DAY)
    assert store.curated.read().count() == 2
