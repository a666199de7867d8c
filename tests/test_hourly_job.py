"""Tests for hourly job and backfill outcomes, reruns and failures, using synthetic raw files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from fleetgauge.hours import Hour
from fleetgauge.plans.hourly import run_hour
from fleetgauge.sources.outbox import Outbox
from tests.support.compare import collect_sorted_tuples
from tests.support.samples import DAY, at, make_event_json, write_raw_file

NORMAL_EVENTS = [make_event_json(value) for value in range(1, 8)]
EVENTS_WITH_OUTLIER = [*NORMAL_EVENTS, make_event_json(100)]


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")


def list_data_files(store, hour):
    return sorted(Path(store.root).glob(f"iot/*/dt=*/hour={hour}/*.parquet"))


def test_write_failure_fails_run_and_sends_no_alert(spark, raw, store):
    write_raw_file(raw, 5, "f", *EVENTS_WITH_OUTLIER)
    Path(store.anomalies.path).parent.mkdir(parents=True)
    Path(store.anomalies.path).write_text("a file in the place of the table")
    with pytest.raises(Py4JJavaError):
        run_hour(spark, at(5), raw, store.root, target=store.outbox(pytest.fail))
    assert store.outbox().table.read().isEmpty()


def test_failed_alert_does_not_fail_run_and_is_retried(spark, raw, store, tmp_path):
    def fail_to_send(subject, message):
        raise ConnectionError("the service is down")

    write_raw_file(raw, 5, "f", *EVENTS_WITH_OUTLIER)
    (tmp_path / "file").touch()
    for target in Outbox(spark, f"{tmp_path}/file/alerts"), store.outbox(fail_to_send):
        assert run_hour(spark, at(5), raw, store.root, target=target).endswith(
            "hour=05/"
        )
    healthy_outbox = store.outbox(lambda subject, message: None)
    assert healthy_outbox.deliver() == ([Hour(DAY, "05")], [])
    assert healthy_outbox.deliver() == ([], [])


def test_run_registers_only_its_partition_and_uses_configured_time_formats(
    spark, raw, store
):
    for hour in (5, 6):
        write_raw_file(
            raw,
            hour,
            "f",
            make_event_json(timestamp=1755666000),
            make_event_json(timestamp="20/08/2025 05:30"),
        )
    run_hour(
        spark, at(5), raw, store.root, database="live", time_formats=["epoch_seconds"]
    )
    curated_rows = collect_sorted_tuples(
        spark.table("live.iot_curated"), "hour", "timestamp"
    )
    assert curated_rows == [("05", at(5)), ("05", None)]
    assert not list_data_files(store, "06")
