"""Test the streaming jobs against the brute-force reference on the sample stream."""

from collections import Counter
from datetime import timedelta

import pytest

from fleetgauge.queries import streams
from tests.support import brute_force
from tests.support.brute_force import SENSORS, group_by
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def records(sql):
    return brute_force.decoded(collect_dicts(sql("FROM stream_records")))


@pytest.fixture(scope="module")
def readings(records):
    return [row for row in records if brute_force.is_complete(row)]


@pytest.fixture(scope="module")
def dated(readings):
    return [row for row in readings if row["timestamp"]]


def test_incremental_file_refresh(spark, data_dir, raw_anomalies):
    assert_same_rows(streams.incremental_file_refresh(spark, data_dir), raw_anomalies)


def test_stream_to_raw_folders(spark, data_dir, records):
    expected = []
    for (dt, hour), rows in group_by(records, "dt", "hour").items():
        payload_sizes = [len(row["payload"]) for row in rows if row["parsed"]]
        counts = {"records": len(payload_sizes), "payload_bytes": sum(payload_sizes)}
        expected.append(
            dict(counts, dt=dt, hour=hour, rejected=len(rows) - len(payload_sizes))
        )
    assert_same_rows(streams.stream_to_raw_folders(spark, data_dir), expected)


def test_stream_to_curated(spark, data_dir, readings):
    assert_same_rows(streams.stream_to_curated(spark, data_dir), readings)


def test_stream_quarantine_reasons(spark, data_dir, records):
    counts = Counter(
        (row["dt"], row["hour"], "incomplete" if row["parsed"] else "unparsable")
        for row in records
        if not brute_force.is_complete(row)
    )
    result = streams.stream_quarantine_reasons(spark, data_dir)
    assert collect_sorted_tuples(result, *result.columns) == sorted(
        (*key, n) for key, n in counts.items()
    )


def test_stream_detect_anomalies(spark, data_dir, dated):
    windowed = (
        dict(
            row,
            window_start=row["timestamp"].replace(minute=0, second=0, microsecond=0),
        )
        for row in dated
    )
    on_time_rows = [
        row
        for row in windowed
        if row["timestamp"] - 10 * MINUTE
        <= row["arrived_at"]
        <= row["window_start"] + 70 * MINUTE
    ]
    expected = brute_force.anomalies(on_time_rows, keys=("window_start", "device_id"))
    assert_same_rows(streams.stream_detect_anomalies(spark, data_dir), expected)


def test_stream_hourly_alerts(spark, data_dir, readings):
    expected = brute_force.alerts(brute_force.anomalies(readings))
    assert_same_rows(streams.stream_hourly_alerts(spark, data_dir), expected)


def test_stream_notify_closed_hours(spark, data_dir, readings):
    expected = [
        dict(
            alert,
            alert_hour=f"{alert['dt']}T{alert['hour']}:00:00Z",
            subject=f"IoT anomalies detected: {alert['count']} rows",
            threshold=5,
        )
        for alert in brute_force.alerts(brute_force.anomalies(readings, 5))
    ]
    assert_same_rows(streams.stream_notify_closed_hours(spark, data_dir), expected)


def test_stream_sensor_panel(spark, data_dir, dated):
    def get_window_start(timestamp):
        return timestamp.replace(
            minute=timestamp.minute // 5 * 5, second=0, microsecond=0
        )

    on_time_rows = [
        dict(row, window_start=get_window_start(row["timestamp"]))
        for row in dated
        if brute_force.is_finite(row)
        and -60 * MINUTE <= row["timestamp"] - row["arrived_at"] <= 10 * MINUTE
    ]
    expected = [
        {
            "window_start": start,
            "readings": len(rows),
            "active_devices": len({row["device_id"] for row in rows} - {None}),
            **{
                f"avg_{name}": sum(row[name] for row in rows) / len(rows)
                for name in SENSORS
            },
        }
        for (start,), rows in group_by(on_time_rows, "window_start").items()
    ]
    assert_same_rows(streams.stream_sensor_panel(spark, data_dir), expected)


def test_stream_device_state(spark, data_dir, dated):
    expected = [
        dict(
            max(rows, key=lambda row: (row["timestamp"], row["sequence_number"])),
            readings=len(rows),
            last_arrived_at=max(row["arrived_at"] for row in rows),
        )
        for (device_id,), rows in group_by(dated, "device_id").items()
        if device_id is not None
    ]
    assert_same_rows(streams.stream_device_state(spark, data_dir), expected)


def test_stream_score_against_history(spark, data_dir, readings, finite_rows):
    baselines = {
        (*key, sensor): brute_force.baseline([row[sensor] for row in rows])
        for key, rows in group_by(finite_rows, "dt", "device_id").items()
        for sensor in SENSORS
    }
    expected = []
    for row in readings:
        previous_day = f"{row['arrived_at'] - timedelta(days=1):%Y-%m-%d}"
        for sensor in SENSORS:
            if baseline := baselines.get((previous_day, row["device_id"], sensor)):
                metric_row = dict(
                    row, baseline_dt=previous_day, metric=sensor, value=row[sensor]
                )
                score = brute_force.score(row[sensor], *baseline)
                expected.append(
                    dict(
                        metric_row, median=baseline[0], mad=baseline[1], robust_z=score
                    )
                )
    anomalies = [row for row in expected if abs(row["robust_z"]) >= 3.5]
    assert_same_rows(streams.stream_score_against_history(spark, data_dir), anomalies)
