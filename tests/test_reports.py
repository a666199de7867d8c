"""Edge cases in reports, alerts and audits that the sample data does not cover."""

import pytest

from fleetgauge.operators import audits, diagnostics, reports
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.schema import ANOMALIES_SCHEMA
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.samples import (
    DAY,
    make_anomalies_df,
    at,
    make_df,
    reading,
    make_readings_df,
    series,
)

EARLIER = "2025-08-19"


def test_device_health_counts_joined_rows_and_per_reading_variant_counts_readings(
    spark,
):
    curated_df = make_readings_df(
        spark, [*series([*range(8), 100, 101]), reading(device_id=None)]
    )
    health_df = reports.device_health(curated_df, detect_anomalies(curated_df), DAY)
    assert [tuple(row.values()) for row in collect_dicts(health_df)] == [
        ("d1", "hall", 20, 20, 100),
        (None, "hall", 0, 0, None),
    ]
    per_reading_df = diagnostics.device_health_per_reading(curated_df, DAY)
    assert collect_sorted_tuples(per_reading_df, *per_reading_df.columns) == [
        ("d1", "hall", 10, 2, 20)
    ]


def test_percentages_round_half_up_exactly(spark):
    counts_df = make_df(
        spark, [(1, 3), (2, 3), (201, 20_000), (2**62, 2**62)], "part long, whole long"
    )
    rates_df = counts_df.withColumn("rate", reports.percent("part", "whole"))
    assert [rate for _, rate in collect_sorted_tuples(rates_df, "part", "rate")] == [
        33.33,
        66.67,
        1.01,
        100,
    ]


@pytest.mark.parametrize(
    ("later_devices", "ignore_null_ids", "silent"),
    [
        (["stays"], False, ["gone", "gone"]),
        (["stays", None], False, []),
        (["stays", None], True, ["gone", "gone"]),
        ([], False, ["gone", "gone", "stays", None]),
    ],
)
def test_silent_devices_null_id_handling(spark, later_devices, ignore_null_ids, silent):
    rows = [
        reading(device_id=device_id, dt=EARLIER)
        for device_id in ("gone", "gone", "stays", None)
    ]
    rows += [reading(device_id="gone", dt=EARLIER, location=None)]
    rows += [reading(device_id=device_id) for device_id in later_devices]
    silent_df = reports.silent_devices(
        make_readings_df(spark, rows), EARLIER, DAY, ignore_null_ids
    )
    assert collect_sorted_tuples(silent_df, "device_id") == [
        (device_id,) for device_id in silent
    ]


def test_severity_thresholds_are_exclusive(spark):
    anomalies_df = make_anomalies_df(spark, [5.0, -5.5, 6.0, -7.0])
    severe_rows = collect_dicts(reports.most_severe_anomalies(anomalies_df, DAY))
    assert [row["robust_z"] for row in severe_rows] == [-7, 6, -5.5]
    assert collect_sorted_tuples(
        reports.recent_critical_anomalies(anomalies_df, DAY), "robust_z"
    ) == [(-7,)]


def test_single_value_panels_default_to_today_and_always_return_a_row(
    spark, monkeypatch
):
    anomalies_df = make_anomalies_df(spark, [4.0, -5.25])
    panels = reports.total_anomalies, reports.active_devices, reports.average_severity
    assert [panel(anomalies_df).first()[0] for panel in panels] == [0, 0, None]
    monkeypatch.setattr(reports, "today", lambda: DAY)
    assert [panel(anomalies_df).first()[0] for panel in panels] == [2, 1, 4.63]


def test_anomaly_episode_spans_midnight_and_ends_at_gap(spark):
    hours = [(EARLIER, "23"), (DAY, "00"), (DAY, "00"), (DAY, "02")]
    rows = [
        reading(dt=dt, hour=hour, metric="sensor_a", robust_z=4.0) for dt, hour in hours
    ]
    episodes_df = diagnostics.find_anomaly_episodes(
        make_df(spark, rows, ANOMALIES_SCHEMA)
    )
    assert collect_sorted_tuples(
        episodes_df, "first_hour", "last_hour", "hours", "anomaly_count"
    ) == [
        (at(-1), at(0), 2, 3),
        (at(2), at(2), 1, 1),
    ]


def test_late_reading_counts_at_hour_boundaries(spark):
    timestamps = [at(5, microseconds=-1), at(5), at(6, microseconds=-1), at(6), None]
    audit_df = audits.count_late_readings(
        make_readings_df(spark, [reading(timestamp=ts) for ts in timestamps])
    )
    assert collect_sorted_tuples(audit_df, *audit_df.columns) == [
        (DAY, "05", 2, 1, 1, 1, 0)
    ]


def test_run_includes_files_landed_at_or_before_start_time(spark):
    landing_times = [at(5), at(6), at(6, microseconds=1)]
    files_df = make_df(
        spark,
        [
            (f"f{index}", DAY, "05", landed_at, b"xy")
            for index, landed_at in enumerate(landing_times)
        ],
        "path string, dt string, hour string, landed_at timestamp, content binary",
    )
    runs_df = make_df(
        spark,
        [
            (1, f"{DAY}T05:00:00Z", at(4)),
            (2, f"{DAY}T05:59:59.9+00:00", at(6)),
            (3, DAY, at(9)),
        ],
        "run_id long, logical_ts string, started_at timestamp",
    )
    file_counts_df = audits.count_files_seen_by_runs(runs_df, files_df)
    assert collect_sorted_tuples(file_counts_df, "run_id", "files", "size_bytes") == [
        (1, 0, 0),
        (2, 2, 4),
        (3, 0, 0),
    ]
    assert collect_sorted_tuples(
        audits.find_missed_files(files_df, runs_df), "path", "late_seconds"
    ) == [("f2", 0)]
