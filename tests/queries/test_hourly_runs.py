"""Test the hourly job's run modes against the brute-force reference on the sample raw zone."""

from collections import Counter
from datetime import timedelta

import pytest

from fleetgauge.queries import hourly_runs
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples


def test_hourly_batch_run(spark, data_dir, raw_anomalies):
    expected = brute_force.group_by(raw_anomalies, "dt", "hour")["2025-08-20", "22"]
    assert_same_rows(hourly_runs.hourly_batch_run(spark, data_dir), expected)


def test_backfill_hours(spark, data_dir, raw_anomalies):
    assert_same_rows(hourly_runs.backfill_hours(spark, data_dir), raw_anomalies)


def test_curate_raw_files(spark, data_dir, raw_records):
    expected = [
        dict(
            row,
            extra_fields=",".join(
                sorted(row["fields"].keys() - set(brute_force.KNOWN_FIELDS))
            ),
        )
        for row in brute_force.curated(raw_records)
    ]
    assert_same_rows(hourly_runs.curate_raw_files(spark, data_dir), expected)


def test_hour_status(spark, data_dir, raw_files, raw_records):
    records_by_hour = brute_force.group_by(raw_records, "dt", "hour")
    hour_starts = [
        brute_force.to_time(f"{file['dt']}T{file['hour']}:00") for file in raw_files
    ]
    expected = []
    for offset in range(
        (max(hour_starts) - min(hour_starts)) // timedelta(hours=1) + 1
    ):
        dt, hour = f"{min(hour_starts) + timedelta(hours=offset):%Y-%m-%d %H}".split()
        records = records_by_hour[dt, hour]
        missing_columns = (
            ",".join(brute_force.missing_fields(records)) if records else ""
        )
        curated = brute_force.curated(records)
        anomalies = brute_force.anomalies(curated)
        status_conditions = {
            "no_data": not records,
            "missing_columns": missing_columns,
            "no_rows": not curated,
            "no_anomalies": not anomalies,
            "anomalies": True,
        }
        status = next(
            name for name, condition in status_conditions.items() if condition
        )
        counts = dict(
            records=len(records), curated_rows=len(curated), anomaly_rows=len(anomalies)
        )
        status_fields = dict(status=status, missing_columns=missing_columns or None)
        expected.append(dict(dt=dt, hour=hour, **status_fields, **counts))
    assert_same_rows(hourly_runs.hour_status(spark, data_dir), expected)


@pytest.fixture(scope="module")
def after_all_runs(sql, raw_records):
    """Return the expected state of each hourly partition after replaying all runs in order."""
    records_by_hour = brute_force.group_by(raw_records, "dt", "hour")
    state_by_hour = {}
    for run in collect_dicts(sql("FROM hour_runs ORDER BY started_at, run_id")):
        dt, hour = f"{brute_force.to_time(run['logical_ts']):%Y-%m-%d %H}".split()
        threshold = 3.5 if run["threshold"] is None else run["threshold"]
        initial_state = dict(
            dt=dt, hour=hour, runs=0, curated_rows=0, anomaly_rows=0, alerts=0
        )
        state = state_by_hour.setdefault((dt, hour), initial_state)
        state.update(
            runs=state["runs"] + 1, last_run_id=run["run_id"], threshold=threshold
        )
        landed = [
            row
            for row in records_by_hour[dt, hour]
            if row["landed_at"] <= run["started_at"]
        ]
        if landed and not brute_force.missing_fields(landed):
            curated = brute_force.curated(landed)
            anomaly_count = len(brute_force.anomalies(curated, threshold))
            state.update(
                curated_rows=len(curated),
                anomaly_rows=anomaly_count,
                alerts=min(anomaly_count, 1),
            )
            state.update(due_rows=len(brute_force.anomalies(curated)))
    return state_by_hour


def test_reruns_match_sequential_replay(spark, data_dir, after_all_runs):
    assert_same_rows(
        hourly_runs.rerun_hours_replace(spark, data_dir), after_all_runs.values()
    )


def test_reconcile_anomaly_table(spark, data_dir, after_all_runs):
    # A lower threshold flags a superset of the rows a higher one does, so comparing counts suffices.
    expected = []
    for state in (state for state in after_all_runs.values() if state["curated_rows"]):
        before = state["anomaly_rows"]
        after = state["due_rows"]
        diff = dict(
            rows_before=before,
            missing=max(after - before, 0),
            surplus=max(before - after, 0),
        )
        expected.append(dict(state | diff, rows_after=after, alert_count=after or None))
    assert_same_rows(hourly_runs.reconcile_anomaly_table(spark, data_dir), expected)


@pytest.fixture(scope="module")
def full_stock(raw_records, raw_anomalies):
    """Return the expected summary of each hourly partition after all its files are processed."""
    anomalies = brute_force.group_by(raw_anomalies, "dt", "hour")
    curated = brute_force.group_by(brute_force.curated(raw_records), "dt", "hour")
    return [
        {
            "dt": dt,
            "hour": hour,
            "curated_rows": len(rows),
            "anomaly_rows": len(anomalies[dt, hour]),
            "max_abs_robust_z": max(
                (abs(r["robust_z"]) for r in anomalies[dt, hour]), default=None
            ),
            "alerts": min(len(anomalies[dt, hour]), 1),
        }
        for (dt, hour), rows in curated.items()
    ]


def test_resume_stopped_backfill(spark, data_dir, full_stock):
    assert_same_rows(hourly_runs.resume_stopped_backfill(spark, data_dir), full_stock)


def test_run_hours_into_catalog(spark, data_dir, full_stock, raw_anomalies):
    rerun_hour = "2025-08-20", "22"
    anomalies = brute_force.group_by(raw_anomalies, "dt", "hour")[rerun_hour]
    last_hour_by_stage = {
        1: ("2025-08-20", "21"),
        2: rerun_hour,
        3: ("9999",),
        4: ("9999",),
    }
    expected = {
        (stage, row["dt"], row["hour"]): dict(row, stage=stage)
        for stage, last_hour in last_hour_by_stage.items()
        for row in full_stock
        if (row["dt"], row["hour"]) <= last_hour
    }
    expected[4, *rerun_hour]["anomaly_rows"] = sum(
        abs(row["robust_z"]) >= 8 for row in anomalies
    )
    assert_same_rows(
        hourly_runs.run_hours_into_catalog(spark, data_dir), expected.values()
    )


def test_rerun_missed_hours(spark, data_dir, sql, raw_records, after_all_runs):
    curated = brute_force.group_by(brute_force.curated(raw_records), "dt", "hour")
    expected = []
    for partition in set(
        collect_sorted_tuples(sql(hourly_runs.MISSED_FILES_AUDIT_SQL), "dt", "hour")
    ):
        threshold = after_all_runs.get(partition, {}).get("threshold", 3.5)
        if rows := curated[partition]:
            expected.append(
                (*partition, len(rows), len(brute_force.anomalies(rows, threshold)))
            )
    result = hourly_runs.rerun_missed_hours(spark, data_dir)
    assert collect_sorted_tuples(
        result, "dt", "hour", "curated_rows", "anomaly_rows"
    ) == sorted(expected)
