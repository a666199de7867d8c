"""Boundary tests for the diagnostics, using synthetic readings and hand-computed results."""

from fleetgauge.operators import audits, diagnostics
from tests.support.compare import collect_sorted_tuples
from tests.support.samples import at, reading, make_readings_df, series

# Adding one value above 13 gives a median of 10.5 and a MAD of 1.5.
BASELINE_VALUES = [8, 9, 10, 11, 12]


def found(spark, diagnostic_fn, rows, *columns):
    return collect_sorted_tuples(diagnostic_fn(make_readings_df(spark, rows)), *columns)


def test_stuck_sensor_requires_ten_values_with_over_half_equal(spark):
    rows = series([5] * 6 + [1, 2, 8, 9], device_id="stuck")
    rows += series([5] * 5 + [1, 2, 7, 8, 9], device_id="half")
    rows += series([5] * 9, device_id="short")
    columns = "device_id", "metric", "stuck_hours", "inflated_anomalies"
    stuck_sensors = found(spark, diagnostics.stuck_sensors, rows, *columns)
    assert [row for row in stuck_sensors if row[1] == "sensor_a"] == [
        ("stuck", "sensor_a", 1, 4)
    ]


def test_baseline_shift_compares_only_consecutive_hours(spark):
    # Ten consecutive integers have a MAD of 2.5, so a shift of 13 scores 3.51 and 12 only 3.24.
    start_by_hour = {"05": 0, "06": 13, "07": 25, "09": 500}
    rows = [
        row
        for hour, start in start_by_hour.items()
        for row in series(range(start, start + 10), hour=hour)
    ]
    shifts = found(
        spark, diagnostics.baseline_shifts, rows, "hour", "median", "previous_median"
    )
    assert shifts == [("06", 17.5, 4.5)]


def test_anomaly_signature_encodes_direction_per_sensor(spark):
    rows = [
        *series(BASELINE_VALUES * 2),
        reading(99, sensor_c=900),
        reading(-99),
        reading(-99, location=None),
    ]
    assert found(
        spark, diagnostics.anomaly_signatures, rows, "location", "signature"
    ) == [
        ("hall", "HNL"),
        ("hall", "LNN"),
        (None, "LNN"),
    ]


def test_silent_device_is_reported_on_first_missing_day_within_date_range(spark):
    days_by_device = {
        "gap": [18, 20],
        "steady": [18, 19, 20],
        "stops": [18, 19],
        None: [18],
    }
    rows = [
        reading(device_id=name, dt=f"2025-08-{day}")
        for name in days_by_device
        for day in days_by_device[name]
    ]
    silent_devices = found(
        spark, diagnostics.silent_devices_daily, rows, "silent_dt", "device_id"
    )
    assert silent_devices == [("2025-08-19", "gap"), ("2025-08-20", "stops")]


def test_threshold_sweep_counts_scores_at_or_above_each_threshold(spark):
    # 19 scores 3.82, and 22 scores 5.17.
    rows = series([*BASELINE_VALUES, 19]) + series([*BASELINE_VALUES, 22], hour="06")
    columns = "metric", "threshold", "anomaly_count", "affected_devices", "alert_hours"
    sweep = found(spark, diagnostics.threshold_sweep, rows, *columns)
    expected = {
        3: (2, 1, 2),
        3.5: (2, 1, 2),
        4: (1, 1, 1),
        5: (1, 1, 1),
        6: (0,) * 3,
        8: (0,) * 3,
    }
    assert {row[1]: row[2:] for row in sweep if row[0] == "sensor_a"} == expected
    assert len(sweep) == 18


def test_late_reading_is_rescored_in_its_event_time_hour(spark):
    rows = series(BASELINE_VALUES) + series(
        [v + 100 for v in BASELINE_VALUES], hour="06", timestamp=at(6)
    )
    rows += [
        reading(10, hour="06"),
        reading(110, hour="06"),
        reading(999, timestamp=None),
    ]
    changes = found(spark, diagnostics.event_time_rescoring, rows, "change", "value")
    assert changes == [("added", 110), ("cleared", 10)]


def test_incident_requires_at_least_three_and_half_of_location_devices(spark):
    counts_by_location = {"half": (3, 6), "under half": (3, 7), "only two": (2, 2)}
    rows = [
        row
        for location, (faulty_count, device_count) in counts_by_location.items()
        for n in range(device_count)
        for row in series(
            BASELINE_VALUES + [99] * (n < faulty_count),
            location=location,
            device_id=f"{location} {n}",
        )
    ]
    columns = "location", "devices", "flagged_devices"
    assert found(spark, diagnostics.location_wide_incidents, rows, *columns) == [
        ("half", 6, 3)
    ]


def test_clock_is_flagged_ahead_from_end_of_arrival_hour(spark):
    timestamps = {
        "fine": at(6, microseconds=-1),
        "ahead": at(6),
        "reset": at().replace(year=1970),
    }
    rows = [
        reading(device_id=name, timestamp=timestamp)
        for name, timestamp in timestamps.items()
    ]
    faults = found(spark, audits.clock_faults, rows, "device_id", "ahead", "reset")
    assert faults == [("ahead", 1, 0), ("reset", 0, 1)]


def test_reporting_gap_spans_midnight_and_requires_full_missing_hour(spark):
    rows = [reading(hour="21"), reading(hour="22"), reading(dt="2025-08-21", hour="01")]
    columns = "first_silent_hour", "resumed_hour", "silent_hours"
    assert found(spark, audits.reporting_gaps, rows, *columns) == [(at(23), at(25), 2)]
