"""Test that the approximate queries stay within their error bounds on the sample readings."""

import pytest

from fleetgauge.operators.sketches import QUANTILES
from fleetgauge.queries import estimates
from fleetgauge.queries.sql_fragments import CURATED
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value > estimate for value in values) <= (
        1 - quantile + rank_error
    ) * len(values)


def test_approx_detect_anomalies(spark, data_dir, finite_series, max_group_rows):
    result = collect_dicts(estimates.approx_detect_anomalies(spark, data_dir))
    with max_group_rows(20):
        assert_same_rows(estimates.approx_detect_anomalies(spark, data_dir), result)
    assert len(result) == len(finite_series)
    for row in result:
        values = finite_series[row["dt"], row["hour"], row["device_id"], row["metric"]]
        median, mad = row["approx_median"], row["approx_mad"]
        deviations = [abs(value - median) for value in values]
        anomalies = [
            value
            for value in values
            if abs(brute_force.score(value, median, mad)) >= 3.5
        ]
        assert (row["n"], row["anomaly_count"]) == (len(values), len(anomalies))
        assert_near_quantile(median, values, 0.5, 0.01)
        assert_near_quantile(0 if mad == 1e-9 else mad, deviations, 0.5, 0.01)


def test_approx_active_devices(spark, data_dir, sql):
    exact = sql(
        f"""SELECT ['hour', 'day', '', 'all'][grouping(dt, hour) + 1] AS level, dt, hour,
                count(*) AS record_count, count(DISTINCT device_id) AS approx_devices
            FROM {CURATED} GROUP BY ROLLUP (dt, hour)"""
    )
    result = estimates.approx_active_devices(spark, data_dir)
    pairs = zip(
        collect_sorted_tuples(result, *result.columns),
        collect_sorted_tuples(exact, *result.columns),
        strict=True,
    )
    for actual, expected in pairs:
        assert actual[:-1] == expected[:-1]
        assert actual[-1] == pytest.approx(expected[-1], rel=0.05, abs=2)


def test_approx_sensor_quantiles(spark, data_dir, reading_rows):
    groups = brute_force.group_by(
        filter(brute_force.is_finite, reading_rows), "dt", "location"
    )
    result = collect_dicts(estimates.approx_sensor_quantiles(spark, data_dir))
    assert len(result) == 3 * len(groups)
    for row in result:
        values = [
            reading[row["metric"]] for reading in groups[row["dt"], row["location"]]
        ]
        quantile_values = [min(values), *(row[name] for name in QUANTILES), max(values)]
        assert row["n"] == len(values)
        assert quantile_values == sorted(quantile_values)
        for name, quantile in QUANTILES.items():
            assert_near_quantile(row[name], values, quantile, 0.005)
