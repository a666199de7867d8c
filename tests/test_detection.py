"""Tests for anomaly detection on hand-computed cases and on groups too large for one task."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import lit

from fleetgauge.operators.baselines import series_baselines
from fleetgauge.operators.cleaning import MissingFieldsError
from fleetgauge.operators.detection import detect_anomalies, score_values
from fleetgauge.operators.medians import compute_exact_medians, large_series
from fleetgauge.operators.peeling import trim_outliers_iteratively
from fleetgauge.operators.sketches import with_approximate_baselines
from fleetgauge.operators.skew import split_by_group_size
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.support.samples import at, make_df, reading, make_readings_df, series

INF = math.inf

# Each case is (values, expected median, expected MAD, expected anomaly scores).
CASES = {
    "odd count": ([10, 11, 12, 13, 100], 12, 1, [59.356]),
    "even count": ([1, 2, 3, 10], 2.5, 1, [5.05875]),
    "low outlier": ([960, 1012, 1013, 1014, 1015], 1013, 1, [-35.7485]),
    "zero MAD": ([5, 5, 5, 5, 6], 5, 0, [6.745e8]),
    "tiny MAD": ([-1e-12, -1e-12, 0, 1e-12, 1e-10], 0, 1e-12, [67.45]),
    "constant": ([7, 7, 7], 7, 0, []),
    "one row": ([99], 99, 0, []),
    "two rows": ([0, 1000], 500, 500, []),
    "one infinity": ([1, 2, 3, 4, INF], 3, 1, [INF]),
    "infinite MAD": ([-INF, 0, INF], 0, INF, []),
    "infinite median": ([1, INF, INF], INF, math.nan, []),
    "opposite infinities": ([-INF, INF], math.nan, math.nan, []),
}

BOTH_PLANS = pytest.mark.parametrize("limit", [1000, 0], ids=["gathered", "spread"])


@BOTH_PLANS
def test_baselines_and_anomalies_match_hand_computed_values(
    spark, max_group_rows, limit
):
    rows = [
        row for name, case in CASES.items() for row in series(case[0], device_id=name)
    ]
    with max_group_rows(limit):
        baselines_df = series_baselines(make_readings_df(spark, rows)).filter(
            "metric = 'sensor_a'"
        )
        anomalies_df = detect_anomalies(make_readings_df(spark, rows))
    assert_same_rows(
        baselines_df.select("device_id", "n", "median", "mad"),
        [
            dict(device_id=name, n=len(values), median=median, mad=mad)
            for name, (values, median, mad, _) in CASES.items()
        ],
    )
    assert_same_rows(
        anomalies_df.select("device_id", "robust_z"),
        [
            dict(device_id=name, robust_z=z)
            for name, case in CASES.items()
            for z in case[3]
        ],
    )


def test_threshold_is_inclusive_and_two_sided(spark):
    anomalies_df = detect_anomalies(
        make_readings_df(spark, series(range(5))), threshold=1.349
    )
    assert collect_sorted_tuples(anomalies_df, "sensor_a", "robust_z") == [
        (0, -1.349),
        (4, 1.349),
    ]


def test_scores_rows_with_device_id_and_all_sensors_per_device_hour(spark):
    rows = [
        *series([1, 2, 3, 4, 5, 6, 7]),
        reading(100, timestamp=None),
        reading(101, timestamp=at(-30), sensor_b=0.0, sensor_c=0.0),
        reading(102, sensor_b=None),
        reading(103, sensor_c=math.nan),
        reading(104, hour="06"),
        *series([1, 2, 3, 105], device_id=None),
    ]
    assert collect_sorted_tuples(
        detect_anomalies(make_readings_df(spark, rows)), "metric", "sensor_a"
    ) == [
        ("sensor_a", 100),
        ("sensor_a", 101),
        ("sensor_b", 101),
        ("sensor_c", 101),
    ]


@BOTH_PLANS
def test_supports_custom_keys_and_metrics(spark, max_group_rows, limit):
    rows = [(at(), f"d{volts}", "north", volts) for volts in (1, 2, 3, 10)]
    df = make_df(
        spark, rows, "timestamp timestamp, device_id string, site string, volts int"
    )
    with max_group_rows(limit):
        anomalies_df = detect_anomalies(df, keys=["site"], metrics=["volts"])
    assert collect_sorted_tuples(
        anomalies_df, "site", "device_id", "metric", "median"
    ) == [("north", "d10", "volts", 2.5)]


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingFieldsError, match="timestamp, sensor_c"):
        detect_anomalies(make_readings_df(spark, []).drop("timestamp", "sensor_c"))


def test_split_by_group_size_isolates_entire_large_group(spark):
    rows = series(range(6), device_id="hot") + series(range(5), device_id="calm")
    small_df, large_df = split_by_group_size(
        make_readings_df(spark, rows), ["device_id"], max_rows=5
    )
    assert collect_sorted_tuples(small_df, "device_id") == [("calm",)] * 5
    assert collect_sorted_tuples(large_df, "device_id") == [("hot",)] * 6
    assert (
        split_by_group_size(
            make_readings_df(spark, rows), ["device_id"], max_rows=6
        ).large
        is None
    )


def test_scores_are_independent_of_row_order_partitioning_and_plan(
    spark, max_group_rows
):
    rng = random.Random(1)
    devices = ["hot"] * 5 + list("abcdefghij")
    rows = [
        reading(
            round(rng.gauss(0, 3), 1),
            sensor_b=rng.random(),
            device_id=rng.choice(devices),
        )
        for _ in range(600)
    ]
    with max_group_rows(100):
        scores_df = score_values(make_readings_df(spark, rows[::-1]).repartition(5))
    assert_same_rows(scores_df, brute_force.scores(rows))


def test_distributed_medians_handle_numerical_edge_cases(spark):
    rng, size = random.Random(2), 20_000
    columns = {
        "neighbouring_doubles": [1 + index * math.ulp(1.0) for index in range(size - 1)]
        + [1.002],
        "all_magnitudes": [(-2.0) ** rng.randrange(-1074, 1024) for _ in range(size)],
        "denormal": [rng.randrange(-50, 99) * math.ulp(0.0) for _ in range(size)],
        "two_halves": [-3.0, 8.0] * (size // 2),
        "narrow": [rng.gauss(1013, 1e-6) for _ in range(size)],
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = make_df(spark, zip(*columns.values()), schema).withColumn("key", lit(1))
    with large_series(df, ["key"], list(columns)) as distributed_series:
        exact_medians = collect_dicts(
            distributed_series.named(compute_exact_medians(distributed_series))
        )
    assert {row["metric"]: row["median"] for row in exact_medians} == {
        name: statistics.median(values) for name, values in columns.items()
    }
    rows = [
        row
        for name, values in columns.items()
        for row in series(values, device_id=name)
    ]
    with_baselines_df = with_approximate_baselines(make_readings_df(spark, rows))
    approx_medians = (
        with_baselines_df.select("device_id", "sensor_a_median").distinct().collect()
    )
    assert len(approx_medians) == len(columns)
    for name, median in approx_medians:
        sorted_values = sorted(columns[name])
        assert (
            sorted_values[size * 49 // 100] <= median <= sorted_values[size * 51 // 100]
        )


@BOTH_PLANS
def test_iterative_trimming_removes_masked_outlier(spark, max_group_rows, limit):
    values = [10, 10.5, 11, 11.5, 12, 17, 100, 101, 102]
    rows = series(values) + series([1, 2], device_id="calm")
    with max_group_rows(limit):
        trimmed_df = trim_outliers_iteratively(make_readings_df(spark, rows)).filter(
            "metric = 'sensor_a'"
        )
    assert collect_sorted_tuples(
        trimmed_df, "device_id", "rounds", "removed", "kept", "median", "mad"
    ) == [
        ("calm", 0, 0, 2, 1.5, 0.5),
        ("d1", 2, 4, 5, 11, 0.5),
    ]
