"""Test the models against brute-force results or held-out labels on the sample readings."""

from operator import itemgetter

import numpy as np
import pytest

from fleetgauge.models.clusters import CENTER_COLUMNS
from fleetgauge.models.features import DELTAS
from fleetgauge.queries import learning
from fleetgauge.queries.inputs import REVIEW_CUTOFF
from tests.support import brute_force
from tests.support.brute_force import SENSORS, group_by
from tests.support.compare import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def points(reading_rows, finite_rows):
    """Return finite readings with delta features and an anomaly flag computed over all readings."""
    get_key = itemgetter("dt", "hour", "device_id", *SENSORS)
    anomaly_keys = set(map(get_key, brute_force.anomalies(reading_rows)))
    scored = brute_force.scores(finite_rows)
    scores_per_reading = (
        scored[start : start + 3] for start in range(0, len(scored), 3)
    )
    return [
        {
            **sensor_rows[0],
            **{
                name: row["value"] - row["median"]
                for name, row in zip(DELTAS, sensor_rows)
            },
            "flagged": get_key(sensor_rows[0]) in anomaly_keys,
        }
        for sensor_rows in scores_per_reading
    ]


@pytest.fixture(scope="module")
def reviews(sql):
    return collect_dicts(sql("FROM reading_reviews WHERE COLUMNS(*) IS NOT NULL"))


def to_matrix(rows, columns):
    return np.array([[row[name] for name in columns] for row in rows])


def join_reviews(rows, reviews):
    rows_by_key = group_by(rows, "device_id", "timestamp")
    return [
        {**row, **review}
        for review in reviews
        for row in rows_by_key[review["device_id"], review["timestamp"]]
    ]


def test_clustering_converges(spark, data_dir, points):
    result = learning.anomaly_pattern_clusters(spark, data_dir)
    assert_same_rows(
        result.drop("cluster", *CENTER_COLUMNS), [p for p in points if p["flagged"]]
    )

    clusters = [
        members
        for _, members in sorted(group_by(collect_dicts(result), "cluster").items())
    ]
    assert [members[0]["cluster"] for members in clusters] == [0, 1, 2]
    assert len(clusters[0]) >= len(clusters[1]) >= len(clusters[2])
    centers = to_matrix([members[0] for members in clusters], CENTER_COLUMNS)
    for cluster_id, members in enumerate(clusters):
        deltas = to_matrix(members, DELTAS)
        distances = np.linalg.norm(deltas[:, None] - centers, axis=2)
        assert (to_matrix(members, CENTER_COLUMNS) == centers[cluster_id]).all()
        assert deltas.mean(axis=0) == pytest.approx(centers[cluster_id], abs=0.01)
        assert (distances[:, cluster_id] <= distances.min(axis=1) + 0.01).all()


def test_device_covariance_outliers(spark, data_dir, points):
    expected = []
    for rows in group_by(points, "device_id").values():
        history = to_matrix(
            [p for p in rows if p["dt"] < "2025-08-20" and not p["flagged"]], DELTAS
        )
        if len(history) < 30 or not np.ptp(history, axis=0).all():
            continue
        if np.linalg.det(np.corrcoef(history.T)) < 1e-6:
            continue
        mean = history.mean(axis=0)
        precision = np.linalg.inv(np.cov(history.T))
        for row, centered in zip(rows, to_matrix(rows, DELTAS) - mean):
            mahalanobis_sq = float(centered @ precision @ centered)
            if row["dt"] >= "2025-08-20" and mahalanobis_sq > 16.27:
                expected.append(
                    dict(row, distance_sq=mahalanobis_sq, training_rows=len(history))
                )
    assert_same_rows(learning.device_covariance_outliers(spark, data_dir), expected)


def test_classifier_is_accurate_on_held_out_reviews(
    spark, data_dir, finite_rows, reviews
):
    result = learning.fault_classifier(spark, data_dir)
    assert_same_rows(result.drop("predicted"), finite_rows)

    def compute_accuracy(rows):
        return np.mean([row["predicted"] == row["verdict"] for row in rows])

    holdout = join_reviews(
        collect_dicts(result), [r for r in reviews if r["reviewed_at"] >= REVIEW_CUTOFF]
    )
    assert compute_accuracy(holdout) >= 0.85
    frequent_classes = [
        rows for rows in group_by(holdout, "verdict").values() if len(rows) >= 30
    ]
    assert all(compute_accuracy(rows) >= 0.6 for rows in frequent_classes)


def test_fleet_scores_separate_faults_from_normal_readings(
    spark, data_dir, reading_rows, reviews
):
    result = learning.fleet_outlier_model(spark, data_dir)
    assert_same_rows(
        result.drop("outlier_score"), filter(brute_force.is_finite, reading_rows)
    )

    scored = collect_dicts(result)
    assert np.isfinite(to_matrix(scored, ["outlier_score"])).all()
    assert len(group_by(scored, *SENSORS)) == len(
        group_by(scored, *SENSORS, "outlier_score")
    )
    labeled = join_reviews(scored, reviews)
    fault_scores = to_matrix(
        [row for row in labeled if row["verdict"] != "normal"], ["outlier_score"]
    )
    normal_scores = to_matrix(
        [row for row in labeled if row["verdict"] == "normal"], ["outlier_score"]
    )
    assert (np.sign(fault_scores - normal_scores.T).mean() + 1) / 2 >= 0.85
