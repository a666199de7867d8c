"""Tests for the models on degenerate synthetic input."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit, timestamp_seconds

from fleetgauge.models import classifier, covariance, features, fleet
from fleetgauge.models.clusters import cluster_anomalies, refine_centers
from fleetgauge.models.features import compute_deviations_with_flags
from fleetgauge.models.threshold import tune_threshold
from fleetgauge.sources.datasets import SCHEMAS
from tests.support.compare import collect_dicts, collect_sorted_tuples
from tests.support.samples import at, make_df, reading, make_readings_df, series


def create_reviews_df(spark, verdicts):
    rows = [
        (review_id, "d1", at(5), verdict, at(6))
        for review_id, verdict in enumerate(verdicts)
    ]
    return make_df(spark, rows, SCHEMAS["reading_reviews"])


@pytest.mark.parametrize(
    ("outliers", "expected"), [([], []), ([9, 9, -5], [(0, 9), (0, 9), (1, -5)])]
)
def test_cluster_count_does_not_exceed_distinct_points(spark, outliers, expected):
    clustered_df = cluster_anomalies(
        make_readings_df(spark, series([0] * 5 + outliers))
    )
    assert collect_sorted_tuples(clustered_df, "cluster", "center_a") == expected


def test_extreme_values_form_separate_clusters(spark):
    values = [0] * 9 + [8, 9, 10, 1.7e308, 1.7e308, -1e200]
    clustered_df = cluster_anomalies(make_readings_df(spark, series(values)))
    assert dict(collect_sorted_tuples(clustered_df, "cluster", "center_a")) == {
        0: 9,
        1: 1.7e308,
        2: -1e200,
    }


def test_refine_centers_reseeds_empty_clusters(spark):
    rows = [(value, 0, 0) for value in (0, 0, 0, 10, 10, 50)]
    points_df = make_df(spark, rows, "delta_a double, delta_b double, delta_c double")
    assert refine_centers(points_df, [[1, 0, 0], [900, 0, 0]], k=3) == [
        [0, 0, 0],
        [10, 0, 0],
        [50, 0, 0],
    ]


@pytest.mark.parametrize(("words", "most_joined"), [(1 << 19, 210), (1, 20_000)])
def test_unreviewed_readings_are_prefiltered_before_join(
    spark, monkeypatch, words, most_joined
):
    join_keys = lit("d1").alias("device_id"), timestamp_seconds("id").alias("timestamp")
    readings_df = spark.range(10_000).select("id", *join_keys)
    reviews_df = readings_df.filter("id % 100 = 0").select(
        *join_keys, lit("hot").alias("verdict")
    )
    join_input_counts = []
    original_join = type(readings_df).join

    def spy_join(left_df, right_df, *args):
        if "verdict" in right_df.columns:
            join_input_counts.append(left_df.count())
        return original_join(left_df, right_df, *args)

    monkeypatch.setattr(features, "_FILTER_WORDS", words)
    monkeypatch.setattr(type(readings_df), "join", spy_join)
    predictions_df = readings_df.union(readings_df).withColumn("predicted", lit("hot"))
    assert classifier.evaluate(predictions_df, reviews_df.union(reviews_df)) == (
        400,
        1,
        {"hot": 1},
    )
    assert 200 <= max(join_input_counts) <= most_joined


@pytest.mark.parametrize(
    ("verdicts", "predicted"), [([None], "normal"), (["hot", "hot"], "hot")]
)
def test_classifier_handles_unlabelled_or_single_class_training_data(
    spark, tmp_path, verdicts, predicted
):
    features_df = classifier.extract_features(
        make_readings_df(spark, series([-1e308, -1e308, 1e308]))
    )
    classifier.train(features_df, create_reviews_df(spark, verdicts)).save(
        str(tmp_path / "model")
    )
    predictions_df = classifier.predict(
        features_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert collect_sorted_tuples(predictions_df, "predicted") == [(predicted,)] * 3
    evaluation = classifier.evaluate(
        predictions_df, create_reviews_df(spark, [predicted, "all_high"])
    )
    assert evaluation == (6, 0.5, {predicted: 1, "all_high": 0})


def test_device_model_requires_min_rows_and_full_rank_covariance(spark):
    def make_device_rows(device_id, row_count, sensor_c_fn):
        sensor_values = (
            {"sensor_b": i % 3, "sensor_c": sensor_c_fn(i)} for i in range(row_count)
        )
        return [
            reading(i % 5, device_id=device_id, **sensors)
            for i, sensors in enumerate(sensor_values)
        ]

    rows = make_device_rows("modelled", 30, lambda i: i % 7) + make_device_rows(
        "short", 29, lambda i: i % 7
    )
    rows += make_device_rows("constant", 30, lambda i: 0.1) + make_device_rows(
        "collinear", 30, lambda i: i % 5 * 2
    )
    models_df = covariance.fit_device_models(make_readings_df(spark, rows))
    assert collect_sorted_tuples(models_df, "device_id", "training_rows") == [
        ("modelled", 30)
    ]


def test_fleet_scores_stay_finite(spark):
    rows = series([20] * 9) + [
        reading(21),
        reading(1e308, sensor_b=-1e308, sensor_c=1e308),
    ]
    readings_df = make_readings_df(spark, rows)
    scored_df = fleet.score_readings(
        readings_df, fleet.fit_fleet_model(readings_df)
    ).distinct()
    normal_score, outlier_score, extreme_score = (
        score
        for _, score in collect_sorted_tuples(scored_df, "sensor_a", "outlier_score")
    )
    assert normal_score < outlier_score < extreme_score < math.inf
    assert (
        fleet.compute_roc_auc(scored_df, create_reviews_df(spark, ["normal"])) is None
    )


def test_tuning_selects_lowest_threshold_without_labelled_examples(spark):
    reviews_df = create_reviews_df(spark, ["hot"])
    candidates = collect_dicts(
        tune_threshold(make_readings_df(spark, []), reviews_df, at(24))
    )
    assert len(candidates) == 17
    assert [
        (row["threshold"], row["train_f1"]) for row in candidates if row["chosen"]
    ] == [(2, 0)]


def test_infinite_reading_affects_flags_but_not_deltas(spark):
    # 9 scores 4.38 among the finite values, but only 2.02 once infinity shifts the baseline.
    rows = series([1, 2, 3, 9]) + series([1, 2, 3, 9, math.inf], device_id="d2")
    deviations_df = compute_deviations_with_flags(make_readings_df(spark, rows)).filter(
        "sensor_a > 3"
    )
    actual = collect_sorted_tuples(deviations_df, "device_id", "flagged", "delta_a")
    assert actual == [("d1", True, 6.5), ("d2", False, 6.5)]


def test_roc_auc_is_exact_for_thousands_of_distinct_scores(spark):
    # Each fault scores just above one normal reading, so a downsampled ROC curve would be inexact.
    pair_count = 3_000
    scores = [(f"d{n}", at(5), float(n)) for n in range(2 * pair_count)]
    reviews = [
        (n, f"d{n}", at(5), "hot" if n % 2 else "normal", at(6))
        for n in range(2 * pair_count)
    ]
    scored_df = make_df(
        spark, scores, "device_id string, timestamp timestamp, outlier_score double"
    )
    auc = fleet.compute_roc_auc(
        scored_df, make_df(spark, reviews, SCHEMAS["reading_reviews"])
    )
    assert auc == pytest.approx((pair_count + 1) / (2 * pair_count), abs=1e-9)
