"""ML queries that each train, persist and apply a model in a single run."""

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.models import classifier, covariance, fleet, threshold
from fleetgauge.models.clusters import cluster_anomalies
from fleetgauge.models.features import split_reviews
from fleetgauge.models.figures import load_model_stats, save_model_stats
from fleetgauge.queries.inputs import DAY, REVIEW_CUTOFF, readings
from fleetgauge.queries.sql_fragments import SCORES
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS
from fleetgauge.scratch import create_scratch_folder, checkpoint_to_parquet
from fleetgauge.sources.datasets import load

log = logging.getLogger(__name__)


def anomaly_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalous readings into three fault patterns by their sensor deviations."""
    return cluster_anomalies(readings(spark, data_dir))


def tune_threshold(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Tune the score threshold on reviews before `cutoff` and evaluate it on the rest."""
    reviews = load(spark, data_dir, "reading_reviews")
    return threshold.tune_threshold(readings(spark, data_dir), reviews, cutoff)


TUNE_THRESHOLD_SQL = f"""
    WITH examples AS (
        SELECT review_id, verdict != 'normal' AS fault, max(abs(robust_z)) AS score,
            reviewed_at < TIMESTAMPTZ '{REVIEW_CUTOFF}' AS training
        FROM reading_reviews JOIN {SCORES} USING (device_id, timestamp)
        WHERE verdict IS NOT NULL AND NOT isnan(robust_z) GROUP BY ALL
    ), tallies AS (
        SELECT threshold,
            count(*) FILTER (training AND fault AND score >= threshold) AS tp,
            count(*) FILTER (training AND NOT fault AND score >= threshold) AS fp,
            count(*) FILTER (training AND fault AND score < threshold) AS fn,
            2 * tp / greatest(2 * tp + fp + fn, 1) AS train_f1,
            count(*) FILTER (NOT training AND fault AND score >= threshold) AS hits,
            count(*) FILTER (NOT training AND fault != (score >= threshold)) AS errors
        FROM (SELECT *, unnest(range(4, 21)) / 2 AS threshold FROM examples) GROUP BY threshold
    )
    SELECT threshold, tp, fp, fn, train_f1, 2 * hits / greatest(2 * hits + errors, 1) AS test_f1,
        row_number() OVER (ORDER BY train_f1 DESC, threshold) = 1 AS chosen
    FROM tallies
"""


def fault_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Train and evaluate a fault classifier on reviews split at `cutoff`; label all readings."""
    train_reviews, test_reviews = split_reviews(
        load(spark, data_dir, "reading_reviews"), cutoff
    )
    features = checkpoint_to_parquet(
        classifier.extract_features(readings(spark, data_dir)), "features"
    )
    folder = create_scratch_folder(spark, "classifier")
    classifier.train(features, train_reviews).save(f"{folder}/model")
    predictions = classifier.predict(features, PipelineModel.load(f"{folder}/model"))
    _save_evaluation(
        spark, folder, classifier.evaluate(predictions, test_reviews)._asdict()
    )
    return predictions


def device_covariance_outliers(
    spark: SparkSession, data_dir: str, since: str = DAY
) -> DataFrame:
    """Fit per-device covariance models on days before `since` and flag outliers in the rest."""
    readings_df = readings(spark, data_dir)
    is_history = col("dt") < since
    path = f"{create_scratch_folder(spark, 'covariance')}/models"
    covariance.fit_device_models(readings_df.filter(is_history)).write.parquet(path)
    return covariance.find_outlier_readings(
        readings_df.filter(~is_history), spark.read.parquet(path)
    )


def fleet_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide model, score every reading, and compute ROC AUC against review labels."""
    readings_df = readings(spark, data_dir).select(
        *DEVICE_HOUR_KEYS, "timestamp", *SENSORS
    )
    folder = create_scratch_folder(spark, "fleet")
    save_model_stats(spark, fleet.fit_fleet_model(readings_df), f"{folder}/model")
    scored_df = fleet.score_readings(
        readings_df, load_model_stats(spark, f"{folder}/model")
    )
    roc_auc = fleet.compute_roc_auc(scored_df, load(spark, data_dir, "reading_reviews"))
    _save_evaluation(spark, folder, {"area_under_roc": roc_auc})
    return scored_df


def _save_evaluation(spark: SparkSession, folder: str, metrics: dict) -> None:
    """Save evaluation metrics alongside the model and log them."""
    save_model_stats(spark, metrics, f"{folder}/evaluation")
    log.info("The model in %s tested as %s", folder, metrics)
