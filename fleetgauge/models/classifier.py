"""Train and evaluate a fault type classifier on reviewed readings."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from fleetgauge.models.features import DELTAS, NORMAL, compute_deviations, with_verdicts
from fleetgauge.operators.detection import sensor_score
from fleetgauge.schema import DEVICE_HOUR_KEYS, SENSORS
from fleetgauge.session import cached

_READING_COLUMNS = (*DEVICE_HOUR_KEYS, "timestamp", *SENSORS)
_SCORE_COLUMNS = ("score_a", "score_b", "score_c")
_FEATURE_COLUMNS = (*DELTAS, *_SCORE_COLUMNS, *SENSORS)

# Tree splits depend only on value order, so clipping overflowed values loses no information.
_FEATURE_CAP = 1e300


class Evaluation(NamedTuple):
    """Classification metrics against review verdicts. Accuracy is None if there are no verdicts."""

    examples: int
    accuracy: float | None
    recall: dict[str, float]


def extract_features(readings: DataFrame) -> DataFrame:
    """Extract each sensor's value, deviation and score as features for finite readings."""
    scores = (
        sensor_score(sensor).alias(name)
        for sensor, name in zip(SENSORS, _SCORE_COLUMNS)
    )
    return compute_deviations(readings).select(*_READING_COLUMNS, *DELTAS, *scores)


def train(features: DataFrame, reviews: DataFrame) -> PipelineModel:
    """Fit a decision tree on reading features joined to their review verdicts.

    The minimum leaf size prevents overfitting to occasional mislabelled readings. If there are no
    training examples, the model predicts normal for every reading.
    """
    labelled = with_verdicts(features, reviews)
    with cached(labelled.select(_feature_vector(), "verdict", "weight")) as examples:
        if examples.count() == 0:
            fallback_sql = f"SELECT *, '{NORMAL}' AS predicted FROM __THIS__"
            return PipelineModel([SQLTransformer(statement=fallback_sql)])
        indexer = StringIndexer(inputCol="verdict", outputCol="label").fit(examples)
        tree = DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=6,
            maxBins=64,
            minInstancesPerNode=5,
            seed=7,
            probabilityCol="",
            rawPredictionCol="",
        ).fit(indexer.transform(examples))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([tree, label_decoder])


def predict(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Classify readings from their features and return them with a `predicted` verdict."""
    return model.transform(features.select("*", _feature_vector())).select(
        *_READING_COLUMNS, "predicted"
    )


def evaluate(predictions: DataFrame, reviews: DataFrame) -> Evaluation:
    """Compute overall accuracy and per-class recall against the verdicts in `reviews`."""
    is_correct = col("predicted") == col("verdict")
    class_counts = (
        with_verdicts(predictions, reviews)
        .groupBy("verdict")
        .agg(F.sum("weight"), F.sum(when(is_correct, col("weight")).otherwise(0)))
        .collect()
    )
    num_examples = sum(total for _, total, _ in class_counts)
    accuracy = (
        sum(correct for _, _, correct in class_counts) / num_examples
        if num_examples
        else None
    )
    return Evaluation(
        num_examples,
        accuracy,
        {label: correct / total for label, total, correct in class_counts},
    )


def _feature_vector() -> Column:
    clipped = (
        f"greatest({-_FEATURE_CAP}, least({name}, {_FEATURE_CAP}))"
        for name in _FEATURE_COLUMNS
    )
    return array_to_vector(expr(f"array({', '.join(clipped)})")).alias("features")
