"""Save and load small sets of named statistics, such as model parameters or evaluation metrics."""

import json
from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def save_model_stats(spark: SparkSession, stats: Mapping[str, Any], path: str) -> None:
    """Write `stats` to a new directory as a single human-readable JSON object."""
    spark.createDataFrame(pa.table({"value": [json.dumps(stats)]})).write.text(path)


def load_model_stats(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the statistics written by `save_model_stats`."""
    return json.loads(spark.read.text(path).first().value)
