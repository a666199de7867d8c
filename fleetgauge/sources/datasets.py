"""Loaders for the input tables, each stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.schema import READINGS_SCHEMA, STREAM_RECORDS_SCHEMA
from fleetgauge.sources.storage import get_size_bytes

# Spark's minimum file split size is 4 MB, so below this threshold over half the cores are idle.
_MIN_BYTES_PER_CORE = 2 << 20

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "text_records": ", ".join(f"{name} string" for name in READINGS_SCHEMA.names),
    "raw_files": "path string, landed_at timestamp, content binary",
    "stream_records": STREAM_RECORDS_SCHEMA,
    "hour_runs": (
        "run_id bigint, logical_ts string, run_type string, started_at timestamp, threshold double"
    ),
    "reading_reviews": (
        "review_id bigint, device_id string, timestamp timestamp, verdict string, "
        "reviewed_at timestamp"
    ),
}


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning if it would leave cores idle."""
    return repartition_if_small(
        load(spark, data_dir, table_name), f"{data_dir}/{table_name}.parquet"
    )


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition across all cores if the files at `path` are too small to yield enough splits."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = get_size_bytes(spark, path) < num_cores * _MIN_BYTES_PER_CORE
    return df.repartition(num_cores) if is_small else df
