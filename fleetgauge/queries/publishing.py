"""Queries that publish readings to a stream."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    timestamp_micros,
    unix_micros,
)

from fleetgauge.functions.clock import hour_partition_columns, hour_start
from fleetgauge.operators.detection import detect_anomalies
from fleetgauge.plans.backfill import backfill
from fleetgauge.plans.inventory import stored_hours
from fleetgauge.plans.reconciliation import compare_anomalies
from fleetgauge.queries.inputs import create_store, readings
from fleetgauge.schema import HOUR_KEYS
from fleetgauge.scratch import create_scratch_folder, checkpoint_to_parquet
from fleetgauge.session import scoped_settings
from fleetgauge.sources.datasets import load_repartitioned
from fleetgauge.sources.payloads import keyed_records
from fleetgauge.sources.publisher import FolderSender, publish
from fleetgauge.sources.storage import read_parquet
from fleetgauge.streaming.raw_delivery import RawDelivery
from fleetgauge.streaming.replay import replay_records

# Each batch is a small file. With the default 4 MB open cost, a task would read only a few of them.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": str(64 << 10)}


def encode_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each reading as a keyed stream record, casting its JSON value to a string."""
    return keyed_records(readings(spark, data_dir)).selectExpr(
        "key", "string(value) AS value"
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings to a file-backed stream and count sent and failed records per device."""
    records = keyed_records(load_repartitioned(spark, data_dir, "readings"))
    publish_result = publish(
        records, FolderSender(create_scratch_folder(spark, "published"))
    )
    return publish_result.per_key.withColumnRenamed("key", "device_id")


PUBLISH_READINGS_SQL = """
    SELECT device_id, count(*) FILTER (length(device_id) BETWEEN 1 AND 256) AS sent,
        count(*) - sent AS failed
    FROM readings GROUP BY device_id
"""


def _publish_to_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings with their partition hour as arrival time; return the accepted records."""
    arrival_col = unix_micros(hour_start()).alias("arrival")
    folder = create_scratch_folder(spark, "stream")
    records = keyed_records(
        load_repartitioned(spark, data_dir, "readings"), arrival_col
    )
    publish(records, FolderSender(folder, ["arrival"]), headers=["arrival"])
    accepted_df = read_parquet(
        spark, folder, "key string, value binary, arrival bigint"
    ).select(
        monotonically_increasing_id().alias("sequence_number"),
        col("key").alias("partition_key"),
        timestamp_micros("arrival").alias("arrived_at"),
        col("value").alias("payload"),
    )
    with scoped_settings(spark, _MANY_FILES_PER_TASK):
        return checkpoint_to_parquet(accepted_df, "accepted")


def publish_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run readings through the stream, raw zone and hourly job, then reconcile with the source.

    Each hour's stored anomalies are compared with those detected directly on the source table.
    They differ only for devices whose IDs the stream rejects as partition keys.
    """
    readings_df = readings(spark, data_dir)
    accepted_df = _publish_to_stream(spark, data_dir)
    delivery = RawDelivery(spark, create_scratch_folder(spark, "raw"))
    store = create_store(spark)
    replay_records(delivery, accepted_df)
    backfill(spark, datetime.min, None, delivery.root, store.root)

    arrivals = accepted_df.withColumns(hour_partition_columns("arrived_at"))
    report = readings_df.groupBy(*HOUR_KEYS).agg(count("*").alias("offered"))
    for hourly_metrics in (
        arrivals.groupBy(*HOUR_KEYS).agg(count("*").alias("sent")),
        stored_hours(store, store.outbox()).drop("max_abs_robust_z"),
        compare_anomalies(store.anomalies.read(), detect_anomalies(readings_df)),
    ):
        report = report.join(hourly_metrics, list(HOUR_KEYS), "left")
    return (
        report.fillna(0)
        .join(store.outbox().table.read(), list(HOUR_KEYS), "left")
        .selectExpr(
            *HOUR_KEYS,
            *(
                "sent",
                "offered - sent AS failed",
                "curated_rows",
                "anomaly_rows",
                "alerts",
            ),
            *("max_abs_robust_z", "top_devices", "due_rows AS table_anomaly_rows"),
            *("missing AS only_in_table", "surplus AS only_in_chain"),
        )
    )
