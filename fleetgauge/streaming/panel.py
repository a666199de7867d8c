"""A live dashboard table of reading counts, active devices and mean sensor values."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, pmod, xxhash64

from fleetgauge.functions.clock import (
    floor_timestamp,
    hour_partition_columns,
    to_interval_string,
    shift_timestamp,
)
from fleetgauge.operators.cleaning import is_all_finite
from fleetgauge.schema import SENSORS
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.streaming.decoding import decode_records
from fleetgauge.streaming.job import Stage, StreamJob

_PANEL_SCHEMA = """
    window_start timestamp, readings bigint, active_devices bigint,
    avg_sensor_a double, avg_sensor_b double, avg_sensor_c double, dt string
"""

# Streaming deduplication has no partial aggregation before its shuffle, so salt hot keys first.
_SALT_BUCKETS = 256


@dataclass(frozen=True)
class SensorPanel(StreamJob):
    """Maintains one row per event-time window, and upserts it as readings arrive.

    Attributes:
        width: The window duration.
        lateness: Readings that arrive longer than this after their event time are dropped.
        lead: Readings whose event time is further than this ahead of their arrival are dropped.
    """

    name = "sensor_panel"

    width: timedelta = timedelta(minutes=5)
    lateness: timedelta = timedelta(minutes=60)
    lead: timedelta = timedelta(minutes=10)

    def settings(self) -> dict[str, str]:
        """Disable no-data batches: only new readings change the panel, so eviction can wait."""
        return {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        is_on_time = col("timestamp").between(
            shift_timestamp("arrived_at", -self.lateness),
            shift_timestamp("arrived_at", self.lead),
        )
        watermark_delay = self.width + self.lateness + self.lead + self.slack
        readings = (
            decode_records(records)
            .filter(is_all_finite() & is_on_time)
            .withColumn("window_start", floor_timestamp("timestamp", self.width))
            .withWatermark("window_start", to_interval_string(watermark_delay))
        )
        # Streaming has no exact distinct count, so deduplicate devices per window and count those.
        distinct_devices = (
            readings.select("window_start", "device_id", "sequence_number")
            .withColumn("salt", pmod(xxhash64("sequence_number"), _SALT_BUCKETS))
            .dropDuplicates(["window_start", "device_id", "salt"])
            .dropDuplicates(["window_start", "device_id"])
            .select("window_start", "device_id")
        )
        panel = (
            readings.select("window_start", *SENSORS)
            .unionByName(distinct_devices, allowMissingColumns=True)
            .groupBy("window_start")
            .agg(
                count(SENSORS[0]).alias("readings"),
                count("device_id").alias("active_devices"),
                *(avg(sensor).alias(f"avg_{sensor}") for sensor in SENSORS),
            )
            .withColumn("dt", hour_partition_columns("window_start")["dt"])
        )
        writer = panel.writeStream.outputMode("update")
        yield {
            "panel": writer.foreachBatch(lambda updates, _: self._table.upsert(updates))
        }

    def result(self) -> DataFrame:
        """Read the panel."""
        return self._table.read().drop("dt")

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/iot/panel", _PANEL_SCHEMA, ("window_start",), "dt"
        )
