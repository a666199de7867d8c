"""Maintain a table of each device's latest reading from the event stream."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from fleetgauge.operators.cleaning import drop_null_keys
from fleetgauge.schema import SENSORS
from fleetgauge.sources.keyed_table import JournaledTable, KeyedTable, hash_bucket
from fleetgauge.streaming.decoding import decode_complete_readings
from fleetgauge.streaming.job import Stage, StreamJob

_STATE_SCHEMA = """
    device_id string, timestamp timestamp, sensor_a double, sensor_b double, sensor_c double,
    location string, sequence_number bigint, readings bigint, last_arrived_at timestamp,
    bucket int, batch bigint
"""


class DeviceState(StreamJob):
    """Tracks each device's latest reading by event time, and its total reading count.

    The running aggregates are kept in Spark's state store and upserted as totals rather than
    increments, so replaying a batch is idempotent.
    """

    name = "device_state"

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        latest = F.max(struct("timestamp", "sequence_number", *SENSORS, "location"))
        state = (
            drop_null_keys(
                decode_complete_readings(records), ["device_id", "timestamp"]
            )
            .groupBy("device_id")
            .agg(
                latest.alias("latest"),
                count("*").alias("readings"),
                F.max("arrived_at").alias("last_arrived_at"),
            )
            .select(
                "device_id",
                "latest.*",
                "readings",
                "last_arrived_at",
                hash_bucket("device_id"),
            )
        )
        yield {
            "state": state.writeStream.outputMode("update").foreachBatch(
                self._table.upsert
            )
        }

    def result(self) -> DataFrame:
        """Read the state of all devices."""
        return self._table.read().drop("bucket")

    @property
    def _table(self) -> JournaledTable:
        path = f"{self.root}/iot/device_state"
        return JournaledTable(
            KeyedTable(self.spark, path, _STATE_SCHEMA, ("device_id",), "bucket")
        )
