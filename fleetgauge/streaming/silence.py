"""Raise an alarm when a key exceeds an inactivity timeout, and record when it resumes."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)

from fleetgauge.functions.clock import (
    floor_timestamp,
    hour_partition_columns,
    shift_timestamp,
)
from fleetgauge.session import cached
from fleetgauge.sources.keyed_table import JournaledTable, KeyedTable, hash_bucket
from fleetgauge.streaming.job import Stage, StreamJob

_ALARMS_SCHEMA = "partition_key string, last_seen timestamp, resumed_at timestamp, dt string, batch bigint"
_LAST_SEEN_SCHEMA = "partition_key string, last_seen timestamp, alarmed boolean, bucket int, batch bigint"


@dataclass(frozen=True)
class SilenceAlarms(StreamJob):
    """Stores an alarm for each gap between a key's arrivals that exceeds the `patience` timeout.

    Any record counts as activity, and gaps are measured in arrival time. An alarm is stored as soon
    as the stream passes the timeout, with a null `resumed_at` that is set if the key resumes.

    Each key's last-seen time is kept in a table. This allows partial aggregation before the
    shuffle, whereas a stateful function would receive all the rows of a key in one task.
    """

    name = "silence_alarms"

    patience: timedelta = timedelta(minutes=60)

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        arrivals = records.select("partition_key", "arrived_at")
        yield {"alarms": arrivals.writeStream.foreachBatch(self._advance)}

    def result(self) -> DataFrame:
        """Read both open and closed alarms."""
        return self._alarms.read().drop("dt")

    def _advance(self, arrivals: DataFrame, batch_id: int) -> None:
        """Upsert alarms before last-seen times, so a replay can only redetect the same alarms."""
        self._sightings.base.recover()
        (max_arrival_micros,) = arrivals.agg(F.max(unix_micros("arrived_at"))).first()
        if max_arrival_micros is None:
            return
        gap_end = coalesce("resumed_at", timestamp_micros(lit(max_arrival_micros)))
        is_silent = col("alarmed") | (
            gap_end > shift_timestamp("last_seen", self.patience)
        )
        derived_cols = {
            "silent": is_silent,
            "dt": hour_partition_columns("last_seen")["dt"],
            "bucket": hash_bucket("partition_key"),
        }
        # A key with no new records only needs a write when it first times out.
        is_changed = "fresh OR resumed_at IS NOT NULL OR silent != alarmed"
        with cached(
            self._spells(arrivals).withColumns(derived_cols).filter(is_changed)
        ) as intervals:
            alarms = intervals.filter("silent").select(
                "partition_key", "last_seen", "resumed_at", "dt"
            )
            self._alarms.upsert(alarms, batch_id)
            latest = intervals.filter("resumed_at IS NULL")
            columns = "partition_key", "last_seen", "silent AS alarmed", "bucket"
            self._sightings.upsert(latest.selectExpr(*columns), batch_id)

    def _spells(self, arrivals: DataFrame) -> DataFrame:
        """Return each key's stored and new activity intervals, each with the start of the next.

        A timeout cannot occur within a window of length `patience`, so a key's arrivals in each
        such window are aggregated to the first and the last.
        """
        incoming = arrivals.groupBy(
            "partition_key", floor_timestamp("arrived_at", self.patience)
        ).agg(
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        stored = self._sightings.read().selectExpr(
            "partition_key",
            "last_seen AS first_seen",
            "last_seen",
            "alarmed",
            "false AS fresh",
        )
        incoming = incoming.selectExpr(
            "partition_key", "first_seen", "last_seen", "false", "true"
        )
        intervals = stored.union(incoming)
        key_window = Window.partitionBy("partition_key").orderBy(
            "last_seen", "first_seen", "alarmed"
        )
        return intervals.withColumn("resumed_at", lead("first_seen").over(key_window))

    @property
    def _alarms(self) -> JournaledTable:
        path = f"{self.root}/iot/silence_alarms"
        keys = ("partition_key", "last_seen")
        return JournaledTable(KeyedTable(self.spark, path, _ALARMS_SCHEMA, keys, "dt"))

    @property
    def _sightings(self) -> JournaledTable:
        path = f"{self.root}/iot/last_sightings"
        keys = ("partition_key",)
        return JournaledTable(
            KeyedTable(self.spark, path, _LAST_SEEN_SCHEMA, keys, "bucket")
        )
