"""Base classes and helpers for running, checkpointing and monitoring streaming jobs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.functions.clock import to_interval_string
from fleetgauge.schema import STREAM_RECORDS_SCHEMA
from fleetgauge.session import scoped_settings
from fleetgauge.sources.storage import make_folder

log = logging.getLogger(__name__)

ARRIVAL_GRACE_PERIOD = timedelta(seconds=30)

# Input size limit per micro-batch. It bounds what a job caches, and how far its watermark can lag.
TRIGGER_BYTES = 4 << 30

_REPORT_INTERVAL_SECONDS = 5

_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=timezone.utc)

# RocksDB keeps state off-heap and spills to disk. Changelog checkpointing uploads only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

Stage = dict[str, DataStreamWriter]
"""Independent streaming queries, keyed by name."""


class Progress(NamedTuple):
    """Job metrics: input records, rows dropped by the watermark, and peak state row count."""

    records: int = 0
    dropped: int = 0
    peak_state_rows: int = 0

    def then(self, other: "Progress") -> "Progress":
        """Combine these metrics with those of subsequent batches."""
        peak = max(self.peak_state_rows, other.peak_state_rows)
        return Progress(
            self.records + other.records, self.dropped + other.dropped, peak
        )


def read_record_stream(
    spark: SparkSession, folder: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Stream the records of a folder in bounded batches. Files must land in arrival-time order."""
    reader = spark.readStream.schema(STREAM_RECORDS_SCHEMA).option(
        "maxBytesPerTrigger", trigger_bytes
    )
    return reader.parquet(folder)


def monitor_queries(queries: Sequence[StreamingQuery]) -> Progress:
    """Wait for the queries to terminate, and log a warning for each batch that drops late rows.

    Spark counts dropped rows after pre-aggregating them by window and key.
    """
    total = Progress()
    last_batch_ids = {}
    running = list(queries)
    while running:
        for query in list(running):
            if query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                running.remove(query)
            for batch in query.recentProgress:
                if (
                    batch.batchId > last_batch_ids.get(query.runId, -1)
                    and "addBatch" in batch.durationMs
                ):
                    last_batch_ids[query.runId], states = (
                        batch.batchId,
                        batch.stateOperators,
                    )
                    dropped = sum(state.numRowsDroppedByWatermark for state in states)
                    state_rows = sum(
                        state.numRowsTotal + state.numRowsRemoved for state in states
                    )
                    total = total.then(
                        Progress(batch.numInputRows, dropped, state_rows)
                    )
                    if dropped:
                        log.warning(
                            "Batch %d dropped %d late rows", batch.batchId, dropped
                        )
    return total


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under `root`.

    The input is any streaming DataFrame with the required columns, usually `STREAM_RECORDS_SCHEMA`.
    Records must be ordered by arrival time, with a tolerance of `slack` between a stream's shards.
    """

    name: ClassVar[str]

    spark: SparkSession
    root: str
    slack: timedelta = field(default=ARRIVAL_GRACE_PERIOD, kw_only=True)

    @abstractmethod
    def stages(self, records: DataFrame) -> Iterator[Stage]:
        """Define the job's queries. A stage may read the output of earlier stages."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output that the job has written so far."""

    def settings(self) -> dict[str, str]:
        """Return the Spark session settings to apply to this job's queries only."""
        return {}

    def start(
        self, records: DataFrame, trigger_interval: timedelta
    ) -> list[StreamingQuery]:
        """Run in the background until the returned queries are stopped."""
        trigger = {"processingTime": to_interval_string(trigger_interval)}
        return [
            query
            for stage in self.stages(records)
            for query in self._start(stage, trigger)
        ]

    def catch_up(self, records: DataFrame) -> Progress:
        """Resume from the checkpoint, process all available data, and stop."""
        progress = Progress()
        for stage in self.stages(records):
            queries = self._start(stage, {"availableNow": True})
            try:
                progress = progress.then(monitor_queries(queries))
            finally:
                for query in queries:
                    query.stop()
        return progress

    def finish(self, records: DataFrame) -> Progress:
        """Process the rest of a stream that has ended, and flush any buffered records."""
        return self.catch_up(records)

    def _start(self, stage: Stage, trigger: dict) -> list[StreamingQuery]:
        with scoped_settings(self.spark, {**_STATE_STORE_CONF, **self.settings()}):
            return [
                writer.option(
                    "checkpointLocation", f"{self.root}/checkpoints/{self.name}/{name}"
                )
                .trigger(**trigger)
                .start()
                for name, writer in stage.items()
            ]


class WindowedJob(StreamJob):
    """A job that buffers records until their window closes.

    The watermark advances only with new data, so on an idle or ended stream the last windows would
    never close. These jobs therefore also read ticks: heartbeat rows in which only `arrived_at`
    is set.
    """

    def with_ticks(self, records: DataFrame) -> DataFrame:
        """Union the input records with the job's ticks."""
        make_folder(self.spark, self._ticks)
        ticks = self.spark.readStream.schema(STREAM_RECORDS_SCHEMA).parquet(self._ticks)
        return records.select(*STREAM_RECORDS_SCHEMA.names).unionByName(ticks)

    def advance_clock(self, timestamp: datetime) -> None:
        """Write a tick to signal that the job has every record that arrived before `timestamp`."""
        tick = self.spark.range(1, numPartitions=1).select(
            lit(timestamp).alias("arrived_at")
        )
        tick.write.mode("append").parquet(self._ticks)

    def finish(self, records: DataFrame) -> Progress:
        progress = self.catch_up(records)
        self.advance_clock(_MAX_TIMESTAMP)
        return progress.then(self.catch_up(records))

    @property
    def _ticks(self) -> str:
        return f"{self.root}/checkpoints/{self.name}/ticks"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to a table. A replayed batch overwrites its own earlier output."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
