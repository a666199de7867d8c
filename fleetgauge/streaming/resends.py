"""Deduplicate resent records in the event stream, so they do not distort baselines or counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window, struct, xxhash64
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import to_interval_string
from fleetgauge.schema import STREAM_RECORDS_SCHEMA
from fleetgauge.sources.storage import read_parquet
from fleetgauge.streaming.job import Stage, WindowedJob

_DEDUPLICATED_SCHEMA = StructType(list(STREAM_RECORDS_SCHEMA)).add("resends", "long")


@dataclass(frozen=True)
class ResendDeduplicator(WindowedJob):
    """Keeps the first record of each session of duplicates, with a count of its `resends`.

    Records are duplicates if their partition keys and payload bytes are equal. A session window
    stays open while each duplicate arrives within `gap` of the previous one. Its state is a single
    row regardless of the number of duplicates, and is evicted once no more resends can arrive.
    """

    name = "resend_filter"

    gap: timedelta = timedelta(minutes=10)

    def settings(self) -> dict[str, str]:
        """Also merge sessions before the shuffle, so bursts of duplicates are reduced locally."""
        return {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
        }

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        # The state store is sorted by key. A hash prefix spreads new keys among the evicted ones;
        # without it, each lookup would have to scan past all of a device's tombstones.
        dedup_keys = xxhash64("payload"), "partition_key", "payload"
        deduplicated = (
            self.with_ticks(records)
            .withWatermark("arrived_at", to_interval_string(self.slack))
            .groupBy(
                *dedup_keys, session_window("arrived_at", to_interval_string(self.gap))
            )
            .agg(
                F.min(struct("arrived_at", "sequence_number")).alias("first"),
                (count("*") - 1).alias("resends"),
            )
            .select("first.*", "partition_key", "payload", "resends")
            .filter("sequence_number IS NOT NULL")
        )
        yield {
            "kept": deduplicated.writeStream.format("parquet").option(
                "path", self._kept
            )
        }

    def result(self) -> DataFrame:
        """Read the deduplicated records, with their payloads."""
        return read_parquet(self.spark, self._kept, _DEDUPLICATED_SCHEMA)

    @property
    def _kept(self) -> str:
        return f"{self.root}/iot/first_sends"
