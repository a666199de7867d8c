"""Streaming jobs that write events to the curated table and derive anomalies and alerts."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import hour_partition_columns, shift_timestamp
from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.hours import Hour
from fleetgauge.operators.cleaning import is_complete
from fleetgauge.plans.hourly import sync_alerts, detect_and_store_anomalies
from fleetgauge.schema import HOUR_KEYS, READINGS_SCHEMA, STREAM_RECORDS_SCHEMA
from fleetgauge.session import cached
from fleetgauge.sources.outbox import Notifier
from fleetgauge.sources.storage import (
    append_idempotent,
    make_folder,
    move,
    read_parquet,
    list_subfolders,
)
from fleetgauge.sources.store import Store
from fleetgauge.streaming.decoding import decode_records
from fleetgauge.streaming.job import Stage, StreamJob, WindowedJob

QUARANTINE_FOLDER = "iot/quarantine"

_CURATED_SCHEMA = StructType(
    [STREAM_RECORDS_SCHEMA["sequence_number"], *READINGS_SCHEMA]
)
_QUARANTINE_SCHEMA = (
    StructType(list(STREAM_RECORDS_SCHEMA)).add("reason", "string").add("dt", "string")
)


class StreamCuration(StreamJob):
    """Appends complete readings to the curated table by arrival hour, and quarantines the rest.

    Each record is read and parsed once. Writes are idempotent, so replays add no duplicates.
    """

    name = "curation"

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        # Each batch is cached and scanned for both tables, but only quarantined records need the
        # raw columns, so null them out for complete readings.
        raw_cols = {
            name: when(~is_complete(), col(name))
            for name in ("partition_key", "payload")
        }
        decoded = decode_records(records).withColumns(raw_cols)
        yield {"curate": decoded.writeStream.foreachBatch(self._curate)}

    def curated(self) -> DataFrame:
        """Read the curated rows, each with its `sequence_number`."""
        return read_parquet(self.spark, self._store.curated.path, _CURATED_SCHEMA)

    def quarantined(self) -> DataFrame:
        """Read the quarantined records, each with its `reason`: `unparsable` or `incomplete`."""
        return read_parquet(
            self.spark, f"{self.root}/{QUARANTINE_FOLDER}", _QUARANTINE_SCHEMA
        )

    def quarantine_reasons(self) -> DataFrame:
        """Count the quarantined `records` per arrival hour and reason."""
        quarantined = self.quarantined().withColumns(
            hour_partition_columns("arrived_at")
        )
        return quarantined.groupBy(*HOUR_KEYS, "reason").agg(
            count("*").alias("records")
        )

    def result(self) -> DataFrame:
        return self.curated()

    def _curate(self, decoded: DataFrame, batch_id: int) -> None:
        reason = when(col("parsed"), "incomplete").otherwise("unparsable")
        with cached(decoded):
            records = decoded.filter("sequence_number IS NOT NULL")
            valid = records.filter(is_complete()).select(*_CURATED_SCHEMA.names)
            append_idempotent(valid, self._store.curated.path, batch_id, *HOUR_KEYS)
            invalid = records.filter(~is_complete()).withColumn("reason", reason)
            quarantine_path = f"{self.root}/{QUARANTINE_FOLDER}"
            append_idempotent(
                invalid.select(*_QUARANTINE_SCHEMA.names),
                quarantine_path,
                batch_id,
                "dt",
            )

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.root)


@dataclass(frozen=True)
class HourlyAlerts(StreamCuration, WindowedJob):
    """Curates the stream, and scores each hour once arrival time has passed its end by `slack`.

    The hour's alert is then stored and sent. Failed deliveries are retried when the next hour
    closes. A record that arrives after its hour has closed is kept, and the hour is rescored.
    """

    name = "hourly_alerts"

    threshold: float = DEFAULT_THRESHOLD
    notify: Notifier | None = None

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        decoded = decode_records(self.with_ticks(records))
        yield {"close": decoded.writeStream.foreachBatch(self._advance)}

    def result(self) -> DataFrame:
        """Read the stored alerts."""
        return self._store.outbox().table.read()

    def _advance(self, decoded: DataFrame, batch_id: int) -> None:
        """Curate a micro-batch, then score and close the hours that are due.

        An hour is marked as open from its first record until its alert is stored.
        """
        cutoff = struct(
            *hour_partition_columns(
                shift_timestamp(F.max("arrived_at"), -self.slack)
            ).values()
        )
        with cached(decoded):
            hour_stats = (
                decoded.groupBy(*HOUR_KEYS)
                .agg(count("sequence_number"), cutoff)
                .collect()
            )
            self._curate(decoded, batch_id)
        marker_root = f"{self.root}/checkpoints/{self.name}/hours"
        for dt, hour, record_count, _ in hour_stats:
            if record_count:
                make_folder(self.spark, f"{marker_root}/open/{dt}T{hour}")
        cutoff_hour = max(
            (Hour(*hour_key) for *_, hour_key in hour_stats), default=Hour("", "")
        )
        open_hours = list_subfolders(self.spark, f"{marker_root}/open")
        due_hours = [name for name in open_hours if Hour.holding(name) < cutoff_hour]
        if due_hours:
            thresholds = dict.fromkeys(map(Hour.holding, due_hours), self.threshold)
            detect_and_store_anomalies(
                self._store.curated.read(thresholds), self._store, thresholds
            )
            sync_alerts(self._store, thresholds, self._store.outbox())
            self._store.outbox(self.notify).deliver()
        for name in due_hours:
            move(
                self.spark,
                f"{marker_root}/open/{name}",
                f"{marker_root}/closed/{name}.{uuid.uuid4()}",
            )
