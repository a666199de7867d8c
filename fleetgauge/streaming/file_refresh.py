"""Refresh the hourly job's tables as raw files arrive."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.hours import count_by_hour
from fleetgauge.plans.hourly import process_files
from fleetgauge.sources.outbox import Notifier
from fleetgauge.sources.raw_zone import RawZone, filter_hourly_files
from fleetgauge.sources.storage import make_folder, read_parquet
from fleetgauge.sources.store import Store
from fleetgauge.streaming.job import Stage, StreamJob

# Roughly one million file entries in the landing log.
_LOG_BYTES_PER_TRIGGER = 32 << 20


def read_file_notifications(spark: SparkSession, landing_log: str) -> DataFrame:
    """Stream new files from a Parquet log of their `path`s, such as object store events."""
    reader = spark.readStream.option("maxBytesPerTrigger", _LOG_BYTES_PER_TRIGGER)
    return filter_hourly_files(reader.schema("path string").parquet(landing_log))


@dataclass(frozen=True)
class FileRefresh(StreamJob):
    """Reruns the hourly job for every hour that receives a new file, however late.

    A single reading can change a median, so an hour is always scored from all its files. The input
    only needs the `dt` and `hour` of new files: see `read_file_notifications` and `poll`. An hour
    that is missing a required field is logged and skipped, so that it cannot stall the stream.
    """

    name = "file_refresh"

    zone: RawZone
    threshold: float = DEFAULT_THRESHOLD
    notify: Notifier | None = None
    database: str | None = None
    time_formats: Sequence[str] = ()

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        yield {"refresh": records.writeStream.foreachBatch(self._refresh)}

    def poll(self) -> None:
        """Process new files in a zone with no landing log, by listing it into an internal log."""
        landing_log = f"{self.root}/checkpoints/{self.name}/landings"
        make_folder(self.spark, landing_log)
        logged = read_parquet(self.spark, landing_log, "path string, size_bytes bigint")
        new_files = (
            self.zone.listing()
            .select(logged.columns)
            .join(logged, logged.columns, "anti")
        )
        if not new_files.isEmpty():
            new_files.write.mode("append").parquet(landing_log)
        self.catch_up(read_file_notifications(self.spark, landing_log))

    def result(self) -> DataFrame:
        """Read the anomaly table."""
        return Store(self.spark, self.root).anomalies.read()

    def _refresh(self, new_files: DataFrame, _batch_id: int) -> None:
        store = Store(self.spark, self.root)
        thresholds = dict.fromkeys(count_by_hour(new_files), self.threshold)
        options = {"database": self.database, "time_formats": self.time_formats}
        files = self.zone.files(thresholds)
        process_files(files, store, thresholds, store.outbox(self.notify), **options)
