"""Anomaly detection on the event stream, in hourly event-time windows."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, struct, when, window
from pyspark.sql.types import StructField, StructType, TimestampType

from fleetgauge.functions.clock import (
    HOUR,
    floor_timestamp,
    hour_partition_columns,
    to_interval_string,
    shift_timestamp,
)
from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.operators.cleaning import is_complete
from fleetgauge.operators.detection import flag_values
from fleetgauge.schema import (
    ANOMALIES_SCHEMA,
    HOUR_KEYS,
    SENSORS,
    STREAM_RECORDS_SCHEMA,
)
from fleetgauge.session import cached
from fleetgauge.sources.hourly_table import HourlyTable
from fleetgauge.sources.storage import read_parquet
from fleetgauge.streaming.decoding import decode_records
from fleetgauge.streaming.job import Stage, WindowedJob, write_batch

_WINDOW_ANOMALIES_SCHEMA = StructType(
    [
        STREAM_RECORDS_SCHEMA["sequence_number"],
        StructField("window_start", TimestampType()),
        *ANOMALIES_SCHEMA,
    ]
)
_ONE_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class WindowDetection(WindowedJob):
    """Buffers each hour's readings until the window closes, then scores them once and evicts them.

    Lateness is determined by each reading's `arrived_at` rather than by the watermark, so the
    result does not depend on micro-batch boundaries.

    Attributes:
        lateness: How long after its end a window still accepts readings.
        lead: How far a reading's event time may be ahead of its arrival time.
    """

    name = "window_detection"

    threshold: float = DEFAULT_THRESHOLD
    lateness: timedelta = timedelta(minutes=10)
    lead: timedelta = timedelta(minutes=10)

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        # The state has a row per reading rather than a list per device, so a hot key is spread
        # over all partitions. Records that are not scored are aggregated into counts.
        windowed = (
            self._judged(decode_records(self.with_ticks(records)))
            .withWatermark(
                "clock", to_interval_string(self.lead + self.lateness + self.slack)
            )
            .groupBy(window("clock", to_interval_string(HOUR)), "fate", "reading")
            .count()
        )
        yield {
            "windows": windowed.writeStream.outputMode("append").foreachBatch(
                self._score
            )
        }

    def result(self) -> DataFrame:
        """Read the anomalies of the closed windows."""
        return self._anomalies.read().drop(*HOUR_KEYS)

    def fates(self) -> DataFrame:
        """Count records in closed windows by status: `scored`, `late`, `future` or `unusable`."""
        counts = read_parquet(self.spark, self._fates, "fate string, records bigint")
        return counts.groupBy("fate").agg(F.sum("records").alias("records"))

    def _judged(self, decoded: DataFrame) -> DataFrame:
        """Classify records as `(clock, fate, reading)`, with a null `reading` for unscored ones.

        `clock` is the arrival time plus `lead`, capped to stay inside a scored reading's hour. This
        assigns the reading to the right window while only arrival time drives the watermark.
        """
        hour_start = floor_timestamp("timestamp", HOUR)
        max_event_time = shift_timestamp("arrived_at", self.lead)
        status = (
            when(isnull("sequence_number"), "tick")
            .when(
                ~is_complete() | isnull("timestamp") | isnull("device_id"), "unusable"
            )
            .when(
                col("arrived_at") > shift_timestamp(hour_start, HOUR + self.lateness),
                "late",
            )
            .when(col("timestamp") > max_event_time, "future")
            .otherwise("scored")
        )
        is_scored = col("fate") == "scored"
        reading = struct("sequence_number", "timestamp", "device_id", *SENSORS)
        inclusive_hour_end = when(
            is_scored, shift_timestamp(hour_start, HOUR - _ONE_MICROSECOND)
        )
        return decoded.withColumn("fate", status).select(
            least(max_event_time, inclusive_hour_end).alias("clock"),
            "fate",
            when(is_scored, reading).alias("reading"),
        )

    def _score(self, closed_windows: DataFrame, batch_id: int) -> None:
        with cached(closed_windows):
            if closed_windows.count() == 0:
                return
            by_status = closed_windows.filter("fate != 'tick'").groupBy("fate")
            write_batch(
                by_status.agg(F.sum("count").alias("records")), self._fates, batch_id
            )
            readings = closed_windows.selectExpr(
                "window.start AS window_start", "reading.*"
            )
            flagged = flag_values(
                readings, self.threshold, ("window_start", "device_id")
            )
            self._anomalies.write(
                flagged.withColumns(hour_partition_columns("window_start"))
            )

    @property
    def _anomalies(self) -> HourlyTable:
        return HourlyTable(
            self.spark, f"{self.root}/iot/window_anomalies", _WINDOW_ANOMALIES_SCHEMA
        )

    @property
    def _fates(self) -> str:
        return f"{self.root}/iot/window_fates"
