"""Flag stream readings on arrival, against each device's baseline from the previous day."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from fleetgauge.functions.clock import add_days
from fleetgauge.functions.robust import DEFAULT_THRESHOLD
from fleetgauge.operators.baselines import series_baselines, pivot_baselines
from fleetgauge.operators.cleaning import filter_finite_device_readings
from fleetgauge.operators.detection import unpivot_flagged
from fleetgauge.operators.skew import broadcast_if_small
from fleetgauge.schema import SENSORS
from fleetgauge.session import cached
from fleetgauge.sources.storage import partition_writer, read_parquet
from fleetgauge.streaming.decoding import decode_complete_readings
from fleetgauge.streaming.job import Stage, StreamJob, write_batch

_DEVICE_DAY_KEYS = ("dt", "device_id")
_BASELINES_SCHEMA = ", ".join(
    [
        *(f"{sensor}_median double, {sensor}_mad double" for sensor in SENSORS),
        "device_id string, dt string",
    ]
)
_FLAGGED_SCHEMA = """
    sequence_number bigint, device_id string, baseline_dt string, metric string, value double,
    median double, mad double, robust_z double
"""


@dataclass(frozen=True)
class HistoryScoring(StreamJob):
    """Scores each reading as it arrives, without waiting for its hour to end.

    The baselines are reloaded for each batch, so a running job picks up the output of a nightly
    `store_baselines`. Streamed readings never update the baselines.
    """

    name = "history_scoring"

    threshold: float = DEFAULT_THRESHOLD

    def store_baselines(self, readings: DataFrame) -> None:
        """Overwrite the daily baselines for the days in `readings`."""
        per_series = series_baselines(
            filter_finite_device_readings(readings), _DEVICE_DAY_KEYS
        )
        baselines = pivot_baselines(per_series, _DEVICE_DAY_KEYS)
        partition_writer(baselines, "dt").parquet(self._folder("baselines"))

    def stages(self, records: DataFrame) -> Iterator[Stage]:
        previous_day = add_days(col("dt"), -1).alias("dt")
        columns = "sequence_number", "device_id", previous_day, *SENSORS
        readings = decode_complete_readings(records).select(*columns)
        yield {"scores": readings.writeStream.foreachBatch(self._score)}

    def result(self) -> DataFrame:
        """Read the flagged values."""
        return read_parquet(self.spark, self._folder("anomalies"), _FLAGGED_SCHEMA)

    def coverage(self) -> DataFrame:
        """Return the `readings` and `without_baseline` counts for each `baseline_dt`."""
        schema = "baseline_dt string, readings bigint, without_baseline bigint"
        totals = (F.sum(name).alias(name) for name in ("readings", "without_baseline"))
        counts = read_parquet(self.spark, self._folder("coverage"), schema)
        return counts.groupBy("baseline_dt").agg(*totals)

    def _score(self, readings: DataFrame, batch_id: int) -> None:
        with cached(readings):
            partitions = [
                f"dt={row.dt}" for row in readings.select("dt").distinct().collect()
            ]
            stored = read_parquet(
                self.spark, self._folder("baselines"), _BASELINES_SCHEMA, partitions
            )
            baselines = broadcast_if_small(stored)

            def join_baselines(df: DataFrame) -> DataFrame:
                joined = df.join(baselines, list(_DEVICE_DAY_KEYS), "left")
                return joined.withColumnRenamed("dt", "baseline_dt")

            flagged = unpivot_flagged(join_baselines(readings), self.threshold)
            write_batch(flagged.drop(*SENSORS), self._folder("anomalies"), batch_id)

            unscored = when(isnull(f"{SENSORS[0]}_median"), col("count")).otherwise(0)
            coverage = (
                join_baselines(readings.groupBy(*_DEVICE_DAY_KEYS).count())
                .groupBy("baseline_dt")
                .agg(
                    F.sum("count").alias("readings"),
                    F.sum(unscored).alias("without_baseline"),
                )
            )
            write_batch(coverage, self._folder("coverage"), batch_id)

    def _folder(self, table: str) -> str:
        return f"{self.root}/iot/history/{table}"
