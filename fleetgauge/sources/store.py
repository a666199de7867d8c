"""The layout of the processed data under one output root."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from fleetgauge.schema import ANOMALIES_SCHEMA, CURATED_SCHEMA, SENSORS
from fleetgauge.sources.hourly_table import HourlyTable
from fleetgauge.sources.outbox import Notifier, Outbox

CURATED_FOLDER = "iot/curated"
ANOMALY_FOLDER = "iot/anomalies"
ALERT_FOLDER = "iot/alerts"


@dataclass(frozen=True)
class Store:
    """The tables that the hourly job maintains under `root`."""

    spark: SparkSession
    root: str

    @property
    def curated(self) -> HourlyTable:
        """The curated table, with one row per complete reading."""
        return HourlyTable(self.spark, f"{self.root}/{CURATED_FOLDER}", CURATED_SCHEMA)

    @property
    def anomalies(self) -> HourlyTable:
        """The anomaly table, with one row per reading and flagged sensor, sorted by timestamp."""
        sort_cols = ("timestamp", "device_id", "metric", *SENSORS)
        return HourlyTable(
            self.spark, f"{self.root}/{ANOMALY_FOLDER}", ANOMALIES_SCHEMA, sort_cols
        )

    def outbox(self, notify: Notifier | None = None) -> Outbox:
        """Return the alert outbox stored under the same root as the tables."""
        return Outbox(self.spark, f"{self.root}/{ALERT_FOLDER}", notify)
