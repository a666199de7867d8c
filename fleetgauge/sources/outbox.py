"""Alert outbox: a table with one alert per hour and optional delivery to a notification service."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fleetgauge.hours import Hour
from fleetgauge.schema import ALERTS_SCHEMA, HOUR_KEYS
from fleetgauge.sources.hourly_table import HourlyTable

log = logging.getLogger(__name__)

_RECEIPT_SCHEMA = StructType([ALERTS_SCHEMA[name] for name in (*HOUR_KEYS, "message")])

Notifier = Callable[[str, str], object]
"""A callable that sends a subject and message, and raises if delivery fails."""


class DeliveryResult(NamedTuple):
    """The hours whose alerts were sent, and those whose alerts failed and remain pending."""

    sent: list[Hour]
    failed: list[Hour]


def log_alert(subject: str, message: str) -> None:
    """Write an alert to the application log. Can be used as a `Notifier`."""
    log.info("%s %s", subject, message)


@dataclass(frozen=True)
class Outbox:
    """An alert sink. Without `notify`, it only stores alerts for consumers to read or deliver."""

    spark: SparkSession
    path: str
    notify: Notifier | None = None

    @property
    def table(self) -> HourlyTable:
        """The table of stored alerts."""
        return HourlyTable(self.spark, self.path, ALERTS_SCHEMA)

    def emit(self, alerts_df: DataFrame, hours: Collection[Hour]) -> DeliveryResult:
        """Replace all alerts for `hours` with `alerts_df`, then deliver them."""
        self.table.write(alerts_df, hours)
        return self.deliver(hours)

    def deliver(self, hours: Collection[Hour] | None = None) -> DeliveryResult:
        """Send the pending alerts for `hours`, or for all hours by default.

        The last delivered message is stored per hour, so a rerun notifies only if it has changed.
        Failed sends are logged and retried on the next call. There is at most one alert per hour,
        so alerts are sent in order from the driver, where task retries cannot duplicate them.
        """
        result = DeliveryResult([], [])
        if self.notify is None:
            return result
        pending_df = self.status(hours).filter("status = 'pending'")
        for dt, hour, subject, message, _ in sorted(pending_df.collect()):
            try:
                self.notify(subject, message)
                result.sent.append(Hour(dt, hour))
            except Exception:
                log.exception("Could not send the alert for %s", Hour(dt, hour).folder)
                result.failed.append(Hour(dt, hour))
        if result.sent:
            self._receipts.replace(
                self.table.read(result.sent), dict.fromkeys(result.sent, 1)
            )
        return result

    def status(self, hours: Collection[Hour] | None = None) -> DataFrame:
        """Return `(dt, hour, subject, message, status)`, with status `delivered` or `pending`."""
        receipts_df = self._receipts.read(hours).withColumn("status", lit("delivered"))
        alerts_df = self.table.read(hours).join(
            receipts_df, _RECEIPT_SCHEMA.names, "left"
        )
        return alerts_df.select(*HOUR_KEYS, "subject", "message", "status").fillna(
            "pending", "status"
        )

    @property
    def _receipts(self) -> HourlyTable:
        return HourlyTable(self.spark, f"{self.path}.accepted", _RECEIPT_SCHEMA)
