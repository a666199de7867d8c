"""Shared inputs and default dates for the built-in queries."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from fleetgauge.operators.cleaning import drop_incomplete
from fleetgauge.scratch import create_scratch_folder
from fleetgauge.sources.catalog import DEFAULT_DATABASE, Catalog
from fleetgauge.sources.datasets import load, load_repartitioned
from fleetgauge.sources.raw_zone import RawZone, filter_hourly_files
from fleetgauge.sources.store import Store

DAY = "2025-08-20"
EARLIER_DAY = "2025-08-19"
LOGICAL_TIME = "2025-08-20T22:00:00+00:00"
REVIEW_CUTOFF = datetime(2025, 8, 21, tzinfo=timezone.utc)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed readings without filtering."""
    return load(spark, data_dir, "readings")


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, dropping rows with missing sensor values."""
    return drop_incomplete(readings(spark, data_dir))


def read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw files that belong to an hourly partition."""
    return filter_hourly_files(load(spark, data_dir, "raw_files"))


def read_repartitioned_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same files as `read_archived_files`, repartitioned across all cores."""
    return filter_hourly_files(load_repartitioned(spark, data_dir, "raw_files"))


def restore_raw_zone(
    spark: SparkSession, data_dir: str, path_filter: Column | None = None
) -> RawZone:
    """Restore archived raw files to a scratch directory, optionally filtered by `path_filter`."""
    zone = RawZone(spark, create_scratch_folder(spark, "raw"))
    files = load_repartitioned(spark, data_dir, "raw_files")
    zone.restore(files if path_filter is None else files.filter(path_filter))
    return zone


def create_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, create_scratch_folder(spark, "store"))


def create_catalog(
    spark: SparkSession, query: str, database: str | None = None
) -> Catalog:
    """Create a catalog over an empty store, defaulting to a fixed database name per `query`."""
    return Catalog(
        create_store(spark), database or f"{DEFAULT_DATABASE}_{query}", mark=query
    )
