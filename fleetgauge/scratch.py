"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.sources.storage import resolve_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def _ensure_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, also setting it as the checkpoint directory if none is set."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted on application exit, and return its URI."""
    name = f"fleetgauge-{label}-{uuid.uuid4().hex}"
    filesystem, folder = resolve_path(spark, f"{_ensure_shared_folder(spark)}/{name}")
    filesystem.mkdirs(folder)
    filesystem.deleteOnExit(folder)
    _scoped_folders.get([]).append(folder.toString())
    return folder.toString()


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Track scratch folders created within the context and delete them on exit."""
    created_folders = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            filesystem, path = resolve_path(spark, folder)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. The result survives executor loss.

    Spark can clean up the files once the result is unreferenced, which suits long-running jobs.
    """
    _ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a large DataFrame to Parquet, which is compact and supports pruning on read."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage `rows` like `checkpoint_to_parquet`, but delete the folder on context exit."""
    folder = create_scratch_folder(rows.sparkSession, label)
    try:
        yield _materialize(rows, folder)
    finally:
        filesystem, path = resolve_path(rows.sparkSession, folder)
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
