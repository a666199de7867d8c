"""Helpers for folders, marker files and Parquet tables, using Spark's Hadoop file system."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system of `path`, and the path in its fully qualified form."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute URI, so that equivalent paths compare equal."""
    return resolve_path(spark, path)[1].toString()


def open_with_arrow(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a `qualify_path` URI. Usable on executors."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), location.rstrip("/")
    filesystem, path = fs.FileSystem.from_uri(
        f"s3:{location}" if scheme == "s3a" else uri
    )
    return filesystem, path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, hadoop_path = resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    filesystem, hadoop_path = resolve_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, dest_path: str) -> None:
    """Move a file or folder to `dest_path`, which must not already exist."""
    (filesystem, source), (_, target) = resolve_path(spark, path), resolve_path(
        spark, dest_path
    )
    filesystem.mkdirs(target.getParent())
    if not filesystem.rename(source, target):
        raise OSError(f"Could not move {path} to {dest_path}")


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the direct subfolders, or an empty list if `path` is missing."""
    filesystem, hadoop_path = resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return []
    entries = filesystem.listStatus(hadoop_path)
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def partition_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `df`."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*columns)


def append_idempotent(
    df: DataFrame, path: str, batch_id: int, *partition_cols: str
) -> None:
    """Append a micro-batch to a partitioned table without duplicating rows on replay.

    The rows are written to a staging folder, followed by a batch marker, and the files are then
    moved into the table. A replay that finds its marker only moves the remaining files.
    """
    spark = df.sparkSession
    staging_path = qualify_path(spark, f"{path}.staged")
    if not exists(spark, f"{staging_path}/_BATCH_{batch_id}"):
        writer = df.hint("rebalance", *partition_cols).write.partitionBy(
            *partition_cols
        )
        writer.mode("overwrite").parquet(staging_path)
        touch(spark, f"{staging_path}/_BATCH_{batch_id}")
    filesystem, hadoop_path = resolve_path(spark, staging_path)
    entries = [hadoop_path]
    for _ in range(len(partition_cols) + 1):
        children = (
            entry.getPath()
            for folder in entries
            for entry in filesystem.listStatus(folder)
        )
        entries = [
            entry for entry in children if not entry.getName().startswith(("_", "."))
        ]
    for file in (entry.toString() for entry in entries):
        move(spark, file, path + file.removeprefix(staging_path))


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    subfolders: Sequence[str] = ("",),
) -> DataFrame:
    """Read a Parquet table, or only the given `subfolders`. Missing folders are treated as empty.

    The explicit schema keeps `hour=05` as a string, where inference would make it the number 5.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    folders = [
        f"{path}/{name}" for name in subfolders if exists(spark, f"{path}/{name}")
    ]
    if not folders:
        return spark.range(0).select(
            *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*folders).selectExpr(*schema.names)
