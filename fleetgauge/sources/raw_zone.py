"""The raw zone: files of any format below `iot/ingest/dt=YYYY-MM-DD/hour=HH/`.

Jobs see it as a DataFrame of files with `path` (relative to the root), `dt` and `hour`. Those of an
archive table of stored objects (`hour_files`) bring their `content`. Those of a folder tree
(`RawZone`) name their `root`, and are read by the task that parses them.
"""

import io
import posixpath
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from fleetgauge.hours import Hour, create_hours_df
from fleetgauge.scratch import checkpoint
from fleetgauge.session import choose_task_count
from fleetgauge.sources.formats import Opener
from fleetgauge.sources.storage import (
    exists,
    open_with_arrow,
    qualify_path,
    list_subfolders,
)

INGEST_FOLDER = "iot/ingest"

_HOUR_FILE_PATTERN = (
    rf"\A{INGEST_FOLDER}/dt=((?!0000)\d{{4}}-\d\d-\d\d)/hour=([01]\d|2[0-3])/"
)

# On a mounted disk, Hadoop writes a `.X.crc` sidecar with this header for each file X.
_CHECKSUM_HEADER = b"crc\0"

_LISTING_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("dt", pa.string()),
        ("hour", pa.string()),
        ("size_bytes", pa.int64()),
    ]
)
_LISTING_BATCH_SIZE = 10_000

# Small-file reads are dominated by I/O latency, so tasks prefetch them. Larger files are streamed.
_FETCH_THREADS = 8
_PREFETCH_FILES = 32
_SMALL_FILE_BYTES = 1 << 20

# Target workload per task, by either total size or file count.
_BYTES_PER_TASK = 128 << 20
_FILES_PER_TASK = 10_000


def filter_hourly_files(objects_df: DataFrame) -> DataFrame:
    """Keep rows whose `path` is a file under a valid hourly partition, and add `dt` and `hour`."""
    with_hour_df = objects_df.withColumns(
        {
            "dt": regexp_extract("path", _HOUR_FILE_PATTERN, 1)
            .try_cast("date")
            .cast("string"),
            "hour": regexp_extract("path", _HOUR_FILE_PATTERN, 2),
        }
    )
    return with_hour_df.where(col("dt").isNotNull() & ~col("path").endswith("/"))


@dataclass(frozen=True)
class RawZone:
    """A raw zone stored as a directory tree.

    Files are listed and fetched on the executors. Spark's `binaryFile` source would collect every
    file name on the driver, which does not scale to billions of small files. It also skips empty
    files and names that start with `_` or `.`, which are valid input here.
    """

    spark: SparkSession
    root: str

    @property
    def ingest_folder(self) -> str:
        """The directory containing the `dt=` partitions."""
        return f"{self.root}/{INGEST_FOLDER}"

    def hours(self, start: Hour | None = None, end: Hour | None = None) -> list[Hour]:
        """List the existing hourly partitions in order, from `start` to `end` inclusive."""
        self._require_root()
        start, end = start or Hour("0001-01-01", "00"), end or Hour("9999-12-31", "23")
        candidate_hours = (
            Hour.of_folder(f"{day}/{hour}")
            for day in list_subfolders(self.spark, self.ingest_folder)
            if f"dt={start.dt}" <= day <= f"dt={end.dt}"
            for hour in list_subfolders(self.spark, f"{self.ingest_folder}/{day}")
        )
        return [hour for hour in candidate_hours if hour and start <= hour <= end]

    def listing(self, hours: Iterable[Hour] | None = None) -> DataFrame:
        """Recursively list the files in `hours` (default: all) as `(path, dt, hour, size_bytes)`.

        One task lists each hour's top level, then its subdirectories are distributed across all
        tasks. The listing is checkpointed eagerly, so retried tasks see the same files.
        """
        self._require_root()
        partition_path = format_string(f"{INGEST_FOLDER}/dt=%s/hour=%s", "dt", "hour")
        hours_df = create_hours_df(self.spark, self.hours() if hours is None else hours)
        root = qualify_path(self.spark, self.root)
        schema = from_arrow_schema(_LISTING_SCHEMA)
        top_level_df = hours_df.withColumn("path", partition_path).mapInArrow(
            partial(_expand_folders, root, False), schema
        )
        top_level_df = top_level_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        return checkpoint(
            top_level_df.mapInArrow(partial(_expand_folders, root, True), schema)
        )

    def deal(
        self, listing_df: DataFrame, size_col: Column | str = "size_bytes"
    ) -> DataFrame:
        """Repartition a listing round-robin to avoid skew from large hours, and add `root`."""
        file_count, total_bytes = listing_df.agg(count("*"), F.sum(size_col)).first()
        tasks = choose_task_count(
            self.spark,
            file_count,
            file_count / _FILES_PER_TASK + (total_bytes or 0) / _BYTES_PER_TASK,
        )
        root = lit(qualify_path(self.spark, self.root))
        return listing_df.repartition(tasks).withColumn("root", root)

    def files(self, hours: Iterable[Hour] | None = None) -> DataFrame:
        """Return the files in `hours` (default: all), ready for parsing."""
        return self.deal(self.listing(hours))

    def restore(self, objects_df: DataFrame, landing_log: str | None = None) -> None:
        """Write the `(path, content)` rows of an archive table as files in the raw zone.

        After all files are written, their paths are appended to the Parquet `landing_log`, if set.
        """
        write_files = partial(_write_files, qualify_path(self.spark, self.root))
        written_df = objects_df.select("path", "content").mapInArrow(
            write_files, "path string"
        )
        written_df.write.format("parquet" if landing_log else "noop").mode(
            "append"
        ).save(landing_log)

    def _require_root(self) -> None:
        """Raise if the root is missing, so a mistyped path is not mistaken for an empty hour."""
        if not exists(self.spark, self.root):
            raise FileNotFoundError(f"There is no raw zone at {self.root}")


def iter_file_openers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Opener]]:
    """Yield each file's row, including `size_bytes`, and its opener. Runs within a Spark task."""
    get_filesystem = cache(open_with_arrow)

    def fetch(file: dict) -> tuple[dict, Opener]:
        filesystem, base = get_filesystem(file["root"])
        open_file = partial(filesystem.open_input_file, f"{base}/{file['path']}")
        if file["size_bytes"] > _SMALL_FILE_BYTES:
            return file, lambda: io.BufferedReader(open_file(), _SMALL_FILE_BYTES)
        with open_file() as stream:
            return file, partial(io.BytesIO, stream.read())

    with ThreadPoolExecutor(_FETCH_THREADS) as pool:
        prefetch_queue = deque()
        for file in (file for batch in batches for file in batch.to_pylist()):
            if (content := file.pop("content", None)) is not None:
                yield {**file, "size_bytes": len(content)}, partial(io.BytesIO, content)
                continue
            prefetch_queue.append(pool.submit(fetch, file))
            if len(prefetch_queue) > _PREFETCH_FILES:
                yield prefetch_queue.popleft().result()
        while prefetch_queue:
            yield prefetch_queue.popleft().result()


def _expand_folders(
    root: str, deep: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory (a row without a size) with its contents, recursively if `deep`."""
    filesystem, base = open_with_arrow(root)

    def is_checksum(entry: fs.FileInfo) -> bool:
        folder, name = posixpath.split(entry.path)
        if not (name.startswith(".") and name.endswith(".crc")):
            return False
        with filesystem.open_input_file(entry.path) as stream:
            has_header = stream.read(len(_CHECKSUM_HEADER)) == _CHECKSUM_HEADER
        return has_header and filesystem.get_file_info(f"{folder}/{name[1:-4]}").is_file

    def iter_entries(row: dict) -> Iterator[dict]:
        if row.get("size_bytes") is not None:
            yield row
            return
        selector = fs.FileSelector(
            f"{base}/{row['path']}", recursive=deep, allow_not_found=True
        )
        for entry in filesystem.get_file_info(selector):
            if not (is_checksum(entry) if entry.is_file else deep):
                yield {
                    **row,
                    "path": entry.path.removeprefix(f"{base}/"),
                    "size_bytes": entry.size,
                }

    rows = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in iter_entries(row)
    )
    while batch_rows := list(islice(rows, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch_rows, _LISTING_SCHEMA)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_with_arrow(root)
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if ".." in path.split("/"):
                raise ValueError(f"The path {path!r} leads out of the raw zone")
            filesystem.create_dir(posixpath.dirname(f"{base}/{path}"))
            if not path.endswith("/"):
                with filesystem.open_output_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
        yield batch.select(["path"])
