"""Shared DataFrame utilities for the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import run_offsets, iter_batch_slices
from fleetgauge.llm.texts import Texts
from fleetgauge.scratch import checkpoint_to_parquet, temporary_scratch
from fleetgauge.session import scoped_settings
from fleetgauge.sources.storage import exists, list_subfolders

# Bytes of text a task processes per batch. Temporary arrays use about 30 times as much memory.
BATCH_BYTES = 2 << 20

# Spark tracks every pair of map and reduce tasks, so a shuffle cannot have a task for every few
# megabytes of a huge corpus. At this limit, a 100 TB corpus still needs under 1 GB per task.
MAX_TASKS = 1 << 17

_FREE_SHUFFLES_WHEN_DONE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = Mapping[str, np.ndarray | pa.Array]


def with_text_columns(
    documents: DataFrame,
    text_col: str,
    compute: Callable[[Texts], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the columns that `compute` derives from batches of whole texts.

    Only the text column is sent to Python, with no shuffle. Null texts are treated as empty.
    """
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch).fill_null(0).to_numpy(), batch_bytes
            ):
                yield pa.record_batch(
                    compute(Texts.of(batch[batch_slice]))
                ).to_struct_array()

    result = compute_columns(col(text_col).cast("binary"))
    return documents.withColumns({name: result[name] for name in output_schema.names})


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its upstream shuffle files."""
    with scoped_settings(rows.sparkSession, _FREE_SHUFFLES_WHEN_DONE):
        return checkpoint_to_parquet(rows, label)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from `folder`, computing and writing it first if none exists.

    Each attempt writes to a new subfolder and is complete once it has a `_SUCCESS` marker.
    Intermediate checkpoints created by `compute` are deleted as soon as the result is written.
    """
    attempt_paths = (f"{folder}/{name}" for name in list_subfolders(spark, folder))
    result_path = next(
        (path for path in attempt_paths if exists(spark, f"{path}/_SUCCESS")), None
    )
    if result_path is None:
        result_path = f"{folder}/{uuid.uuid4().hex}"
        with temporary_scratch(spark):
            result_df = compute()
            with scoped_settings(spark, _FREE_SHUFFLES_WHEN_DONE):
                result_df.write.parquet(result_path)
    return spark.read.parquet(result_path)


def repartition_and_group(rows: DataFrame, tasks: int, *keys: str) -> GroupedData:
    """Group by `keys` in `min(tasks, MAX_TASKS)` partitions. A task holds one group at a time."""
    return rows.repartition(min(tasks, MAX_TASKS), *keys).groupBy(*keys)


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Build a composite join key (`id`, `text_hash`) that tolerates null or duplicate ids."""
    return [col(id_col).cast("long").alias("id"), xxhash64(text_col).alias("text_hash")]


def join_results(
    documents: DataFrame,
    key: list[Column],
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join the documents to `results`, which must have at most one row per `row_key`.

    `derive_columns` maps a document's result struct (null if unmatched) to the columns to set.
    """
    key_col, result_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("own", "found")
    )
    left = documents.withColumn(key_col, struct(*key))
    right = results.select(struct("*").alias(result_col))
    join_condition = [
        left[key_col][name].eqNullSafe(right[result_col][name])
        for name in ("id", "text_hash")
    ]
    return (
        left.join(right, join_condition, "left")
        .withColumns(derive_columns(col(result_col)))
        .drop(key_col, result_col)
    )


def salt_skewed_groups(
    rows: DataFrame, group_col: str, weight: Column, max_weight: int, salt: Column
) -> DataFrame:
    """Split each group into salt buckets with a total weight of at most about `max_weight` each.

    Adds `parts` (the group's bucket count) and `part` (the row's bucket). `rows` is read twice.
    The skewed groups are checkpointed first, so that Spark can either broadcast them if they are
    small enough or split the hot keys of the join.
    """
    bucket_counts = rows.groupBy(group_col).agg(
        ceil(F.sum(weight) / max_weight).alias("parts")
    )
    skewed_groups = stage(bucket_counts.filter("parts > 1"), "heavy-groups")
    with_bucket_counts = rows.join(skewed_groups, group_col, "left").fillna(
        {"parts": 1}
    )
    return with_bucket_counts.withColumn(
        "part", pmod(xxhash64(group_col, salt), col("parts"))
    )


def iter_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Yield one table per group from batches sorted by the numeric columns `keys`."""
    buffered, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        offsets = run_offsets(*columns).tolist()
        for start, end in zip(offsets, offsets[1:]):
            key = [column[start] for column in columns]
            if buffered and key != current_key:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
            current_key = key
    if buffered:
        yield pa.Table.from_batches(buffered)


def explode_range(count: Column | int) -> Column:
    """Explode each row into one row per integer from 0 to `count - 1`."""
    return explode(sequence(lit(0).cast("long"), lit(count).cast("long") - 1))
