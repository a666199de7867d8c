"""Process a corpus in blocks of a few megabytes, and find keys shared across documents.

Substring deduplication produces roughly one key per word. Shuffling one row per key would move
several times more data than the text itself. Each block therefore emits packed messages: one row
per destination, in which each field holds the values of all records for that destination.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import run_offsets
from fleetgauge.llm.frames import Columns, repartition_and_group, stage
from fleetgauge.llm.texts import Texts
from fleetgauge.session import choose_task_count

BLOCK_BYTES = 4 << 20

_BLOCKS_PER_BUCKET = 2
_SMALLEST_BLOCK_BYTES = 1 << 16
_ROW_BYTES = 64


class Block(NamedTuple):
    """The documents in one block that have a non-null id, sorted by id."""

    number: int
    ids: np.ndarray
    texts: Texts


class SharedKeyStats(NamedTuple):
    """Per-key approximate occurrence count (0 if in only one document) and minimum document id.

    Keys are identified by their bucket plus 32 more bits, so collisions can overstate how widely
    a key is shared, but never understate it.
    """

    uses: np.ndarray
    first_ids: np.ndarray


class Blocks:
    """Documents hash-partitioned evenly into blocks. Duplicate texts spread across all blocks."""

    def __init__(
        self, documents: DataFrame, id_col: str, text_col: str, block_bytes: int
    ):
        spark = documents.sparkSession
        text = col(text_col)
        row_bytes = coalesce(octet_length(text), lit(0)).cast("long") + _ROW_BYTES
        total_bytes = documents.agg(F.sum(row_bytes)).first()[0] or 0
        max_blocks = total_bytes // min(_SMALLEST_BLOCK_BYTES, block_bytes) + 1
        num_blocks = choose_task_count(spark, max_blocks, total_bytes / block_bytes)
        self.buckets = choose_task_count(
            spark, num_blocks, num_blocks / _BLOCKS_PER_BUCKET
        )

        self._schema = documents.schema
        self._text_col = text_col
        self._rows = documents.select(
            pmod(xxhash64(id_col, text), num_blocks).alias("block"),
            col(id_col).cast("long").alias("id"),
            text.cast("binary").alias("text"),
            struct("*").dropFields(f"`{text_col}`").alias("rest"),
        )

    def by(self, df: DataFrame, partition_col: str) -> GroupedData:
        """Repartition and group rows by block or bucket."""
        return repartition_and_group(df, self.buckets, partition_col)

    def shared_keys(
        self, key_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Find each block's keys that occur in multiple documents, for use by `lookup_shared_keys`.

        `key_fn` returns a block's well-mixed 64-bit keys in text order, and each key's document id.
        Keys are pre-aggregated, so even the hottest key reaches its bucket only once per block.
        """
        num_buckets = self.buckets

        def build_key_report(rows: pa.Table) -> pa.Table:
            block = _load_block(rows)[0]
            keys, ids = key_fn(block)
            codes, unique_keys = pd.factorize(keys)
            first_ids = _min_by_group(codes, ids, len(unique_keys))
            counts = 1 + np.bincount(codes, ids != first_ids[codes]).astype(np.float32)
            fields = {
                "key": unique_keys.astype(np.uint32),
                "uses": counts,
                "first_id": first_ids,
            }
            packed = pack_messages(
                "bucket", assign_buckets(unique_keys, num_buckets), fields
            )
            return packed.append_column(
                "block", pa.array(np.full(packed.num_rows, block.number))
            )

        fields_ddl = "key binary, uses binary, first_id binary"
        blocks = self.by(self._rows.drop("rest"), "block")
        reports = blocks.applyInArrow(
            build_key_report, f"bucket long, {fields_ddl}, block long"
        )
        schema = f"block long, {fields_ddl}, bucket long"
        return stage(
            self.by(reports, "bucket").applyInArrow(_aggregate_key_reports, schema),
            "shared-keys",
        )

    def visit(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and its rows of `messages`, cogrouped on `block`."""
        cogrouped = self.by(self._rows.drop("rest"), "block").cogroup(
            self.by(messages, "block")
        )
        return cogrouped.applyInArrow(
            lambda rows, msgs: func(_load_block(rows)[0], msgs), schema
        )

    def rewrite(
        self,
        messages: DataFrame,
        func: Callable[[Texts, pa.Table], tuple[Texts, Columns]],
        schema: str,
    ) -> DataFrame:
        """Return all documents with the rewritten text and extra columns produced by `func`.

        Positions in a `Block` are also valid for these texts, because null ids sort last.
        """

        def rewrite_block(rows: pa.Table, msgs: pa.Table) -> pa.Table:
            rows = _load_block(rows)[1]
            new_texts, columns = func(Texts.of(rows["text"]), msgs)
            text = pc.if_else(
                rows["text"].is_valid(), new_texts.to_arrow().cast("binary"), None
            )
            return pa.table({"rest": rows["rest"], **columns, "text": text})

        extra_schema = StructType.fromDDL(schema)
        output_schema = StructType([self._rows.schema["rest"], *extra_schema]).add(
            "text", "binary"
        )
        cogrouped = self.by(self._rows, "block").cogroup(self.by(messages, "block"))
        text = col("text").cast(self._schema[self._text_col].dataType)
        doc_cols = [
            (text if name == self._text_col else col("rest")[name]).alias(name)
            for name in self._schema.names
            if name.lower() not in extra_schema.names
        ]
        return cogrouped.applyInArrow(rewrite_block, output_schema).select(
            *doc_cols, *extra_schema.names
        )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each 64-bit key to a bucket using its upper 32 bits."""
    return ((keys >> 32) * num_buckets >> 32).astype(np.min_scalar_type(num_buckets))


def lookup_shared_keys(
    keys: np.ndarray, messages: pa.Table, num_buckets: int
) -> SharedKeyStats:
    """Look up a block's keys in its messages from `Blocks.shared_keys`."""
    senders = unpack_senders(messages, "bucket", "key", np.uint32)
    shared_keys, rows = np.unique(
        senders << 32 | unpack_field(messages, "key", np.uint32), return_index=True
    )
    lookup_keys = assign_buckets(keys, num_buckets).astype(
        np.int64
    ) << 32 | keys.astype(np.uint32)
    indices = np.append(rows, -1)[pd.Index(shared_keys).get_indexer(lookup_keys)]
    return SharedKeyStats(
        np.append(unpack_field(messages, "uses", np.float32), np.float32(0))[indices],
        np.append(unpack_field(messages, "first_id", np.int64), np.iinfo(np.int64).max)[
            indices
        ],
    )


def pack_messages(
    dest_col: str, dest_ids: np.ndarray, fields: dict[str, np.ndarray | Texts]
) -> pa.Table:
    """Pack records into one row per destination, concatenating each field into a binary value."""
    order = np.argsort(dest_ids, kind="stable")
    offsets = run_offsets(dest_ids[order])
    columns = {dest_col: dest_ids[order[offsets[:-1]]].astype(np.int64)}
    for field, values in fields.items():
        values = values.take(order)
        if isinstance(values, Texts):
            packed = Texts(values.data, values.offsets[offsets])
        else:
            packed = Texts(values.view(np.uint8), offsets * values.itemsize)
        columns[field] = packed.to_arrow().cast("binary")
    return pa.table(columns)


def unpack_field(messages: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one field of the messages into a flat array covering all their records."""
    return Texts.of(messages[field]).data.view(dtype)


def unpack_senders(
    messages: pa.Table, sender_col: str, field: str, dtype: type
) -> np.ndarray:
    """Repeat each message's `sender_col` value once per record in that message."""
    record_counts = Texts.of(messages[field]).sizes // np.dtype(dtype).itemsize
    return np.repeat(messages[sender_col].to_numpy(), record_counts)


def _load_block(rows: pa.Table) -> tuple[Block, pa.Table]:
    """Sort a block's rows deterministically, and return the `Block` and the sorted rows."""
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    with_id = rows.slice(0, rows.num_rows - rows["id"].null_count)
    return (
        Block(
            rows["block"][0].as_py(),
            with_id["id"].to_numpy(),
            Texts.of(with_id["text"]),
        ),
        rows,
    )


def _min_by_group(codes: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    minima = np.full(num_groups, np.iinfo(np.int64).max)
    np.minimum.at(minima, codes, values)
    return minima


def _aggregate_key_reports(reports: pa.Table) -> pa.Table:
    keys = unpack_field(reports, "key", np.uint32)
    ids = unpack_field(reports, "first_id", np.int64)
    codes, unique_keys = pd.factorize(keys)
    counts = np.bincount(codes, unpack_field(reports, "uses", np.float32)).astype(
        np.float32
    )
    shared = np.flatnonzero(counts[codes] > 1)
    fields = {
        "key": keys[shared],
        "uses": counts[codes[shared]],
        "first_id": _min_by_group(codes[shared], ids[shared], len(unique_keys))[
            codes[shared]
        ],
    }
    packed = pack_messages(
        "block", unpack_senders(reports, "block", "key", np.uint32)[shared], fields
    )
    return packed.append_column(
        "bucket", pa.repeat(reports["bucket"][0], packed.num_rows)
    )
