"""Bin-pack tokenized documents into fixed-capacity training sequences with little unused space."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fleetgauge.llm.arrays import split_spans, sizes_to_offsets, sequence_indices_at
from fleetgauge.llm.bpe import ENCODING_BATCH_BYTES, WordBpe
from fleetgauge.llm.frames import Columns, stage, with_text_columns
from fleetgauge.llm.texts import Texts

DEFAULT_SEQUENCE_LENGTH = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = (
    "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer: WordBpe,
    end_id: int,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each whole text, append `end_id`, and split it only if it exceeds `capacity`.

    Returns one row per piece with the document's id, `piece` (0-based), `start` (token offset in
    the document), `length` and `ids` (little-endian uint32 token ids). Other columns are ignored.
    A null or empty text produces one piece containing only `end_id`. Rows with null or duplicate
    ids are processed like any other document.
    """

    def tokenize_batch(texts: Texts) -> Columns:
        encoded = tokenizer.encode(texts)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            _TOKEN_ID_DTYPE
        )
        offsets += np.arange(len(offsets))
        starts, ends = split_spans(offsets[:-1], offsets[1:], capacity)
        relative_starts = starts - offsets[sequence_indices_at(offsets, starts)]
        serialized_ids = Texts(
            token_ids.view(np.uint8),
            _TOKEN_ID_DTYPE.itemsize * np.append(starts, len(token_ids)),
        ).to_arrow()
        fields = {
            "piece": relative_starts // capacity,
            "start": relative_starts,
            "length": ends - starts,
        }
        pieces = pa.record_batch(fields | {"ids": serialized_ids}).to_struct_array()
        return {
            "pieces": pa.ListArray.from_arrays(np.searchsorted(starts, offsets), pieces)
        }

    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    pieces = with_text_columns(
        texts, "text", tokenize_batch, _PIECES_SCHEMA, ENCODING_BATCH_BYTES
    )
    return pieces.select(col("id").alias(id_col), inline_outer("pieces"))


def pack(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    shard_pieces: int = 50_000,
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset` using the minimum bin slack heuristic.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, regardless of length. Each
    shard is packed by one task, which reads only the lengths, and leaves about one sequence partly
    filled. Pieces of equal length are interchangeable and are assigned in stored order.

    Every row is assigned, including duplicates. Other columns pass through, unless replaced by an
    output column of the same name. If `length` is null or outside 1 to `capacity`, both output
    columns are null.
    """
    indexed_pieces = stage(
        pieces.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        ),
        "pieces",
    )
    lengths = indexed_pieces.select("row", "piece.length").filter(
        col("length").between(1, capacity)
    )
    n_shards = max(1, -(-lengths.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "ascending"), ("row", "ascending")])
        sequence_ids, offsets = _assign_bins(shard["length"].to_numpy(), capacity)
        sequence_ids = sequence_ids * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        lengths.withColumn("shard", pmod(xxhash64("row"), n_shards))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row long, sequence_id long, offset long")
    )
    added_cols = ("sequence_id", "offset")
    passthrough_cols = [
        col("piece")[c].alias(c) for c in pieces.columns if c.lower() not in added_cols
    ]
    return indexed_pieces.join(assignments, "row", "left").select(
        *passthrough_cols, *added_cols
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of `sequence_id`, token `ids` and piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select("sequence_id", concatenated_ids, "parts.length").toDF(
        "sequence_id", "ids", "lengths"
    )


def fill_bins(length_counts: Counter, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Consume `length_counts`, yielding each packing pattern (a list of lengths) and its bin count.

    Each bin starts with the longest remaining piece, which is the hardest to place later, and adds
    the combination that leaves the least slack. That pattern stays optimal until its pieces run out.
    """
    lengths = sorted(length_counts)
    while lengths:
        longest = lengths[-1]
        length_counts[longest] -= 1
        pattern = [
            longest,
            *solve_subset_sum(lengths, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        pattern_counts = Counter(pattern)
        n_bins = min(
            length_counts[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            length_counts[length] -= n_bins * count
            if not length_counts[length]:
                lengths.pop(bisect_right(lengths, length) - 1)
        yield pattern, n_bins


def solve_subset_sum(
    lengths: list[int], length_counts: Counter, capacity: int
) -> list[int]:
    """Select available lengths with the largest sum up to `capacity`. `lengths` must be sorted.

    Bit n of `slack_mask` is set if some combination leaves a slack of n. Long pieces are tried
    first and the search stops at an exact fit, which saves short pieces for filling later bins.
    """
    slack_mask, history = 1 << capacity, []
    for position in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[position]
        for _ in range(min(length_counts[length], capacity // length)):
            history.append((length, slack_mask))
            slack_mask |= slack_mask >> length
        if slack_mask & 1:
            break
    slack = (slack_mask & -slack_mask).bit_length() - 1
    selected = []
    for length, previous_mask in reversed(history):
        if not previous_mask >> slack & 1:
            selected.append(length)
            slack += length
    return selected


def _assign_bins(
    sorted_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin id and its offset within that bin."""
    lengths = []
    bin_ids = []
    offsets = []
    next_bin_id = 0
    for pattern, n_bins in fill_bins(Counter(sorted_lengths.tolist()), capacity):
        lengths.append(np.tile(pattern, n_bins))
        offsets.append(np.tile(sizes_to_offsets(pattern)[:-1], n_bins))
        bin_ids.append(
            np.repeat(np.arange(next_bin_id, next_bin_id + n_bins), len(pattern))
        )
        next_bin_id += n_bins
    order = np.argsort(np.concatenate(lengths), kind="stable")
    return np.concatenate(bin_ids)[order], np.concatenate(offsets)[order]
