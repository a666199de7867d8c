"""Remove long substrings that occur in an earlier document, by merging Burrows-Wheeler transforms.

A single transform of the whole corpus would shuffle all of its bytes on every merge pass. Instead,
the corpus is first partitioned by content so that equal substrings are colocated:

1. Each window of `min_bytes` has an anchor (minimizer): the minimum hash of the k-grams inside it.
   Equal windows have equal anchors. Adjacent windows usually do too, and form a segment.
2. Segments whose anchor occurs in multiple documents are shuffled to that anchor's bucket.
3. Each bucket splits its distinct segments into shards by document, transforms each shard, and
   merges the transforms. An interval of rows with a common prefix of `min_bytes` is a duplicate
   substring. All its occurrences are removed except those in the document with the smallest id.

A hot anchor is salted across several partitions. The first occurrence within a partition may still
be a duplicate, so these few windows go through step 3 again, with their own hashes as anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    split_spans,
    sliding_uint64_view,
    splitmix64,
    sizes_to_offsets,
    sequence_indices_at,
    concat_ranges,
    run_offsets,
    iter_batch_slices,
    segmented_sum,
)
from fleetgauge.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    assign_buckets,
    lookup_shared_keys,
    pack_messages,
    unpack_field,
)
from fleetgauge.llm.bwt import merge, transform
from fleetgauge.llm.frames import Columns, stage
from fleetgauge.llm.texts import Texts, merge_spans_by_text, group_spans_by_text

# These three sizes keep each step's arrays in the CPU cache.
_SCAN_BYTES = 1 << 15
_SHARD_BYTES = 1 << 14
_MERGE_BYTES = 1 << 16

# Length of the k-grams hashed to select an anchor, as a fraction of the window length.
_ANCHOR_SHARE = 0.48

_SEGMENT_FIELDS = {
    "anchors": np.uint32,
    "ids": np.int64,
    "blocks": np.uint32,
    "starts": np.uint32,
    "is_part": np.bool_,
}
_MESSAGE_FIELDS = ", ".join(
    f"{name} binary" for name in (*_SEGMENT_FIELDS, "sizes", "texts")
)


class Segments(NamedTuple):
    """Runs of windows, each with its document id, block and start offset within that block."""

    anchors: np.ndarray
    ids: np.ndarray
    blocks: np.ndarray
    starts: np.ndarray
    is_part: np.ndarray
    texts: Texts

    @classmethod
    def received(cls, messages: pa.Table) -> "Segments":
        texts = Texts(
            unpack_field(messages, "texts", np.uint8),
            sizes_to_offsets(unpack_field(messages, "sizes", np.uint16)),
        )
        return cls(
            *(
                unpack_field(messages, name, dtype)
                for name, dtype in _SEGMENT_FIELDS.items()
            ),
            texts,
        )

    def sent(self, num_buckets: int) -> pa.Table:
        fields = {
            name: getattr(self, name).astype(dtype)
            for name, dtype in _SEGMENT_FIELDS.items()
        }
        fields |= {"sizes": self.texts.sizes.astype(np.uint16), "texts": self.texts}
        return pack_messages(
            "bucket", assign_buckets(self.anchors, num_buckets), fields
        )


def remove_repeated_strings(
    documents: DataFrame,
    min_bytes: int = 50,
    hot_anchor_uses: int = 4096,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of `min_bytes` that also occurs in a document with a smaller id.

    The result is exact: hashes are used only for partitioning. Substrings are compared against the
    original input, may overlap and never cross documents. A binary column is deduplicated at byte
    level. In a string column, partially covered characters are kept so the text stays valid UTF-8.

    Returns every row with its deduplicated text and a `removed` column: the `start` and `end` of
    each removed byte range. A null text stays null. Rows with a null id are excluded from matching,
    and rows that share an id are not deduplicated against each other. Other columns pass through,
    unless one is named `removed`.

    Args:
        min_bytes: Minimum length of a duplicate substring, from 1 to 30,000.
        hot_anchor_uses: Anchors with more segments than this are salted. Does not affect the result.
        block_bytes: Number of bytes of text that a task scans at once. Does not affect the result.
    """
    if not 1 <= min_bytes <= 30_000:
        raise ValueError("min_bytes must be from 1 to 30,000")
    blocks = Blocks(documents, id_col, text_col, block_bytes)
    num_buckets = blocks.buckets

    def extract_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        starts, _, anchors = _segment_by_anchor(block.texts, min_bytes)
        return anchors, block.ids[sequence_indices_at(block.texts.offsets, starts)]

    def emit_shared_segments(block: Block, key_stats: pa.Table) -> pa.Table:
        return _find_shared_segments(
            block, key_stats, num_buckets, min_bytes, hot_anchor_uses
        ).sent(num_buckets)

    def resolve_bucket(messages: pa.Table) -> pa.Table:
        removals, unresolved = _resolve_segments(Segments.received(messages), min_bytes)
        return pa.concat_tables(
            [unresolved.sent(num_buckets), removals], promote_options="default"
        )

    def run_dedup_pass(messages: DataFrame) -> DataFrame:
        schema = f"bucket long, {_MESSAGE_FIELDS}, block long"
        return blocks.by(messages, "bucket").applyInArrow(resolve_bucket, schema)

    shared_keys = blocks.shared_keys(extract_anchors)
    segments = blocks.visit(
        shared_keys, emit_shared_segments, f"bucket long, {_MESSAGE_FIELDS}"
    )
    first_pass = stage(run_dedup_pass(segments), "cuts")
    both_passes = first_pass.union(
        run_dedup_pass(first_pass.filter("bucket is not null"))
    )
    removals = both_passes.filter("block is not null").select(
        "block", "starts", "sizes"
    )
    is_binary = dict(documents.dtypes)[text_col] == "binary"

    def remove_duplicates(texts: Texts, messages: pa.Table) -> tuple[Texts, Columns]:
        starts = unpack_field(messages, "starts", np.uint32).astype(np.int64)
        ends = starts + unpack_field(messages, "sizes", np.uint16)
        starts, ends = merge_spans_by_text(starts, ends, texts.offsets)
        if not is_binary:
            starts, ends = _align_to_char_boundaries(texts, starts, ends)
        return texts.without(starts, ends), {
            "removed": group_spans_by_text(starts, ends, texts.offsets)
        }

    return blocks.rewrite(
        removals, remove_duplicates, "removed array<struct<start: long, end: long>>"
    )


def min_id_per_window(strings: Texts, ids: np.ndarray, width: int) -> np.ndarray:
    """For each window of each string, return the minimum id of the strings that contain it."""
    string_indices = np.arange(len(ids))
    shard_slices = iter_batch_slices(strings.sizes, _SHARD_BYTES)
    shards = [
        transform(strings.take(string_indices[shard_slice]))
        for shard_slice in shard_slices
    ]
    merged = merge([shard.symbols for shard in shards], width)
    shard_offsets = sizes_to_offsets([len(shard.rows) for shard in shards])
    rows = np.concatenate(
        [shard.rows + offset for shard, offset in zip(shards, shard_offsets)]
    )

    window_counts = strings.sizes - width + 1
    merged_rows = merged.places[
        rows[concat_ranges(strings.offsets[:-1] + string_indices, window_counts)]
    ]
    intervals = np.cumsum(merged.common < width)[merged_rows]
    min_ids = np.full(len(rows) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, intervals, np.repeat(ids, window_counts))
    return min_ids[intervals]


def _hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` bytes."""
    uint64_values = sliding_uint64_view(data).copy()
    num_windows = max(0, len(data) - width + 1)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(0, width, 8):
        hashes ^= (
            uint64_values[offset : offset + num_windows]
            & LOW_BYTE_MASKS[min(width - offset, 8)]
        )
        hashes ^= hashes >> 29
        hashes *= GOLDEN_GAMMA
    return hashes


def _segment_by_anchor(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs that share an anchor, and return their starts, window counts and anchors."""
    kgram_size = max(1, round(width * _ANCHOR_SHARE))
    kgrams_per_window = width - kgram_size + 1
    batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for scan_start in range(0, len(texts.data) - width + 1, _SCAN_BYTES):
        minimizers = _hash_windows(
            texts.data[scan_start : scan_start + _SCAN_BYTES + width - 1], kgram_size
        )
        span = 1
        while step := min(span, kgrams_per_window - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        first, end = np.searchsorted(
            texts.offsets, [scan_start, scan_start + len(minimizers)]
        )
        is_run_start[texts.offsets[first:end] - scan_start] = True
        starts = scan_start + np.flatnonzero(is_run_start)
        text_ends = texts.offsets[sequence_indices_at(texts.offsets, starts) + 1]
        ends = np.minimum(
            np.append(starts[1:], scan_start + len(minimizers)), text_ends - width + 1
        )
        starts, ends = split_spans(starts, np.maximum(starts, ends), kgrams_per_window)
        batches.append(
            (starts, ends - starts, splitmix64(minimizers[starts - scan_start]))
        )
    return tuple(np.concatenate(column) for column in zip(*batches))


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Texts:
    """Copy the given byte ranges, which may overlap."""
    chunks = [
        data[concat_ranges(starts[batch], sizes[batch])]
        for batch in iter_batch_slices(sizes, _MERGE_BYTES)
    ]
    return Texts(np.concatenate([data[:0], *chunks]), sizes_to_offsets(sizes))


def _find_shared_segments(
    block: Block,
    key_stats: pa.Table,
    num_buckets: int,
    width: int,
    hot_anchor_uses: int,
) -> Segments:
    starts, window_counts, anchors = _segment_by_anchor(block.texts, width)
    freqs = lookup_shared_keys(anchors, key_stats, num_buckets).uses
    starts, window_counts, anchors, freqs = (
        values[freqs > 0] for values in (starts, window_counts, anchors, freqs)
    )
    # Cap the salt count at the square root of the frequency, or the skew would move to the second pass.
    num_salts = np.ceil(np.minimum(freqs / hot_anchor_uses, np.sqrt(freqs))).astype(
        np.uint64
    )
    salts = splitmix64(starts.view(np.uint64), block.number) % num_salts
    return Segments(
        splitmix64(anchors + salts),
        block.ids[sequence_indices_at(block.texts.offsets, starts)],
        np.full(len(starts), block.number),
        starts,
        num_salts > 1,
        _extract_byte_ranges(block.texts.data, starts, window_counts + width - 1),
    )


def _iter_flagged_windows(
    segments: Segments, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of each window's segment index, offset within the segment and duplicate flag."""
    strings, string_indices = segments.texts.distinct()
    anchors = np.empty(len(strings.sizes), np.uint32)
    anchors[string_indices] = segments.anchors
    min_ids = np.full(len(anchors), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, string_indices, segments.ids)
    occurrences = np.argsort(string_indices)
    occurrence_offsets = sizes_to_offsets(np.bincount(string_indices))

    anchor_order = np.argsort(anchors)
    group_offsets = run_offsets(anchors[anchor_order])
    for group_slice in iter_batch_slices(
        segmented_sum(strings.sizes[anchor_order], group_offsets), _MERGE_BYTES
    ):
        selected = anchor_order[
            group_offsets[group_slice.start] : group_offsets[group_slice.stop]
        ]
        selected = selected[np.argsort(min_ids[selected])]
        batch = strings.take(selected)
        window_min_ids = min_id_per_window(batch, min_ids[selected], width)

        counts = occurrence_offsets[selected + 1] - occurrence_offsets[selected]
        window_counts = batch.sizes - width + 1
        rows = occurrences[concat_ranges(occurrence_offsets[selected], counts)]
        base_offsets = np.repeat(sizes_to_offsets(window_counts)[:-1], counts)
        window_counts = np.repeat(window_counts, counts)
        for row_slice in iter_batch_slices(window_counts, _MERGE_BYTES):
            segment_indices = np.repeat(rows[row_slice], window_counts[row_slice])
            window_indices = concat_ranges(
                base_offsets[row_slice], window_counts[row_slice]
            )
            window_offsets = window_indices - np.repeat(
                base_offsets[row_slice], window_counts[row_slice]
            )
            yield segment_indices, window_offsets, window_min_ids[
                window_indices
            ] < segments.ids[segment_indices]


def _resolve_segments(segments: Segments, width: int) -> tuple[pa.Table, Segments]:
    """Return per-block removal messages, and the windows that may also occur under another salt."""
    removals = [np.empty((3, 0), np.int64)]
    unresolved = [np.empty((2, 0), np.int64)]
    for segment_indices, window_offsets, is_duplicate in _iter_flagged_windows(
        segments, width
    ):
        is_unresolved = ~is_duplicate & segments.is_part[segment_indices]
        unresolved.append(
            [segment_indices[is_unresolved], window_offsets[is_unresolved]]
        )
        # All windows of a segment overlap, so its duplicates form a single range to remove.
        segment_indices = segment_indices[is_duplicate]
        window_offsets = window_offsets[is_duplicate]
        run_bounds = run_offsets(segment_indices)
        removals.append(
            [
                segment_indices[run_bounds[:-1]],
                window_offsets[run_bounds[:-1]],
                window_offsets[run_bounds[1:] - 1],
            ]
        )

    segment_indices, first_offsets, last_offsets = np.concatenate(removals, axis=1)
    fields = {
        "starts": (segments.starts[segment_indices] + first_offsets).astype(np.uint32),
        "sizes": (last_offsets - first_offsets + width).astype(np.uint16),
    }
    messages = pack_messages("block", segments.blocks[segment_indices], fields)

    segment_indices, window_offsets = np.concatenate(unresolved, axis=1)
    starts = segments.texts.offsets[segment_indices] + window_offsets
    windows = _extract_byte_ranges(
        segments.texts.data, starts, np.full(len(starts), width)
    )
    return messages, Segments(
        splitmix64(_hash_windows(windows.data, width)[::width]),
        segments.ids[segment_indices],
        segments.blocks[segment_indices],
        segments.starts[segment_indices] + window_offsets,
        np.zeros(len(segment_indices), bool),
        windows,
    )


def _align_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans so that neither end splits a UTF-8 character, which is at most four bytes."""
    is_continuation = np.pad(texts.data & 0xC0 == 0x80, (0, 1))
    is_continuation[texts.offsets] = False
    for _ in range(3):
        starts = starts + is_continuation[starts]
        ends = ends - is_continuation[ends]
    return starts[starts < ends], ends[starts < ends]
