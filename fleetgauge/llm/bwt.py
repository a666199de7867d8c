"""Build Burrows-Wheeler transforms (BWTs) of string collections; merge by interleave refinement.

The merge follows Holt and McMillan (2014), and also computes the longest common prefix (LCP) array
as in Egidi and Manzini (2017). It reads only the BWTs, and never compares or sorts suffixes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fleetgauge.llm.arrays import (
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    sizes_to_offsets,
    run_start_mask,
)
from fleetgauge.llm.texts import Texts

# Each string ends with its own terminator. Terminators sort before all bytes, in string order.
TERMINATOR = -1

_KEY_BYTES = 7


class BurrowsWheelerTransform(NamedTuple):
    """The BWT of a string collection: one row per suffix, including empty ones, in sorted order.

    Attributes:
        symbols: The byte preceding each row's suffix, or `TERMINATOR`.
        rows: The inverse suffix array. The row for byte b of string s is at `offsets[s] + s + b`.
    """

    symbols: np.ndarray
    rows: np.ndarray


class MergedTransforms(NamedTuple):
    """The interleaving of several BWTs, with rows numbered consecutively across all inputs.

    Attributes:
        places: The rank of each row in the merged order.
        common: The LCP array: at each rank, the prefix length shared with the previous suffix.
    """

    places: np.ndarray
    common: np.ndarray


def transform(strings: Texts) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    text = np.insert(strings.data.astype(np.int16), strings.offsets[1:], TERMINATOR)
    terminators = strings.offsets[1:] + np.arange(len(strings.sizes))
    ends = np.repeat(terminators, strings.sizes + 1)
    slots = np.arange(len(text))

    prefix_lens = np.minimum(ends - slots, _KEY_BYTES)
    prefixes = (
        sliding_uint64_view(text.astype(np.uint8))[:-1] & LOW_BYTE_MASKS[prefix_lens]
    ).byteswap()
    keys = (prefixes >> 4).view(np.int64) | prefix_lens | 1 << 62
    keys[terminators] = np.arange(len(terminators))

    ranks = np.empty_like(slots)
    suffixes = slots
    step = _KEY_BYTES
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        suffixes, slots = suffixes[tied], slots[tied]
        keys = (
            ranks[suffixes] * len(text)
            + ranks[np.minimum(suffixes + step, ends[suffixes])]
        )
        step *= 2

    symbols = np.empty_like(text)
    symbols[ranks] = np.roll(text, 1)
    return BurrowsWheelerTransform(symbols, ranks)


def merge(shards: Sequence[np.ndarray], depth: int) -> MergedTransforms:
    """Merge BWTs, given as symbol arrays, ordering suffixes by their first `depth` bytes.

    Given rows sorted by h bytes, applying the LF mapping and stably bucketing by the prepended byte
    sorts them by h + 1 bytes. Adjacent rows that first split in that pass have an LCP of exactly h.
    A row in a singleton interval has its final rank and leaves the active set, so later passes
    process only repeated text. LCP values are capped at `depth`.
    """
    symbols = np.concatenate(shards)
    offsets = sizes_to_offsets([len(shard) for shard in shards])
    lf = np.concatenate(
        [_compute_lf_mapping(shard, offset) for shard, offset in zip(shards, offsets)]
    )
    is_empty = np.ones(len(symbols), bool)
    is_empty[lf[lf >= 0]] = False
    empty_rows = np.flatnonzero(is_empty)

    rows = np.append(empty_rows, np.flatnonzero(~is_empty))
    ranks = np.empty(len(rows), np.int32)
    lcp = np.full(len(rows), depth, np.int32)
    ranks[rows], lcp[: len(empty_rows)] = np.arange(len(rows)), 0
    intervals = np.zeros(len(rows), np.int32)
    symbol_bytes = symbols.astype(np.uint8)
    active = np.flatnonzero(lf[rows] >= 0)
    for prefix_len in range(depth):
        prev_bytes = symbol_bytes[rows[active]]
        order = np.argsort(prev_bytes, kind="stable")
        active = active[order]
        rows = lf[rows[active]]
        is_boundary = run_start_mask(prev_bytes[order], intervals[active])
        slots = np.sort(ranks[rows])
        ranks[rows] = slots
        was_boundary = lcp.take(slots) < prefix_len
        lcp[slots[is_boundary & ~was_boundary]] = prefix_len

        intervals = np.cumsum(is_boundary, dtype=np.int32)
        is_final = was_boundary & np.append(was_boundary[1:], True)
        if not prefix_len:
            # The first pass splits the empty suffixes. Add them back to propagate those boundaries.
            rows = np.append(empty_rows, rows)
            intervals = np.append(
                np.arange(-len(empty_rows), 0, dtype=np.int32), intervals
            )
            is_final = np.append(np.zeros(len(empty_rows), bool), is_final)
        active = np.flatnonzero(~is_final & (lf[rows] >= 0))
        if not len(active):
            break
    return MergedTransforms(ranks, lcp)


def _compute_lf_mapping(symbols: np.ndarray, offset: int) -> np.ndarray:
    """Map each row to the row of the suffix starting one byte earlier, or -1 if there is none."""
    lf = np.empty(len(symbols), np.int64)
    lf[np.argsort(symbols, kind="stable")] = np.arange(offset, offset + len(symbols))
    lf[symbols == TERMINATOR] = -1
    return lf
