"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from collections.abc import Iterator

import numpy as np

# An odd 64-bit multiplier: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Mask n selects the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixer. Each seed yields different output."""
    values = values + (seed + 1) * GOLDEN_GAMMA % 2**64
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each sliding 8-byte window as a uint64, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sequence_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Like `sequence_indices`, but only for the elements at `positions`."""
    return np.searchsorted(offsets, positions, "right") - 1


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each sequence. Empty sequences sum to 0."""
    totals = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return totals


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` over all pairs."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of rows that are equal in all columns."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def split_spans(
    starts: np.ndarray, ends: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split spans into chunks of `chunk_size` elements. A span's last chunk may be shorter."""
    chunk_counts = -((starts - ends) // chunk_size)
    chunk_starts = np.repeat(starts, chunk_counts) + chunk_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return chunk_starts, np.minimum(
        chunk_starts + chunk_size, np.repeat(ends, chunk_counts)
    )


def iter_batch_slices(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `max_batch_size`. Oversized items get their own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(sequence_indices_at(offsets, offsets[start] + max_batch_size)),
        )
        yield slice(start, end)
        start = end
