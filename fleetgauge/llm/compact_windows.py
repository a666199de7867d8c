"""Find near-duplicate passages in spans of shingles (based on Peng, Wang and Deng, 2023).

A span has about as many passages as shingles, but few distinct min-hashes. In the Cartesian tree
over its hashed shingles, all passages that contain a node and lie within its subtree have that node
as their min-hash. Such a group is a compact window, which represents its passages in one entry.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fleetgauge.llm.arrays import (
    GOLDEN_GAMMA,
    merge_spans,
    splitmix64,
    sizes_to_offsets,
    sequence_indices_at,
    concat_ranges,
    run_start_mask,
    iter_batch_slices,
    segmented_sum,
)

_COLLISION_BATCH_SIZE = 1 << 14
_VERIFY_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity threshold and MinHash search parameters for passage deduplication.

    Attributes:
        words: Passage length in words. A longer duplicate is detected as a run of passages.
        shingle_words: Number of words per shingle.
        min_percent: Minimum Jaccard similarity of the two shingle multisets, in percent.
        hashes: Number of min-hashes in a passage's signature.
        min_agreeing: Number of min-hashes that must match for a pair to be verified. With the
            defaults, recall is 99.3% for pairs at the threshold and 100% for exact duplicates.
    """

    words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 10
    min_agreeing: int = 5

    @property
    def shingles(self) -> int:
        """Number of shingles per passage."""
        return self.words - self.shingle_words + 1

    @property
    def min_common(self) -> int:
        """Minimum number of shingles that two passages must share to be near-duplicates."""
        return math.ceil(
            2 * self.shingles * self.min_percent / (100 + self.min_percent)
        )


class ShingleSpans(NamedTuple):
    """Spans of shingles from the documents in `ids`, each at least one passage long.

    `uses` is each shingle's corpus frequency, or 0 if no earlier document contains it.
    """

    ids: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    uses: np.ndarray

    def passages(
        self, length: int, selected: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the start positions of all passages in the selected spans."""
        return concat_ranges(
            self.offsets[:-1][selected], np.diff(self.offsets)[selected] - length + 1
        )


def build_compact_windows(
    values: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Group all runs of `length` values by the position of their leftmost minimum.

    Builds each sequence's Cartesian tree top-down, level by level, pruning subtrees too small for
    a run. Tied minima form a chain of right children, which is processed in one step.

    Returns the rows `centre`, `first` and `end`, sorted by `centre`: runs that start in
    [first, end) have their minimum at `centre`.
    """
    lefts = offsets[:-1]
    rights = offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_long_enough := rights - lefts >= length).any():
        lefts = lefts[is_long_enough]
        rights = rights[is_long_enough]
        positions = concat_ranges(lefts, rights - lefts)
        bounds = sizes_to_offsets(rights - lefts)
        subtree_values = values[positions]
        minima = np.minimum.reduceat(subtree_values, bounds[:-1])
        min_indices = np.flatnonzero(
            subtree_values == np.repeat(minima, rights - lefts)
        )
        centres = positions[min_indices]
        subtree_ids = sequence_indices_at(bounds, min_indices)
        is_root = run_start_mask(subtree_ids)
        subtree_starts = np.where(is_root, lefts[subtree_ids], np.roll(centres, 1) + 1)
        firsts = np.maximum(subtree_starts, centres - length + 1)
        ends = np.minimum(centres, rights[subtree_ids] - length) + 1
        levels.append(np.stack([centres, firsts, ends])[:, firsts < ends])
        lefts = np.append(subtree_starts, centres[np.roll(is_root, -1)] + 1)
        rights = np.append(centres, rights)
    windows = np.concatenate(levels, axis=1)
    return windows[:, np.argsort(windows[0])]


def count_flags_per_passage(
    flags: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Count the flagged shingles in each of the passages at `starts`."""
    prefix_sums = sizes_to_offsets(flags)
    return prefix_sums[starts + length] - prefix_sums[starts]


class WindowIndex:
    """An index of compact windows for all hash functions, built from spans sorted by id."""

    def __init__(self, spans: ShingleSpans, config: PassageDedupConfig):
        self._stretches, self._rule = spans, config
        starts = spans.passages(config.shingles)
        num_windows = 0
        self._window_of = np.zeros((len(spans.shingles), config.hashes), np.int32)
        all_windows, keys = [], []
        for hash_idx in range(config.hashes):
            hashes = splitmix64(spans.shingles, hash_idx)
            centres, firsts, ends = windows = build_compact_windows(
                hashes, spans.offsets, config.shingles
            )
            window_ids = num_windows + np.arange(len(centres))
            self._window_of[starts, hash_idx] = np.repeat(window_ids, ends - firsts)
            all_windows.append(windows)
            keys.append(hashes[centres])
            num_windows += len(centres)
        self._centres, self._firsts, self._ends = np.concatenate(all_windows, axis=1)
        self._keys = splitmix64(np.concatenate(keys)).view(np.int64)
        self._owners = sequence_indices_at(spans.offsets, self._centres)
        self._uses = spans.uses[self._centres].astype(np.int64)
        self._signatures = self._keys.astype(np.uint16)[self._window_of]
        self._powers = np.full(len(spans.shingles), GOLDEN_GAMMA, np.uint64).cumprod()
        self._totals = np.append(np.uint64(0), np.cumsum(spans.shingles * self._powers))

    def _probes(self, starts: np.ndarray) -> np.ndarray:
        """Return a row of probe windows per passage; any earlier match collides with one of them.

        This is prefix filtering: since `min_agreeing` hashes must match, the `min_agreeing - 1`
        most frequent can be skipped. Windows whose centre is in no earlier document are set to -1.
        """
        windows = self._window_of[starts]
        ranked = np.sort(self._uses[windows] << 32 | windows, axis=1)
        rarest = ranked[:, : self._rule.hashes - self._rule.min_agreeing + 1]
        return np.where(rarest >> 32 > 0, rarest & 0xFFFFFFFF, -1)

    def match(self, starts: np.ndarray, is_source: np.ndarray) -> np.ndarray:
        """Find a near-duplicate of each passage in an earlier document, or -1 if there is none.

        Only spans flagged in `is_source` are searched. Earlier windows with a probe's key are
        checked in rounds of doubling size, and a passage's search ends at its first verified match.
        """
        postings, lows, counts = self._earlier_holders(is_source[self._owners])
        matches = np.full(len(self._window_of), -1)
        num_checked = 0
        is_unmatched = np.zeros(len(matches), bool)
        is_unmatched[starts] = True
        pending, probes = starts, self._probes(starts)
        while True:
            is_probed = np.zeros(len(counts) + 1, bool)
            is_probed[probes] = True
            active = np.flatnonzero(is_probed[:-1] & (counts > num_checked))
            if not len(active):
                return matches[starts]
            active = active[np.argsort(self._centres[active])]
            round_sizes = np.minimum(counts[active] - num_checked, num_checked + 1)
            for batch in iter_batch_slices(round_sizes, _COLLISION_BATCH_SIZE):
                candidates = postings[
                    concat_ranges(lows[active[batch]] + num_checked, round_sizes[batch])
                ]
                queries, sources = self._join(
                    np.repeat(active[batch], round_sizes[batch]),
                    candidates,
                    is_unmatched,
                )
                is_similar = self._verify(queries, sources)
                matches[queries[is_similar]], is_unmatched[queries[is_similar]] = (
                    sources[is_similar],
                    False,
                )
            pending, probes = (
                pending[is_unmatched[pending]],
                probes[is_unmatched[pending]],
            )
            num_checked = 2 * num_checked + 1

    def _fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute position-independent rolling hashes of shingle ranges."""
        return (self._totals[ends] - self._totals[starts]) * self._powers[-1 - starts]

    def _earlier_holders(
        self, is_source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build posting lists of source windows, sorted by key and document id.

        Also returns, for each window, the offset and count of its key's postings from earlier
        documents. Windows with identical passages are deduplicated, keeping the earliest.
        """
        fingerprints = self._fingerprints(
            self._firsts, self._ends + self._rule.shingles - 1
        )
        sources = np.flatnonzero(is_source)
        is_indexed = np.zeros(len(self._keys), bool)
        _, earliest = np.unique(
            (fingerprints.view(np.int64) ^ self._keys)[sources], return_index=True
        )
        is_indexed[sources[earliest]] = True

        order = np.argsort(self._keys, kind="stable")
        posting_offsets = sizes_to_offsets(is_indexed[order])[:-1]
        lows, highs = np.empty((2, len(order)), np.int64)
        keys = self._keys[order]
        ids = self._stretches.ids[self._owners[order]]
        lows[order] = np.maximum.accumulate(posting_offsets * run_start_mask(keys))
        highs[order] = np.maximum.accumulate(
            posting_offsets * run_start_mask(keys, ids)
        )
        return order[is_indexed[order]], lows, highs - lows

    def _join(
        self, probes: np.ndarray, candidates: np.ndarray, is_unmatched: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect the intervals of colliding windows, aligned on their centres.

        Returns the passage pairs with at least `min_agreeing` matching hashes.
        """
        shifts = self._centres[candidates] - self._centres[probes]
        stride = len(is_unmatched) + 1
        firsts = (
            np.maximum(self._firsts[probes], self._firsts[candidates] - shifts)
            + shifts * stride
        )
        ends = (
            np.minimum(self._ends[probes], self._ends[candidates] - shifts)
            + shifts * stride
        )
        firsts, ends = merge_spans(firsts[firsts < ends], ends[firsts < ends])
        shifts, starts = np.divmod(firsts, stride)
        queries = concat_ranges(starts, ends - firsts)
        queries, sources = (
            queries[is_unmatched[queries]],
            (queries + np.repeat(shifts, ends - firsts))[is_unmatched[queries]],
        )
        hash_matches = self._signatures.take(queries, axis=0) == self._signatures.take(
            sources, axis=0
        )
        meets_threshold = hash_matches.sum(axis=1) >= self._rule.min_agreeing
        return queries[meets_threshold], sources[meets_threshold]

    def _verify(self, queries: np.ndarray, sources: np.ndarray) -> np.ndarray:
        length = self._rule.shingles
        is_similar = np.equal(
            *(self._fingerprints(side, side + length) for side in (queries, sources))
        )
        passages = np.lib.stride_tricks.sliding_window_view(
            self._stretches.shingles, length
        )
        inexact_pairs = np.flatnonzero(~is_similar)
        for start in range(0, len(inexact_pairs), _VERIFY_BATCH_SIZE):
            pairs = inexact_pairs[start : start + _VERIFY_BATCH_SIZE]
            num_common = _count_common_hashes(
                passages[queries[pairs]], passages[sources[pairs]]
            )
            is_similar[pairs] = num_common >= self._rule.min_common
        return is_similar


def _count_common_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each row pair's multiset intersection size. The lowest hash bit marks the side."""
    width = 2 * left.shape[1]
    merged = np.sort(np.hstack([left >> 1 << 1, right | 1]), axis=1).ravel()
    is_run_start = run_start_mask(merged >> 1)
    is_run_start[::width] = True
    run_offsets = np.append(np.flatnonzero(is_run_start), len(merged))
    right_counts = np.diff(sizes_to_offsets((merged & 1).view(np.int64))[run_offsets])
    row_offsets = np.searchsorted(run_offsets, np.arange(len(left) + 1) * width)
    return segmented_sum(
        np.minimum(right_counts, np.diff(run_offsets) - right_counts), row_offsets
    )
