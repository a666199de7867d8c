"""SuperMinHash signatures (Ertl, 2017) and LSH banding."""

import numpy as np

from fleetgauge.llm.arrays import GOLDEN_GAMMA, splitmix64, sequence_indices

_FRACTION_BITS = 48


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of length `size` for each set of 64-bit hashes.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.
    Each element assigns ranks 0, 1, ... to the slots using its own random permutation and adds a
    random fraction to each rank. Each slot keeps the minimum. A single element therefore rarely
    supplies the minimum for many slots, which reduces variance.

    Each iteration assigns one rank for all elements using one Fisher-Yates shuffle step. A set
    exits early once all its slots are filled, since a higher rank cannot lower the minimum.
    """
    unfilled = np.iinfo(np.int64).max
    signatures = np.full((len(offsets) - 1, size), unfilled)
    set_ids = sequence_indices(offsets)
    rows = np.arange(len(elements))
    permutations = None
    for rank in range(size):
        random_bits = splitmix64(elements, rank)
        swap_idx = rank + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        slots = swap_idx if permutations is None else permutations[rows, swap_idx]
        fractions = (random_bits * GOLDEN_GAMMA >> 64 - _FRACTION_BITS).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * size + slots,
            rank << _FRACTION_BITS | fractions,
        )

        is_incomplete = np.zeros(len(signatures), bool)
        is_incomplete[set_ids] = True
        is_incomplete[is_incomplete] = signatures[is_incomplete].max(axis=1) == unfilled
        active = np.flatnonzero(is_incomplete[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        rows = rows[active]
        swap_idx = swap_idx[active]
        if permutations is None:
            rows = np.arange(len(active))
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), (len(rows), 1)
            )
        permutations[rows, swap_idx] = permutations[rows, rank]
    return signatures


def choose_band_width(similarity: float, size: int, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate <= `miss_rate` at `similarity`.

    Falls back to 1 if no width qualifies.
    """
    widths = range(1, size + 1)
    return max(
        (w for w in widths if (1 - similarity**w) ** (size // w) <= miss_rate),
        default=1,
    )


def compute_band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each band of `width` signature slots, together with its band index, into an LSH key."""
    num_bands = signatures.shape[1] // width
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for slot in range(width):
        keys = splitmix64(keys) ^ signatures[:, slot : num_bands * width : width].view(
            np.uint64
        )
    return splitmix64(keys).view(np.int64)
