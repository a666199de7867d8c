"""An array-backed vocabulary trie that supports vectorized traversal."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from fleetgauge.llm.arrays import sizes_to_offsets, run_offsets

ROOT, NOWHERE = 0, -1

# Maximum word length for vectorized traversal. Longer words would stall the rest of the batch.
LOCKSTEP_BYTES = 256


class Trie(NamedTuple):
    """A trie with transitions at `base[node] + symbol`, valid only if `owner[slot] == node`."""

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    def children(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the child for each node and symbol pair, or `NOWHERE` if there is none."""
        slots = self.base[nodes] + symbols
        return np.where(self.owner[slots] == nodes, self.target[slots], NOWHERE)

    def child(self, node: int, symbol: int) -> int:
        """Return a single node's child for `symbol`, or `NOWHERE` if there is none."""
        slot = self.base.item(node) + symbol
        return self.target.item(slot) if self.owner.item(slot) == node else NOWHERE


def build_trie(keys: Iterable[str], alphabet_size: int) -> tuple[Trie, dict[str, int]]:
    """Build a trie from keys whose code points are below `alphabet_size`.

    Also returns a mapping from each key prefix to its node, ordered by increasing prefix length.
    """
    prefixes = sorted(
        sorted({key[:end] for key in keys for end in range(len(key) + 1)}), key=len
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]])
    symbols = np.array([ord(prefix[-1]) for prefix in prefixes[1:]])

    sibling_offsets = run_offsets(parents)
    min_symbols = symbols[sibling_offsets[:-1]]
    max_symbols = symbols[sibling_offsets[1:] - 1]
    row_offsets = sizes_to_offsets(max_symbols - min_symbols + 1) + alphabet_size
    base = np.zeros(len(nodes), np.int64)
    base[parents[sibling_offsets[:-1]]] = row_offsets[:-1] - min_symbols
    owner, target = np.full((2, row_offsets[-1] + alphabet_size), NOWHERE, np.int32)
    owner[base[parents] + symbols] = parents
    target[base[parents] + symbols] = np.arange(1, len(nodes))
    return Trie(base, owner, target), nodes
