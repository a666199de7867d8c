"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

Arcs are labelled with tokens, and the automaton accepts exactly the token sequences that the merges
can produce. Each word therefore has a unique path, which is its encoding.

All arcs with the same label lead to the same state, so states are identified by token id. The
transition table is a paged bitset with one bit per state and label. A copied state shares its
unchanged pages with the original.
"""

from collections.abc import Sequence

import numpy as np

from fleetgauge.llm.arrays import sizes_to_offsets
from fleetgauge.llm.texts import Texts
from fleetgauge.llm.trie import LOCKSTEP_BYTES, NOWHERE, ROOT, build_trie

# Token ids of a merge rule: (left, right, merged).
Merge = tuple[int, int, int]

# A state is a tuple of pages, each an integer bitmask covering `_PAGE` labels.
State = tuple[int, ...]
_PAGE_BITS = 9
_PAGE = 1 << _PAGE_BITS


class BpeAutomaton:
    """The automaton for a list of merges, with lookup tables for finding a word's path.

    Args:
        alphabet: The token id of byte b at index 2b (inside a word) and 2b + 1 (end of a word).
        merges: Merge rules in priority order. Each must create a new token from earlier ones.
    """

    def __init__(self, alphabet: Sequence[int], merges: Sequence[Merge]):
        vocab_size = max([*alphabet, *(merged for _, _, merged in merges)]) + 1
        labels, range_widths = _assign_labels(alphabet, merges, vocab_size)

        # Start with one state that accepts every byte. Each merge adds an arc for the merged token
        # to the right token's target state, and replaces the left token's target state with a copy
        # that has no arc for the right token or for any token later derived from it.
        targets = [(2**_PAGE - 1,) * (vocab_size // _PAGE + 1)] * vocab_size
        token_strings = {token: chr(symbol) for symbol, token in enumerate(alphabet)}
        for (left, right, merged), width in zip(merges, range_widths):
            page, bit = divmod(labels[right], _PAGE)
            if (
                left in token_strings
                and right in token_strings
                and targets[left][page] >> bit & 1
            ):
                token_strings[merged] = token_strings[left] + token_strings[right]
                targets[merged] = targets[right]
                targets[left] = _remove_arcs(
                    targets[left], labels[right], labels[right] + width
                )

        self._start = alphabet[1]
        self._labels = np.array(labels)
        self._tabulate(targets)
        self._index_spellings(token_strings, vocab_size, len(alphabet))

    def _tabulate(self, targets: list[State]) -> None:
        """Build the transition table, deduplicating states and pages."""
        states, pages = {}, {}
        rows = np.array([states.setdefault(state, len(states)) for state in targets])
        page_ids = (
            pages.setdefault(page, len(pages)) for state in states for page in state
        )
        self._rows, self._pages = rows * len(targets[0]), np.fromiter(
            page_ids, np.int32
        )
        bits = b"".join(page.to_bytes(_PAGE // 8, "little") for page in pages)
        self._bits = np.frombuffer(bits, np.uint8)

    def _index_spellings(
        self, token_strings: dict[int, str], vocab_size: int, num_symbols: int
    ) -> None:
        """Build the Aho-Corasick tables that list the tokens ending at a byte, longest first."""
        self._trie, nodes = build_trie(token_strings.values(), num_symbols)
        token_ids = {string: token for token, string in token_strings.items()}
        failure_links, longest = [ROOT], [NOWHERE]
        for prefix in list(nodes)[1:]:
            suffix = prefix[1:]
            while suffix not in nodes:
                suffix = suffix[1:]
            failure_links.append(nodes[suffix])
            longest.append(token_ids.get(prefix, longest[nodes[suffix]]))
        self._fallback, self._longest = np.array(failure_links), np.array(longest)
        self._length, self._shorter = np.zeros((2, vocab_size), np.int64)
        for token, string in token_strings.items():
            self._length[token] = len(string)
            self._shorter[token] = longest[failure_links[nodes[string]]]

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state (the previous token's id) has an arc for the given token."""
        labels = self._labels[tokens]
        pages = self._pages[self._rows[states] + (labels >> _PAGE_BITS)]
        bit_indices = pages * _PAGE + (labels & _PAGE - 1)
        return self._bits[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1

    def encode(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat array of token ids and per-word offsets.

        Each prefix of a word also has a unique path. Of the tokens ending at a byte, exactly one
        has an arc from the state reached before its first byte, so no backtracking is needed.
        """
        starts = words.offsets[:-1]
        ends = words.offsets[1:]
        symbols = words.data.astype(np.int16) * 2
        symbols[ends - 1] += 1
        # The state after each byte. A word's last token leads back to the start state.
        states = np.full(len(symbols), self._start, np.int32)
        is_token_end = np.zeros(len(symbols), bool)
        is_short = words.sizes <= LOCKSTEP_BYTES
        self._walk_together(
            symbols, starts[is_short], ends[is_short], states, is_token_end
        )
        for start, end in zip(starts[~is_short].tolist(), ends[~is_short].tolist()):
            self._walk_alone(symbols, start, end, states, is_token_end)
        return states[is_token_end], sizes_to_offsets(is_token_end)[words.offsets]

    def _walk_together(self, symbols, starts, ends, states, is_token_end) -> None:
        pos, nodes = starts, np.full(len(starts), ROOT)
        while len(pos):
            symbol = symbols[pos]
            next_nodes = self._trie.children(nodes, symbol)
            unmatched = np.flatnonzero(next_nodes == NOWHERE)
            while len(unmatched):
                nodes[unmatched] = self._fallback[nodes[unmatched]]
                next_nodes[unmatched] = self._trie.children(
                    nodes[unmatched], symbol[unmatched]
                )
                unmatched = unmatched[next_nodes[unmatched] == NOWHERE]
            pending, tokens = pos, self._longest[next_nodes]
            while len(pending):
                states[pending] = tokens
                is_rejected = ~self.has_arc(
                    states[pending - self._length[tokens]], tokens
                )
                pending = pending[is_rejected]
                tokens = self._shorter[tokens[is_rejected]]
            has_next = symbol & 1 == 0
            pos = pos[has_next] + 1
            nodes = next_nodes[has_next]
        pos = ends - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._length[states[pos]]
            pos, starts = pos[pos >= starts], starts[pos >= starts]

    def _walk_alone(self, symbols, start, end, states, is_token_end) -> None:
        node = ROOT
        for pos, symbol in enumerate(symbols[start:end].tolist(), start):
            while (next_node := self._trie.child(node, symbol)) == NOWHERE:
                node = self._fallback.item(node)
            node = next_node
            token = self._longest.item(next_node)
            while not self.has_arc(states.item(pos - self._length.item(token)), token):
                token = self._shorter.item(token)
            states[pos] = token
        pos = end - 1
        while pos >= start:
            is_token_end[pos] = True
            pos -= self._length.item(states.item(pos))


def _assign_labels(
    alphabet: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Label tokens in preorder: each is followed by the tokens that extend it, latest merge first.

    A merge's right token and all tokens later derived from it then form a contiguous range. Returns
    the label of each token, and the width of that range for each merge.
    """
    subtree_sizes = [1] * vocab_size
    labels = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(merges):
        labels[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        widths.append(subtree_sizes[right])
    next_label = 0
    for token in alphabet:
        labels[token], next_label = next_label, next_label + subtree_sizes[token]
    for left, _, merged in merges:
        labels[merged] += labels[left]
    return labels, widths[::-1]


def _remove_arcs(state: State, low: int, high: int) -> State:
    """Return a copy of `state` without the arcs for labels in [low, high)."""
    pages = list(state)
    for page in range(low // _PAGE, (high - 1) // _PAGE + 1):
        start_bit = max(low - page * _PAGE, 0)
        end_bit = min(high - page * _PAGE, _PAGE)
        pages[page] &= ~((1 << end_bit) - (1 << start_bit))
    return tuple(pages)
