"""Count greedy longest-match WordPiece tokens in linear time (LinMaxMatch; Song et al., 2021)."""

import functools
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm.arrays import segmented_sum
from fleetgauge.llm.frames import Columns, with_text_columns
from fleetgauge.llm.texts import Texts, Words
from fleetgauge.llm.trie import LOCKSTEP_BYTES, NOWHERE, ROOT, build_trie

# Trie prefix for continuation pieces. It is outside the byte range, so it cannot occur in input.
_CONTINUATION_MARKER = chr(256)

_PUNCTUATION = string.punctuation.encode()


class PieceCounter:
    """Counts word pieces without backtracking, using a vocabulary trie with failure links.

    When a node has no transition for the next byte, greedy matching would emit some pieces and
    continue from the remaining suffix. `_failure` stores the node for that suffix and `_popped`
    stores the number of emitted pieces, so the pieces are never materialized.
    """

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]):
        pieces = {piece.encode().decode("latin-1") for piece in initial if piece}
        pieces |= {
            _CONTINUATION_MARKER + piece.encode().decode("latin-1")
            for piece in continuation
            if piece
        }
        self._trie, nodes = build_trie(
            [_CONTINUATION_MARKER, *pieces], ord(_CONTINUATION_MARKER) + 1
        )
        self._between_pieces = nodes[_CONTINUATION_MARKER]

        failure = [NOWHERE] * len(nodes)
        pop_counts = [0] * len(nodes)
        for prefix, node in nodes.items():
            if prefix in pieces:
                failure[node], pop_counts[node] = self._between_pieces, 1
            elif prefix:
                fallback = nodes[prefix[:-1]]
                while failure[node] == NOWHERE and failure[fallback] != NOWHERE:
                    pop_counts[node] += pop_counts[fallback]
                    fallback = failure[fallback]
                    failure[node] = self._trie.child(fallback, ord(prefix[-1]))
        self._failure = np.array(failure)
        self._popped = np.array(pop_counts)

    def count(self, words: Texts) -> np.ndarray:
        """Return the piece count for each non-empty word, or 0 where greedy matching fails."""
        counts = np.zeros(len(words.sizes), np.int64)
        data = np.pad(words.data, (0, 1))
        active = np.flatnonzero(words.sizes <= LOCKSTEP_BYTES)
        pos = words.offsets[active]
        nodes = np.full(len(active), ROOT)
        while len(active):
            has_byte = pos < words.offsets[active + 1]
            children = self._trie.children(nodes, data[pos])
            can_advance = has_byte & (children != NOWHERE)
            counts[active] += np.where(can_advance, 0, self._popped[nodes])
            nodes = np.where(can_advance, children, self._failure[nodes])
            counts[active[nodes == NOWHERE]] = 0
            is_active = (nodes != NOWHERE) & (
                has_byte | (nodes != self._between_pieces)
            )
            active = active[is_active]
            pos = (pos + can_advance)[is_active]
            nodes = nodes[is_active]
        for idx in np.flatnonzero(words.sizes > LOCKSTEP_BYTES):
            counts[idx] = self._count_alone(
                data[words.offsets[idx] : words.offsets[idx + 1]]
            )
        return counts

    def _count_alone(self, word: np.ndarray) -> int:
        count, pos, node = 0, 0, ROOT
        while pos < len(word) or node != self._between_pieces:
            child = (
                self._trie.child(node, word.item(pos)) if pos < len(word) else NOWHERE
            )
            if child != NOWHERE:
                pos, node = pos + 1, child
            elif self._failure.item(node) == NOWHERE:
                return 0
            else:
                count = count + self._popped.item(node)
                node = self._failure.item(node)
        return count


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Read the word-initial and continuation pieces from a vocabulary file.

    A `.model` file is a SentencePiece model, in which any single character may also start a word.
    Any other file has one piece per line, with continuation pieces prefixed by `##`.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as file:
            pieces = file.read().split("\n")
        initial = [piece for piece in pieces if not piece.startswith("##")]
        return initial, [piece[2:] for piece in pieces if piece.startswith("##")]
    model = SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(token_id)
        for token_id in range(model.vocab_size())
        if not (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_byte(token_id)
        )
    ]
    continuation = [piece for piece in pieces if not piece.startswith("▁")]
    initial = [piece[1:] for piece in pieces if piece.startswith("▁")]
    return initial + [piece for piece in continuation if len(piece) == 1], continuation


@functools.cache
def load_piece_counter(path: str) -> PieceCounter:
    """Build and cache a `PieceCounter` from a vocabulary file supported by `read_pieces`."""
    return PieceCounter(*read_pieces(path))


def count_tokens(
    documents: DataFrame, counter: PieceCounter, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown_words` columns, computed over the full text.

    Words are split on ASCII whitespace and have no length limit. Each ASCII punctuation mark is a
    separate word. A word that cannot be tokenized is unknown and counts as one token.

    Null or blank texts have zero counts. Rows are processed independently. Existing columns are
    preserved unless they share a name with an output column.
    """

    def count_batch(texts: Texts) -> Columns:
        words = Words.of(texts, alone=_PUNCTUATION)
        distinct_words, inverse_idx = words.spelled().distinct()
        piece_counts = counter.count(distinct_words)[inverse_idx]
        return {
            "n_words": np.diff(words.offsets),
            "n_tokens": segmented_sum(np.maximum(piece_counts, 1), words.offsets),
            "n_unknown_words": segmented_sum(piece_counts == 0, words.offsets),
        }

    schema = "n_words long, n_tokens long, n_unknown_words long"
    return with_text_columns(documents, text_col, count_batch, schema)
