"""A batch of texts inside a task, with its words and shingles, as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from fleetgauge.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    sliding_uint64_view,
    merge_spans,
    splitmix64,
    sizes_to_offsets,
    sequence_indices_at,
)

# Words up to this length are hashed side by side, and the few longer ones singly.
_SHORT_WORD_BYTES = 32


class Texts(NamedTuple):
    """Byte strings laid end to end."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """View an Arrow column of strings or bytes. A null counts as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def to_bytes(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def to_strings(self) -> list[str]:
        """Decode the texts; invalid UTF-8 becomes the replacement character."""
        return [text.decode(errors="replace") for text in self.to_bytes()]

    def take(self, rows: np.ndarray) -> "Texts":
        return Texts.of(self.to_arrow().take(rows))

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Give each text once, in order of appearance, and the place of every text among those."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def lower_ascii(self) -> "Texts":
        is_upper = self.data - ord("A") < 26
        return Texts(self.data + is_upper.view(np.uint8) * 32, self.offsets)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Cut out ordered, disjoint spans of `data`, none of which crosses into another text."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        gone_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[stays], self.offsets - gone_before)


class Words(NamedTuple):
    """Where the words of some texts lie in `data`, and at which word each text starts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, alone: bytes = b"") -> "Words":
        """Split at ASCII white space. Each byte listed in `alone` is a word by itself."""
        inside = np.pad(_is_word_byte(texts.data), 1)
        cuts = inside[1:] != inside[:-1]
        cuts[texts.offsets] = True
        if alone:
            marks = np.flatnonzero(np.isin(np.arange(256), list(alone))[texts.data])
            cuts[marks] = cuts[marks + 1] = True
        starts = np.flatnonzero(cuts & inside[1:])
        ends = np.flatnonzero(cuts & inside[:-1])
        return cls(texts.data, starts, ends, np.searchsorted(starts, texts.offsets))

    def spelled(self) -> Texts:
        """Give each word as a text of its own."""
        return Texts(
            self.data[_is_word_byte(self.data)],
            sizes_to_offsets(self.ends - self.starts),
        )

    def remaining(self) -> np.ndarray:
        """Count for each word the words from it to the end of its text."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits."""
        eights = sliding_uint64_view(self.data)
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * GOLDEN_GAMMA
        live = np.arange(len(sizes))
        for done in range(0, _SHORT_WORD_BYTES, 8):
            left = sizes[live] - done
            part = (
                eights[self.starts[live] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[live] = splitmix64(hashes[live] ^ part)
            live = live[left > 8]
        for word in live:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word] : self.ends[word]]
            )
        return hashes

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width` words from each word on, or as many as its text still has."""
        hashes = np.pad(self.hashes(), (0, width))
        remaining = self.remaining()
        shingles = np.zeros(len(remaining), np.uint64)
        for step in range(width):
            shingles = shingles * GOLDEN_GAMMA + hashes[step : step + len(shingles)] * (
                remaining > step
            )
        return splitmix64(shingles)


def merge_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `merge_spans`, but spans that touch at the border of two texts stay apart."""
    text = sequence_indices_at(offsets, starts)
    starts, ends = merge_spans(starts + text, ends + text)
    text = sequence_indices_at(offsets + np.arange(len(offsets)), starts)
    return starts - text, ends - text


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, **more: np.ndarray
) -> pa.ListArray:
    """List ordered spans by text, counted from the text's own start, with `more` fields."""
    origins = offsets[sequence_indices_at(offsets, starts)]
    spans = pa.record_batch({"start": starts - origins, "end": ends - origins, **more})
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), spans.to_struct_array()
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
