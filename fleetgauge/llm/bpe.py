"""Encode texts to token ids with a byte-pair vocabulary, and decode them."""

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import sizes_to_offsets
from fleetgauge.llm.bpe_automaton import BpeAutomaton
from fleetgauge.llm.frames import Columns, with_text_columns
from fleetgauge.llm.texts import Texts, Words

# Larger than other batch sizes, because each distinct word is encoded only once per batch.
ENCODING_BATCH_BYTES = 4 << 20

# The normalizer sequence required in the tokenizer file.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Python and the tokenizers library may use different Unicode versions. They agree on Latin, Greek,
# Cyrillic and general punctuation, so these take the faster Python regex path. Excludes characters
# that NFC composition may change, and the four with irregular lowercase mappings.
_REGEX_SAFE_CHARS = "".join(
    character
    for character in map(
        chr, [*range(0x300), *range(0x370, 0x530), *range(0x2000, 0x2070)]
    )
    if unicodedata.is_normalized("NFC", character)
    and not unicodedata.combining(character)
    and character not in "İȺȾΣ"
)


class WordBpe:
    """A `tokenizers` byte-level BPE with an end-of-word suffix, compiled to an automaton."""

    def __init__(self, config: dict):
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        if (
            not suffix
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                "Expected a lower-casing, byte-level BPE with an end-of-word suffix"
            )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.automaton = BpeAutomaton(
            [vocab[char + end] for char in _bytes_to_unicode() for end in ("", suffix)],
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs],
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._arc_labels = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._special_texts = pa.array(list(special_tokens), pa.large_binary())
        self._special_ids = np.array(list(special_tokens.values()), np.int32)

        splitter = config["pre_tokenizer"]["pretokenizers"][0]
        special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._special = re.compile(f"({special_pattern})")
        self._needs_care = re.compile(
            f"{special_pattern}|[^{re.escape(_REGEX_SAFE_CHARS)}]"
        )
        self._word_or_gap = re.compile(
            f" |{_expand_unicode_properties(splitter['pattern']['Regex'])}"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps(
                config
                | {"pre_tokenizer": splitter, "model": empty_model, "added_tokens": []}
            )
        )

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text. Special tokens are recognised but never added."""
        chunks = Words.of(texts)
        distinct, inverse = chunks.spelled().distinct()
        return _concat_lists(
            self._encode_words(self._pre_split(distinct)), inverse, chunks.offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Map ids to token strings and join them with spaces. Unknown ids are skipped."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._arc_labels))
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = self._arc_labels.take(flat_ids[in_vocab])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")

    def _pre_split(self, chunks: Texts) -> pa.ListArray:
        """Normalize whitespace-free chunks of text, and pre-tokenize each into words."""
        text = np.insert(chunks.data, chunks.offsets[1:], ord(" ")).tobytes()
        text = text.decode(errors="replace")
        pieces = []
        pos = 0
        while match := self._needs_care.search(text, pos):
            start = text.rfind(" ", 0, match.start()) + 1
            end = text.find(" ", match.end())
            pieces += self._split_plain(text[pos:start]) + self._split_by_rules(
                text[start:end]
            )
            pos = end
        pieces = pa.array(pieces + self._split_plain(text[pos:]), pa.large_string())
        is_separator = pc.equal(pieces, " ").to_numpy(zero_copy_only=False)
        offsets = np.append(0, sizes_to_offsets(~is_separator)[1:][is_separator])
        return pa.ListArray.from_arrays(offsets, pieces.filter(~is_separator))

    def _split_plain(self, text: str) -> list[str]:
        return self._word_or_gap.findall(text.lower())

    def _split_by_rules(self, chunk: str) -> list[str]:
        words = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                words.append(part)
            else:
                normalized = self._rules.normalizer.normalize_str(part)
                words += [
                    word
                    for word, _ in self._rules.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def _encode_words(self, words: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each word list, running the automaton once per distinct word."""
        distinct, inverse = Texts.of(words.values).distinct()
        ids, offsets = self.automaton.encode(distinct)
        sizes = np.append(np.diff(offsets), np.ones_like(self._special_ids))
        encodings = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.append(ids, self._special_ids)
        )
        special_idx = (
            pc.index_in(distinct.to_arrow(), self._special_texts)
            .fill_null(-1)
            .to_numpy()
        )
        rows = np.where(
            special_idx < 0, np.arange(len(special_idx)), len(special_idx) + special_idx
        )
        return _concat_lists(encodings, rows[inverse], words.offsets.to_numpy())


@functools.cache
def load_bpe(path: str) -> WordBpe:
    """Load and compile a tokenizer file. The result is shipped to executors in task closures."""
    with open(path, encoding="utf-8") as file:
        return WordBpe(json.load(file))


def encode(documents: DataFrame, bpe: WordBpe, text_col: str = "text") -> DataFrame:
    """Add `token_ids`, matching the tokenizers library's encoding of each full text.

    Null or blank text yields no ids, and invalid UTF-8 is read as the replacement character. Rows
    are encoded independently. Other columns pass through, but an existing `token_ids` is replaced.
    """

    def encode_batch(texts: Texts) -> Columns:
        return {"token_ids": bpe.encode(texts)}

    schema = "token_ids array<int>"
    return with_text_columns(
        documents, text_col, encode_batch, schema, ENCODING_BATCH_BYTES
    )


def decode(encoded: DataFrame, bpe: WordBpe, ids_col: str = "token_ids") -> DataFrame:
    """Add or replace `decoded`, matching the tokenizers library's decoding of the ids.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(bpe.decode, batches)

    return encoded.withColumn("decoded", decode_batches(ids_col))


def round_trip(documents: DataFrame, bpe: WordBpe, text_col: str = "text") -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python worker."""

    def round_trip_batch(texts: Texts) -> Columns:
        ids = bpe.encode(texts)
        return {"token_ids": ids, "decoded": bpe.decode(ids)}

    schema = "token_ids array<int>, decoded string"
    return with_text_columns(
        documents, text_col, round_trip_batch, schema, ENCODING_BATCH_BYTES
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Select the lists at `indices`, and concatenate each group delimited by `offsets`."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


def _expand_unicode_properties(pattern: str) -> str:
    """Expand Unicode properties in character classes so the faster `re` module can be used."""

    def expand_property(match: re.Match) -> str:
        return re.escape("".join(regex.findall(match[0], _REGEX_SAFE_CHARS)))

    return re.sub(r"\\s|\\p\{\w+\}", expand_property, pattern)


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level BPE alphabet: printable bytes as is, others remapped from U+0100."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
