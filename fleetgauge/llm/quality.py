"""Quality rules: reject text whose compression ratio is too low or too high for prose of its length."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, log, when

from fleetgauge.llm.arrays import (
    splitmix64,
    sequence_indices,
    run_start_mask,
    segmented_sum,
)
from fleetgauge.llm.frames import Columns, with_text_columns
from fleetgauge.llm.texts import Texts, Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 3
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_bytes long, compression_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class CompressionBands:
    """Expected ranges of the compressed-to-uncompressed size ratio for Latin-script prose.

    Attributes:
        by_length: Rows of (length in bytes, minimum ratio, maximum ratio), in ascending length.
            Short texts give the compressor less context. Bounds are interpolated between rows
            on the logarithm of the length, and are constant beyond the first and last row.
        chunk_bytes: Texts are also checked in chunks of this size, using the bounds for that
            length. This detects junk that the surrounding prose would average out.
        max_odd_chunks: Maximum fraction of a text's chunks that may fall outside the band.
        level: The zstandard compression level that the ratios apply to.
    """

    by_length: Sequence[tuple[int, float, float]] = (
        (64, 0.60, 1.30),
        (256, 0.53, 0.88),
        (1 << 10, 0.49, 0.72),
        (1 << 12, 0.39, 0.64),
        (1 << 14, 0.32, 0.60),
        (1 << 16, 0.27, 0.58),
        (1 << 20, 0.22, 0.56),
    )
    chunk_bytes: int = 1024
    max_odd_chunks: float = 0.25
    level: int = 3

    def limits(self, length: int) -> tuple[float, float]:
        """Return the minimum and maximum ratio for the given length."""
        lengths, *bounds = zip(*self.by_length)
        min_ratio, max_ratio = (
            np.interp(math.log(length), np.log(lengths), ratios) for ratios in bounds
        )
        return min_ratio, max_ratio

    def limit_columns(self, length: Column) -> tuple[Column, Column]:
        """Like `limits`, for a column of lengths."""
        log_length = log(greatest(length, lit(1)))
        _, min_ratio, max_ratio = map(lit, self.by_length[0])
        for prev_band, next_band in zip(self.by_length, self.by_length[1:]):
            weight = (log_length - math.log(prev_band[0])) / math.log(
                next_band[0] / prev_band[0]
            )
            weight = least(greatest(weight, lit(0.0)), lit(1.0))
            min_ratio += weight * (next_band[1] - prev_band[1])
            max_ratio += weight * (next_band[2] - prev_band[2])
        return min_ratio, max_ratio


def assess_quality(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics for each full text, a `kept` flag and the `reason` for any rejection.

    `base_failed` marks a text with fewer than 50 words, or with over half of its words in 3-word
    windows that repeat within it. Other texts are rejected if their `compression_ratio`, or that of
    too many of their chunks, falls outside the band. Words are split on ASCII whitespace.
    `word_chars` counts their code points, `n_symbols` counts the characters `#*$%&|<>`, and
    `n_dup_lines` counts the non-blank lines that duplicate an earlier line.

    A null text is treated as empty and is rejected. Rows are evaluated independently. Other
    columns pass through unless their names collide with the added columns.
    """

    def compute_metrics(texts: Texts) -> Columns:
        return _count_words_and_lines(texts) | _measure_compression(texts, bands)

    too_short = col("n_words") < MIN_WORDS
    too_many_repeats = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    min_ratio, max_ratio = bands.limit_columns(col("n_bytes"))
    outlier_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("compression_ratio") < min_ratio, "repetitive")
        .when(col("compression_ratio") > max_ratio, "incompressible")
        .when(outlier_chunks > bands.max_odd_chunks * col("n_chunks"), "odd_chunks")
    )
    status_columns = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return with_text_columns(
        documents, text_col, compute_metrics, _METRICS_SCHEMA
    ).withColumns(status_columns)


def _count_words_and_lines(texts: Texts) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    raw_texts = texts.to_bytes()
    continuation_bytes = segmented_sum(texts.data & 0xC0 == 0x80, texts.offsets)
    nonblank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segmented_sum(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": texts.sizes
        - [len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines]
        ),
        "n_repeat_words": segmented_sum(_in_repeated_window(words), words.offsets),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= _REPEAT_WORDS)
    window_hashes = (
        words.shingles(_REPEAT_WORDS)
        ^ splitmix64(sequence_indices(words.offsets).view(np.uint64))
    )[starts]
    order = np.argsort(window_hashes)
    is_run_start = run_start_mask(window_hashes[order])
    repeated_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    is_covered = np.zeros(len(words.starts), bool)
    for offset in range(_REPEAT_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _measure_compression(
    texts: Texts, bands: CompressionBands
) -> dict[str, np.ndarray]:
    """Compute compression metrics for each full text and its chunks.

    The last chunk may overlap the previous one so that it is full size.
    """
    compress = zstandard.ZstdCompressor(
        level=bands.level, write_content_size=False
    ).compress
    chunk_size, (min_ratio, max_ratio) = bands.chunk_bytes, bands.limits(
        bands.chunk_bytes
    )
    text_ratios, chunk_ratios = [], []
    for text in texts.to_bytes():
        text_ratios.append(len(compress(text)) / len(text) if text else 1.0)
        last_start = len(text) - chunk_size
        starts = (
            [*range(0, last_start, chunk_size), last_start] if last_start >= 0 else []
        )
        chunk_ratios.append(
            [
                len(compress(text[start : start + chunk_size])) / chunk_size
                for start in starts
            ]
        )
    return {
        "n_bytes": texts.sizes,
        "compression_ratio": np.array(text_ratios),
        "n_chunks": np.array([len(ratios) for ratios in chunk_ratios]),
        "n_repetitive_chunks": np.array(
            [sum(r < min_ratio for r in ratios) for ratios in chunk_ratios]
        ),
        "n_incompressible_chunks": np.array(
            [sum(r > max_ratio for r in ratios) for ratios in chunk_ratios]
        ),
    }
