import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries
from fleetgauge.llm.bwt import TERMINATOR, merge, transform
from fleetgauge.llm.suffix_dedup import remove_repeated_strings
from fleetgauge.llm.texts import Texts
from tests.llm.brute_force import flag_repeated_bytes
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes)


def remove_flagged_bytes(text: bytes, mask: bytearray) -> bytes:
    return bytes(byte for byte, is_flagged in zip(text, mask) if not is_flagged)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=4), min_size=1, max_size=4))
def test_bwt_merge_matches_naive_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    symbols = [
        transform(Texts.of(pa.array(shard, pa.binary()))).symbols for shard in shards
    ]
    merged = merge(symbols, depth=25)
    expected = [strings[n][pos - 1] if pos else TERMINATOR for _, n, pos in suffixes]
    assert np.concatenate(symbols)[np.argsort(merged.places)].tolist() == expected
    expected_lcp = [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert merged.common.tolist() == expected_lcp
    assert merge(symbols, depth=3).common.tolist() == [
        min(length, 3) for length in expected_lcp
    ]


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in sample_texts.items()]
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "n_removed": sum(mask),
            "n_spans": len(re.findall(b"\x01+", mask)),
            "kept_sha256": sha256(remove_flagged_bytes(text, mask)).hexdigest(),
        }
        for (doc_id, text), mask in zip(rows, flag_repeated_bytes(rows, 50))
    ]
    assert_same_rows(queries.suffix_dedup(spark, data_dir), expected)


@pytest.mark.parametrize("width", [1, 11, 50])
def test_hot_anchors_and_small_blocks_do_not_change_results(spark, width):
    rng = random.Random(width)
    passage = generate_text(0, 40)
    texts = [
        f"{generate_text(n, n % 5)} {apply_random_edits(passage, n % 3, n)}".encode()
        for n in range(1, 150)
    ]
    texts += [
        bytes(rng.choices([0, 255], [9, 1], k=rng.randrange(200))) for _ in range(100)
    ]
    texts += [b"ab" * 20_000, b"ba" * 30, b"x" * 49, b"x" * 50, b"x" * 51]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    input_df = spark.createDataFrame(rows, "doc_id long, text binary")
    actual = remove_repeated_strings(
        input_df, width, hot_anchor_uses=5, block_bytes=8_000
    ).collect()
    masks = flag_repeated_bytes(rows, width)
    expected = {
        doc_id: remove_flagged_bytes(text, mask)
        for (doc_id, text), mask in zip(rows, masks)
    }
    assert {row.doc_id: row.text for row in actual} == expected


def test_handles_edge_cases_and_respects_utf8_boundaries(spark):
    shared = "0123456789" * 6
    duplicate = generate_text(1, 20)
    long_text = generate_text(2, 100_000)
    cases = [
        ((1, f"é{shared}é"), f"é{shared}é"),
        ((2, f"ũ{shared}è"), "ũè"),
        ((3, duplicate), duplicate),
        ((3, duplicate), duplicate),
        ((4, duplicate), ""),
        ((None, duplicate), duplicate),
        ((5, None), None),
        ((6, ""), ""),
        ((7, long_text), long_text),
        ((8, f"[{long_text[-200:]}]"), "[]"),
    ]
    input_df = add_conflicting_columns(documents(spark, [row for row, _ in cases]))
    rows = remove_repeated_strings(input_df).collect()
    actual = [(row.doc_id, row.text) for row in rows]
    assert sorted(actual, key=str) == sorted(
        [(row[0], expected) for row, expected in cases], key=str
    )
    assert [tuple(span) for row in rows if row.doc_id == 2 for span in row.removed] == [
        (2, 62)
    ]
    assert_conflicting_columns_preserved(rows, "removed")


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []


def test_input_with_only_null_text_is_unchanged(spark):
    rows = remove_repeated_strings(documents(spark, [(None, None)])).collect()
    assert [(row.text, row.removed) for row in rows] == [(None, [])]
