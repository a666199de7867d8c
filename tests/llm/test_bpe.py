import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import bpe, queries
from fleetgauge.llm.bpe_automaton import BpeAutomaton
from fleetgauge.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_query_matches_reference_tokenizer(
    spark, data_dir, sample_texts, library, library_ids
):
    encoded = {doc_id: library_ids(text) for doc_id, text in sample_texts.items()}
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids, False).encode()).hexdigest(),
        }
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)


def test_edge_case_round_trip_matches_reference(spark, word_bpe, library, library_ids):
    long_texts = [generate_text(1, 100_000), generate_text(2, 5_000).replace(" ", "")]
    input_rows = [*EDGE_CASE_TEXTS, *long_texts, (None, "twice"), (None, "twice")]
    encoded_df = bpe.encode(
        add_conflicting_columns(documents(spark, input_rows)), word_bpe
    )
    rows = bpe.decode(encoded_df, word_bpe).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        assert row.token_ids == library_ids(row.text)
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)
    assert_conflicting_columns_preserved(rows)


def test_decode_skips_invalid_token_ids(spark, word_bpe):
    rows = [(None,), ([],), ([-1, 0, None, 10**6, 1],)]
    ids_df = spark.createDataFrame(rows, "token_ids array<int>")
    assert [row.decoded for row in bpe.decode(ids_df, word_bpe).collect()] == [
        "",
        "",
        '! "',
    ]


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert bpe.round_trip(documents(spark, []), word_bpe).collect() == []


def test_python_pre_tokenization_matches_reference_for_each_character(
    word_bpe, library_ids
):
    characters = map(chr, [*range(0x600), *range(0x1F00, 0x2100)])
    texts = [f"a{c}b {c} {c}{c}'s '{c} 1{c}! E{c}" for c in characters]
    assert word_bpe.encode(Texts.of(pa.array(texts))).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(), max_size=5))
def test_encode_matches_reference_for_arbitrary_text(word_bpe, library_ids, texts):
    encoded = word_bpe.encode(Texts.of(pa.array(texts, pa.string())))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_invalid_utf8_is_read_as_the_replacement_character(word_bpe, library_ids):
    # The invalid bytes are synthetic test data.
    encoded = word_bpe.encode(Texts.of(pa.array([b"caf\xe9 \xff"])))
    assert encoded.to_pylist() == [library_ids("caf� �")]


@pytest.mark.parametrize("seed", range(10))
def test_automaton_matches_sequential_merges(seed):
    rng, merges = random.Random(seed), []
    inner_ids, final_ids = [0, 2], [1, 3]
    for merged in range(512, 540):
        left, right = rng.choice(inner_ids), rng.choice(inner_ids + final_ids)
        merges.append((left, right, merged))
        (final_ids if right in final_ids else inner_ids).append(merged)
    words = [
        bytes(rng.choices([0, 0, 1], k=rng.choice([1, 3, 9, 30, 300])))
        for _ in range(100)
    ]

    def apply_merges(word):
        tokens = [2 * byte for byte in word[:-1]] + [2 * word[-1] + 1]
        symbols = "".join(map(chr, tokens))
        for left, right, merged in merges:
            symbols = symbols.replace(chr(left) + chr(right), chr(merged))
        return list(map(ord, symbols))

    ids, offsets = BpeAutomaton(range(512), merges).encode(Texts.of(pa.array(words)))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
        map(apply_merges, words)
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="end-of-word"):
        bpe.load_bpe(queries.get_tokenizer_path("byte_bpe_50k.json"))
