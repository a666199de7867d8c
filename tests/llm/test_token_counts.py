import random
import re
import string

import pyarrow as pa
import pytest
from tokenizers.models import WordPiece

from fleetgauge.llm import queries
from fleetgauge.llm.texts import Texts
from fleetgauge.llm.token_counts import count_tokens, load_piece_counter, read_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows

UNKNOWN_TOKEN = "[no piece]"
WORD_PATTERN = re.compile(
    "[{0}]|[^{0}\x20\x09-\x0d]+".format(re.escape(string.punctuation))
)


def load_reference_model(path: str) -> WordPiece:
    initial, continuing = read_pieces(path)
    pieces = {UNKNOWN_TOKEN, *initial, *(f"\0{piece}" for piece in continuing)}
    return WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        unk_token=UNKNOWN_TOKEN,
        continuing_subword_prefix="\0",
        max_input_chars_per_word=10**6,
    )


@pytest.fixture(scope="module")
def counts_of():
    model = load_reference_model(queries.get_tokenizer_path(queries.WORD_PIECE_FILE))

    def compute_counts(text):
        words = [model.tokenize(word) for word in WORD_PATTERN.findall(text or "")]
        n_unknown = sum(pieces[0].value == UNKNOWN_TOKEN for pieces in words)
        return {
            "n_words": len(words),
            "n_tokens": sum(map(len, words)),
            "n_unknown_words": n_unknown,
        }

    return compute_counts


@pytest.fixture(scope="module")
def counter():
    return load_piece_counter(queries.get_tokenizer_path(queries.WORD_PIECE_FILE))


def test_query_matches_reference_tokenizer(spark, data_dir, sample_texts, counts_of):
    expected = [
        {"doc_id": doc_id, **counts_of(text)} for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)


def test_edge_case_counts_match_reference(spark, counter, counts_of):
    input_rows = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "a\U000f0000b",
        (None, "twice"),
        (None, "twice"),
    ]
    rows = count_tokens(
        add_conflicting_columns(documents(spark, input_rows)), counter
    ).collect()
    assert len(rows) == len(input_rows)
    assert any(row.n_unknown_words for row in rows)
    for row in rows:
        assert counts_of(row.text).items() <= row.asDict().items()
    assert_conflicting_columns_preserved(rows, "n_words")


def test_empty_input_returns_no_rows(spark, counter):
    assert count_tokens(documents(spark, []), counter).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_failure_links_match_greedy_wordpiece_for_random_vocabulary(tmp_path, seed):
    rng = random.Random(seed)

    def generate_word(*lengths):
        return "".join(rng.choices("abé", k=rng.choice(lengths)))

    path = tmp_path / "vocab.txt"
    path.write_text(
        "\n".join(
            rng.choice(["", "##"]) + generate_word(1, 2, 3, 4, 6) for _ in range(70)
        )
    )
    words = [generate_word(1, 2, 5, 12, 12, 300) for _ in range(60)]
    model = load_reference_model(str(path))
    expected = [
        sum(piece.value != UNKNOWN_TOKEN for piece in model.tokenize(word))
        for word in words
    ]
    assert (
        load_piece_counter(str(path)).count(Texts.of(pa.array(words))).tolist()
        == expected
    )
