import random
import struct
from collections import Counter, defaultdict
from itertools import combinations
from zlib import crc32

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    fill_bins,
    solve_subset_sum,
    pack,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_sequence_lengths(rows: list, capacity: int) -> dict[int, int]:
    """Assert that pieces are contiguous and fit `capacity`; return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_query_packs_all_tokens_with_high_utilisation(
    spark, data_dir, sample_texts, library_ids
):
    expected = []
    for doc_id, text in sample_texts.items():
        ids = [*library_ids(text), 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            chunk = ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(chunk), crc32(as_bytes(chunk))))
    result_df = queries.sequence_packing(spark, data_dir)
    assert (
        result_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 5,
    ]
    rows = result_df.collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = validate_sequence_lengths(rows, 4096)
    assert len(sequence_lengths) <= 1.002 * sum(sequence_lengths.values()) / 4096 + 1


def test_edge_case_documents_round_trip_through_packing(spark, word_bpe, library_ids):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 20_000)]
    input_rows = [*texts, (None, "twice"), (None, "twice")]
    pieces_df = tokenize_and_split(
        add_conflicting_columns(documents(spark, input_rows)),
        word_bpe,
        end_id=1,
        capacity=64,
    )
    packed_df = pack(pieces_df, capacity=64, shard_pieces=200)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    unpacked = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.start):
        unpacked[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    expected = {
        doc_id: as_bytes([*library_ids(text), 1]) for doc_id, text in enumerate(texts)
    }
    assert unpacked == expected | {None: 2 * as_bytes([*library_ids("twice"), 1])}
    piece_counts = Counter(row.doc_id for row in rows)
    assert (
        piece_counts[texts.index("a " * 63)],
        piece_counts[texts.index("a " * 64)],
    ) == (1, 2)
    validate_sequence_lengths(rows, 64)


def test_invalid_lengths_get_null_sequence_id(spark):
    lengths_df = spark.createDataFrame(
        [(n,) for n in (None, 0, 11, 5, 5, 10)], "length long"
    )
    rows = pack(add_conflicting_columns(lengths_df), capacity=10).collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 11}
    packed_rows = [row for row in rows if row.sequence_id is not None]
    assert list(validate_sequence_lengths(packed_rows, 10).values()) == [10, 10]
    assert_conflicting_columns_preserved(rows, "offset")


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert (
        pack(tokenize_and_split(documents(spark, []), word_bpe, end_id=1)).collect()
        == []
    )


def test_minimum_slack_uses_fewer_bins_than_best_fit():
    assert list(fill_bins(Counter([3, 3, 2, 2, 2, 2]), 7)) == [([3, 2, 2], 2)]


@pytest.mark.parametrize("seed", range(30))
def test_subset_sum_solution_is_optimal(seed):
    rng = random.Random(seed)
    items = [rng.randrange(5, 60) for _ in range(5)] * 2
    capacity = rng.randrange(150)
    solution = solve_subset_sum(sorted(set(items)), Counter(items), capacity)
    totals = (sum(subset) for size in range(11) for subset in combinations(items, size))
    assert sum(solution) == max(total for total in totals if total <= capacity)
    assert Counter(solution) <= Counter(items)
