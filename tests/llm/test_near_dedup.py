import random

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.near_dedup import NearDedupConfig, find_near_duplicates
from fleetgauge.llm.superminhash import choose_band_width, compute_signatures
from tests.llm.brute_force import (
    find_duplicate_components,
    least_reachable,
    make_shingles,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_query_matches_brute_force(spark, data_dir, sample_texts):
    component_ids = find_duplicate_components(sample_texts, 3, 85)
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(set(make_shingles(text, 3))),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, data_dir), expected)


def test_splitting_large_candidate_groups_preserves_components(spark):
    base = generate_text(0, 150)
    variants = [apply_random_edits(base, seed % 8, seed) for seed in range(120)]
    texts = variants + [
        apply_random_edits(variant, 1, 1000 + seed)
        for seed, variant in enumerate(variants)
    ]
    random.Random(1).shuffle(texts)
    # An LSH band width of 1 makes candidate groups large, so matching pairs rarely share a split.
    config = NearDedupConfig(signature_size=9, part_weight=12_000)
    rows = find_near_duplicates(documents(spark, texts), config).collect()
    expected = find_duplicate_components(dict(enumerate(texts)), 5, 80)
    assert 20 < len(set(expected.values())) < 120
    assert {row.doc_id: row.component_id for row in rows} == expected


def test_thresholds_short_texts_and_edge_cases(spark):
    words = generate_text(1, 105).split()
    long_text = generate_text(2, 100_000)
    cases = [
        ((1, " ".join(words[:84])), 80, 1),
        ((2, " ".join(words[:104])), 100, 1),
        ((3, " ".join(words[21:105])), 80, 3),
        ((4, "Two words"), 1, 4),
        ((5, "two\n WORDS"), 1, 4),
        ((5, "two\n WORDS"), 1, 4),
        ((5, "another text"), 1, 4),
        ((6, "É"), 1, 6),
        ((7, "é"), 1, 7),
        ((8, None), 0, 8),
        ((9, ""), 0, 9),
        ((10, " \n"), 0, 10),
        ((None, "Two words"), 1, None),
        ((-5, long_text), 99_996, -5),
        ((12, f"{long_text} more"), 99_997, -5),
    ]
    input_df = add_conflicting_columns(documents(spark, [row for row, _, _ in cases]))
    rows = find_near_duplicates(input_df).collect()
    actual = [
        ((row.doc_id, row.text), row.n_shingles, row.component_id) for row in rows
    ]
    assert sorted(actual, key=str) == sorted(cases, key=str)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    assert_conflicting_columns_preserved(rows, "kept")


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_span_partitions(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (500, 500),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=40
    )
    roots = least_reachable({node for edge in edges for node in edge}, edges)
    assert dict(result_df.collect()) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize(
    ("elements", "most_variance"), [(3, 0.7), (60, 0.7), (3000, 1.2)]
)
def test_signatures_are_unbiased_with_variance_bounded_relative_to_minhash(
    elements, most_variance
):
    trials = 400
    signature_size = 128
    third = elements // 3
    union = np.random.default_rng(1).integers(0, 2**64, (trials, elements), np.uint64)
    left, right = (
        compute_signatures(
            subset.ravel(), np.arange(trials + 1) * 2 * third, signature_size
        )
        for subset in (union[:, third:], union[:, :-third])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < most_variance * (1 / 3) * (2 / 3) / signature_size


def test_early_termination_does_not_change_signature():
    elements = np.random.default_rng(2).integers(0, 2**64, 200, np.uint64)
    per_element = compute_signatures(elements, np.arange(201), 64)
    assert (
        compute_signatures(elements, np.array([0, 200]), 64)[0]
        == per_element.min(axis=0)
    ).all()


def test_chooses_widest_band_within_false_negative_rate():
    assert [
        choose_band_width(similarity, 192, 1e-6) for similarity in (0.8, 0.85, 1.0)
    ] == [5, 6, 192]
