import base64
import random
import textwrap

import pytest
from pyspark.sql.functions import col

from fleetgauge.llm import queries
from fleetgauge.llm.quality import CompressionBands, assess_quality
from tests.llm.brute_force import compute_word_stats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)


def random_base64(size: int) -> str:
    """Generate synthetic text by base64-encoding `size` random bytes."""
    return " ".join(
        textwrap.wrap(base64.b64encode(random.Random(1).randbytes(size)).decode(), 30)
    )


def test_query_matches_brute_force_and_flags_low_quality(
    spark, data_dir, sample_texts, sample_labels
):
    rows = queries.quality_rules(spark, data_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        assert (
            compute_word_stats(sample_texts[row.doc_id]).items() <= row.asDict().items()
        )
        assert not (row.kept and row.base_failed)
    high_quality = [
        row for row in rows if sample_labels.get(row.doc_id, {}).get("quality") == 1
    ]
    assert (
        sum(row.kept for row in high_quality)
        >= 0.99 * sum(not row.base_failed for row in high_quality)
        > 0
    )
    low_quality = [
        row for row in rows if sample_labels.get(row.doc_id, {}).get("quality") == 0
    ]
    assert sum(row.kept for row in low_quality) <= 0.75 * sum(
        not row.base_failed for row in low_quality
    )


def test_compression_bands_reject_texts_that_pass_word_rules(spark):
    expected_reasons = {
        generate_text(1, 60): None,
        generate_text(1, 3_000): None,
        generate_text(1, 49): "too_short",
        " ".join([generate_text(1, 30)] * 2): "repeated_words",
        " ".join(f"order_line_number_{n:06}" for n in range(200)): "repetitive",
        random_base64(3_000): "incompressible",
        f"{generate_text(1, 800)} {random_base64(1_700)}": "odd_chunks",
    }
    rows = assess_quality(documents(spark, list(expected_reasons))).collect()
    assert [row.reason for row in rows] == list(expected_reasons.values())
    assert all(row.kept == (row.reason is None) for row in rows)


def test_compression_limits_are_interpolated_by_length(spark):
    bands = CompressionBands(by_length=[(100, 0.6, 0.9), (10_000, 0.2, 0.7)])
    lengths_df = spark.createDataFrame(
        [(0,), (100,), (1_000,), (10**6,)], "length long"
    )
    limits = [
        tuple(row)
        for row in lengths_df.select(*bands.limit_columns(col("length"))).collect()
    ]
    expected = [(0.6, 0.9), (0.6, 0.9), (0.4, 0.8), (0.2, 0.7)]
    assert limits == [pytest.approx(pair) for pair in expected]
    assert bands.limits(1_000) == pytest.approx((0.4, 0.8))


def test_edge_case_stats_are_computed_without_truncation(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    input_rows = [
        *EDGE_CASE_TEXTS,
        generate_text(3, 400_000),
        half_repeated,
        *[(None, "a b c d")] * 2,
    ]
    rows = assess_quality(
        add_conflicting_columns(documents(spark, input_rows))
    ).collect()
    assert len(rows) == len(input_rows)
    for row in rows:
        assert compute_word_stats(row.text).items() <= row.asDict().items()
    assert_conflicting_columns_preserved(rows, "n_words", "kept", "reason")


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
