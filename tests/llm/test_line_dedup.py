import math

import duckdb
from pyspark.sql.functions import explode, lit, sequence

from fleetgauge.llm import queries
from fleetgauge.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def test_query_matches_exact_counts(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries.LINE_DEDUP_SQL).to_arrow_table()
    assert sum(expected["n_removed_lines"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, data_dir), expected)


def test_counts_distinct_sites_and_preserves_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        ((1, "menu\nown\n\nlocal\nalmost", "a"), "own\n\nlocal\nalmost", 1),
        ((2, "local\n menu\r\n\nmenu", "a"), "local\n", 2),
        ((3, "menu\n\nalmost", "b"), "\nalmost", 1),
        ((3, "menu\n\nalmost", "b"), "\nalmost", 1),
        ((3, "other\nmenu", "b"), "other", 1),
        ((4, "menu", "c"), "", 1),
        ((None, "almost\nmenu", None), "almost", 1),
        ((5, None, "c"), None, 0),
        ((6, "", "c"), "", 0),
        ((7, f"{long_text}\nmenu\nlocal", "a"), f"{long_text}\nlocal", 1),
    ]
    input_df = add_conflicting_columns(
        spark.createDataFrame([row for row, _, _ in cases], DOCUMENTS_SCHEMA)
    )
    rows = remove_boilerplate(input_df, min_sites=3).collect()
    actual = [(row.doc_id, row.text, row.n_removed_lines) for row in rows]
    assert sorted(actual, key=str) == sorted(
        [(row[0], *rest) for row, *rest in cases], key=str
    )
    assert_conflicting_columns_preserved(rows)


def test_keeps_original_article_and_removes_long_banner_everywhere(spark):
    article = "\n".join(generate_text(seed, 20) for seed in range(3))
    banner = generate_text(9, 60)
    cases = [
        ((None, article, "a"), "", 3),
        (
            (1, f"menu\n{banner}\n{generate_text(10, 200)}", "a"),
            generate_text(10, 200),
            2,
        ),
        *[((2, f"menu\n{article}", "b"), article, 1)] * 2,
        ((3, f"menu\n{article}\n{banner}", "c"), "", 5),
        ((4, f"{article}\na comment\n{banner}", "b"), "a comment", 4),
    ]
    input_df = spark.createDataFrame([row for row, _, _ in cases], DOCUMENTS_SCHEMA)
    actual = remove_boilerplate(input_df, min_sites=3).drop("source").collect()
    expected = [(row[0], *rest) for row, *rest in cases]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    strict_df = remove_boilerplate(input_df, min_sites=3, min_original_bytes=math.inf)
    assert {row.text for row in strict_df.filter("doc_id = 2").collect()} == {""}


def test_original_must_meet_min_bytes_and_exceed_half_of_document(spark):
    lines = ["é" * 100, "b" * 199, "c" * 300, "d" * 300]
    originals = [
        lines[0],
        lines[1],
        f"{lines[2]}\n{'x' * 298}",
        f"{lines[3]}\n{'y' * 299}",
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(originals)]
    rows.append((9, "\n".join(lines), "b"))
    actual = remove_boilerplate(
        spark.createDataFrame(rows * 2, DOCUMENTS_SCHEMA), min_sites=2
    ).collect()
    assert {row.doc_id: row.n_removed_lines for row in actual} == {
        0: 0,
        1: 1,
        2: 0,
        3: 1,
        9: 4,
    }


def test_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [1, 20, 480, 499, 500, 501, 520, 3000]
    lines_df = spark.createDataFrame([(n,) for n in site_counts], "line long")
    lines_df = lines_df.select("line", explode(sequence(lit(1), "line")).alias("site"))
    rows = find_boilerplate_lines(
        lines_df.union(lines_df).repartition(4), 500, sketch_bits=7
    ).collect()
    is_exact = {row.line: row.is_exact for row in rows}
    assert is_exact == {500: True, 501: True, 520: True, 3000: False}
    assert all(row.sites == row.line for row in rows if row.is_exact)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
