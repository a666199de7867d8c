import struct

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from fleetgauge.llm.frames import stage
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    apply_random_edits,
    generate_text,
    add_conflicting_columns,
)


def write_tables(spark, output_dir, rows):
    df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    df = df.withColumn("n_chars", length("text").cast("long"))
    add_conflicting_columns(df).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    original = generate_text(1, 200)
    quoted = generate_text(2, 30)
    pages = {100 + site: generate_text(100 + site, 30) for site in range(10)}
    rows = [
        # The insult is synthetic. Without it, deduplication would keep document 1 and drop 2.
        (1, f"{original}. You stupid idiot", "a"),
        (2, original, "a"),
        (3, apply_random_edits(original, 1, seed=1), "b"),
        (4, f"<{quoted}>", None),
        (5, f"[{quoted}] {generate_text(3, 40)}", "b"),
        (6, "Accept cookies", "a"),
        (7, None, "a"),
        (8, "", "a"),
        (None, "no id", "a"),
        *(
            (doc_id, f"Accept cookies\n{text}", f"site {doc_id}")
            for doc_id, text in pages.items()
        ),
    ]
    write_tables(spark, tmp_path, rows)
    docs_df, dropped = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = stage(stage_fn(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        ids_before, ids_after = (
            {row.doc_id for row in df.collect()} for df in (docs_df, output_df)
        )
        docs_df, dropped[name] = output_df, ids_before - ids_after
    assert dropped == {
        "toxicity": {1},
        "line_dedup": {6},
        "near_dedup": {3},
        "suffix_dedup": set(),
    }

    expected = {
        2: original,
        4: f"<{quoted}>",
        5: f"[] {generate_text(3, 40)}",
        7: None,
        8: "",
        None: "no id",
    }
    output_rows = docs_df.collect()
    assert {row.doc_id: row.text for row in output_rows} == expected | pages
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )
    assert_conflicting_columns_preserved(output_rows)

    for piece in corpus_pipeline.pack_sequences(
        spark, docs_df, str(tmp_path)
    ).collect():
        ids = [*library_ids((expected | pages)[piece.doc_id]), 1]
        assert piece.ids == struct.pack(f"<{len(ids)}I", *ids)


def test_removes_toxic_and_duplicate_documents_from_sample_corpus(
    spark, data_dir, sample_texts, sample_labels
):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    texts = [sample_texts[doc_id] for doc_id in output_ids if sample_texts[doc_id]]
    toxic_ids = {doc_id for doc_id, label in sample_labels.items() if label["toxic"]}
    assert len(texts) == len(set(texts))
    assert len(output_ids & toxic_ids) <= 0.15 * len(toxic_ids)
    assert len(output_ids) >= 0.7 * len(sample_texts)


def test_failed_run_resumes_and_keeps_one_copy_of_duplicate_article(
    spark, tmp_path, monkeypatch, library_ids
):
    def fail(*_):
        raise RuntimeError("stopped")

    article = "\n".join(generate_text(seed, 30) for seed in range(4))
    stages = corpus_pipeline.STAGES
    write_tables(
        spark, tmp_path, [(site, article, f"site {site}") for site in range(12)]
    )
    argv = [
        f"--data-dir={tmp_path}",
        f"--work-dir={tmp_path}/work",
        f"--out={tmp_path}/out",
    ]
    failing_stages = [(name, fail) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.main(argv)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(argv)
    (sequence,), ids = spark.read.parquet(f"{tmp_path}/out").collect(), [
        *library_ids(article),
        1,
    ]
    assert sequence.ids == struct.pack(f"<{len(ids)}I", *ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
