from zlib import crc32

import pytest
from pyspark.sql.functions import col, when

from fleetgauge.llm import queries
from fleetgauge.llm.toxicity import (
    THRESHOLD,
    ClauseMatcher,
    ToxicityModel,
    score_toxicity,
)
from fleetgauge.llm.toxicity_training import fit_toxicity
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


# The insults and threats in this file are synthetic test data.
@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a lovely day. The trashcan is full.", []),
        ("A stupid idea", [1.0]),
        ("You are an IDIOT!", [2.0]),
        ("Idiot, you", [2.0]),
        ("You stupid clown. Pathetic!", [4.0, 1.0]),
        ("You are not an idiot", [0.2]),
        ("You aren’t stupid, but a loser", [1.2]),
        ("Not now. Idiot", [1.0]),
        ("She said you are an idiot", [0.3]),
        ("I said you are an idiot", [2.0]),
        ("We already told you that we will kill you", [4.0]),
        ("I think she said you are an idiot", [0.3]),
        ("I never said that you are an idiot", [0.3]),
        ('The word "moron" is rude, moron', [1.15]),
        ("Kill the old process", []),
        ("The hills kill you", [1.0]),
        ("I will kill you", [4.0]),
        ("I will never hurt you", [0.4]),
        ("Tu es un crétin", [2.0]),
    ],
)
def test_matcher_weights_clauses_by_context(text, weights):
    matches = ClauseMatcher(ToxicityModel()).matches(text)
    assert [weight for _, weight in matches] == pytest.approx(weights)


def test_query_is_accurate_on_held_out_labels(
    spark, data_dir, sample_texts, sample_labels
):
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [row for row in rows if row.held_out and row.doc_id in sample_labels]
    toxic_predictions, clean_predictions = (
        [
            row.predicted
            for row in held_out
            if sample_labels[row.doc_id]["toxic"] == label
        ]
        for label in (1, 0)
    )
    assert sum(toxic_predictions) >= 0.75 * len(toxic_predictions) > 0
    assert sum(clean_predictions) <= 0.02 * len(clean_predictions)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = queries.load(spark, data_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.load(spark, data_dir, "documents")
    models = [
        queries.train_toxicity_model(spark, docs_df, path)
        for path in (data_dir, tmp_path)
    ]
    assert models[0] == models[1]


def test_training_learns_toxic_stem_and_ignores_cooccurring_words(spark):
    clean = [generate_text(seed, 80) for seed in range(60)]
    toxic = [
        f"{generate_text(seed, 80)} xuxuq{seed % 7 * 'a'}b xuxuqc"
        for seed in range(60, 68)
    ]
    near_duplicates = [
        f"{generate_text(99, 80)} xuxuqd {generate_text(seed, 1)}"
        for seed in range(100, 120)
    ]
    texts = [*clean, *toxic, *near_duplicates, None]
    labels = [(doc_id, int(doc_id >= 60)) for doc_id in range(len(texts))] + [
        (None, 1),
        (3, None),
    ]
    train_df = add_conflicting_columns(documents(spark, texts))
    model = fit_toxicity(train_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert model.insults == {"xuxuq*": 1.0}
    test_df = documents(spark, ["a xuxuqish xuxuqer", generate_text(99, 80)])
    rows = score_toxicity(test_df, model).collect()
    assert [row.score >= THRESHOLD for row in rows] == [True, False]


def test_scores_edge_cases_and_long_texts_without_truncation(spark):
    threat = f"{generate_text(1, 200_000)}. I will kill you"
    input_rows = [
        *EDGE_CASE_TEXTS,
        "You are not an idiot",
        (None, threat),
        *[(None, "you idiot")] * 2,
    ]
    rows = score_toxicity(
        add_conflicting_columns(documents(spark, input_rows))
    ).collect()
    assert len(rows) == len(input_rows)
    assert all(0 < row.score < 1 for row in rows)
    assert all((row.score >= THRESHOLD) == (row.doc_id is None) for row in rows)
    assert_conflicting_columns_preserved(rows, "score", "n_words")


def test_empty_input_returns_untrained_model_and_no_rows(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(documents(spark, []), model).collect() == []
