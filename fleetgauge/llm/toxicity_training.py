"""Learn additional insult terms and calibrate toxicity scores from labelled documents."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    length,
    lit,
    size,
    when,
    xxhash64,
)

from fleetgauge.llm.abuse_grammar import INSULT, VOCABULARY
from fleetgauge.llm.arrays import sequence_indices
from fleetgauge.llm.frames import Columns, stage, with_text_columns
from fleetgauge.llm.texts import Texts
from fleetgauge.llm.toxicity import (
    TOKEN_PATTERN,
    ToxicityModel,
    features,
    normalize_text,
    score_toxicity,
)

_STEM_LENGTHS = range(3, 9)

# Thresholds for selecting a term as an insult: its document frequency in toxic texts not covered
# by another insult, and its log-likelihood ratio (natural log) for those texts versus clean ones.
_MIN_TOXIC_TEXTS = 2
_MIN_EVIDENCE = 12.0

_PRIOR_STRENGTH = 0.5
_NEWTON_STEPS = 50


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 5_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on labelled documents, sampled deterministically by ID hash.

    Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. Rows with a null
    ID, label or text are dropped. Returns the untrained model if there are no examples.

    Args:
        documents: Document IDs and texts.
        labels: Labels by document ID: 1 for toxic and 0 for clean.
        max_examples: Maximum sample size.
        max_terms: Maximum number of candidate insults, taken from the words and stems most
            associated with the sample's toxic texts. Together with `max_examples`, this bounds the
            data collected to the driver.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .orderBy(xxhash64("id"), "label")
        .limit(max_examples)
    )
    examples = stage(
        documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .dropna()
        .join(broadcast(sampled_labels), "id")
        .withColumn("example", xxhash64("text"))
        .groupBy("example")
        .agg(first("text").alias("text"), F.max("label").alias("label"))
        .repartition(documents.sparkSession.sparkContext.defaultParallelism),
        "examples",
    )
    model = ToxicityModel(insults=_learn_insults(examples, max_terms))
    scored = (
        score_toxicity(examples, model)
        .select("example", "label", *features())
        .toArrow()
    )
    _, targets, *feature_arrays = (
        column.to_numpy() for column in scored.sort_by("example").columns
    )
    return replace(
        model, coefficients=_calibrate(feature_arrays, targets, model.coefficients)
    )


def _extract_distinct_words(texts: Texts) -> Columns:
    words = [
        list(set(TOKEN_PATTERN.findall(normalize_text(text))))
        for text in texts.to_strings()
    ]
    return {"words": pa.array(words, pa.list_(pa.string()))}


def _learn_insults(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn weighted insult terms from word and stem frequencies in toxic versus clean texts.

    Toxic texts that already contain a known insult are excluded.
    """
    is_toxic = col("label") == 1
    is_covered = is_toxic & arrays_overlap("words", lit(VOCABULARY[INSULT].split()))
    texts = stage(
        with_text_columns(
            examples, "text", _extract_distinct_words, "words array<string>"
        ).select(
            "example",
            "label",
            "words",
            size("words").alias("size"),
            is_covered.alias("explained"),
        ),
        "example-words",
    ).filter("not explained")
    sizes = texts.select("example", "label", "size").toArrow().sort_by("example")
    ids, targets, sizes = (column.to_numpy() for column in sizes.columns)
    if targets.all() or not targets.any():
        return {}

    word = col("word")
    stems = [
        when(length(word) >= n, concat(word[0:n], lit("*"))) for n in _STEM_LENGTHS
    ]
    occurrences = (
        texts.select("example", "label", explode("words").alias("word"))
        .select("example", "label", explode(array(word, *stems)).alias("term"))
        .dropna()
    )
    toxic_count = col("toxic")
    clean_count = col("clean")
    top_terms = (
        occurrences.groupBy("term")
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
        .filter((toxic_count >= _MIN_TOXIC_TEXTS) & (toxic_count > clean_count))
        .orderBy(
            (toxic_count * toxic_count / (toxic_count + clean_count)).desc(), "term"
        )
        .limit(max_terms)
    )
    candidates = (
        occurrences.filter(is_toxic)
        .join(broadcast(top_terms), "term")
        .groupBy("term", "clean")
        .agg(collect_list("example").alias("examples"), length("term").alias("length"))
        .toArrow()
        .sort_by([("length", "descending"), ("term", "ascending")])
    )
    return _select_terms_greedily(
        candidates, ids[targets == 1], sizes[targets == 1], sizes[targets == 0].sum()
    )


def _select_terms_greedily(
    candidates: pa.Table,
    toxic_ids: np.ndarray,
    toxic_sizes: np.ndarray,
    clean_size: int,
) -> dict[str, float]:
    """Repeatedly select the term with the highest log-likelihood ratio.

    Toxic texts covered by a selected term are excluded from later iterations. This avoids selecting
    words that merely co-occur with an insult, for example in near-duplicate texts.
    """
    if not candidates.num_rows:
        return {}
    example_ids = candidates["examples"].combine_chunks()
    clean_counts = candidates["clean"].to_numpy()
    pair_keys = sequence_indices(example_ids.offsets.to_numpy()) * len(toxic_ids)
    pair_keys += np.searchsorted(toxic_ids, example_ids.values.to_numpy())
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    term_idx, text_idx = np.divmod(pair_keys, len(toxic_ids))
    precision = 1 - clean_counts / (np.bincount(term_idx, counts) + clean_counts)

    insults = {}
    is_uncovered = np.ones(len(toxic_ids), bool)
    while uncovered_size := toxic_sizes[is_uncovered].sum():
        toxic_counts = np.bincount(term_idx, counts * is_uncovered[text_idx])
        rate = (toxic_counts + clean_counts) / (uncovered_size + clean_size)
        llr = _log_likelihood_ratio_term(
            toxic_counts, rate * uncovered_size
        ) + _log_likelihood_ratio_term(clean_counts, rate * clean_size)
        llr[(np.bincount(term_idx, is_uncovered[text_idx]) < _MIN_TOXIC_TEXTS)] = 0
        llr[toxic_counts <= rate * uncovered_size] = 0
        best_idx = llr.argmax()
        if llr[best_idx] < _MIN_EVIDENCE:
            break
        insults[candidates["term"][best_idx].as_py()] = float(precision[best_idx])
        is_uncovered[text_idx[term_idx == best_idx]] = False
    return insults


def _log_likelihood_ratio_term(
    observed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    return observed * np.log(
        np.divide(observed, expected, out=np.ones(len(observed)), where=observed > 0)
    )


def _calibrate(
    feature_arrays: list[np.ndarray], targets: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards `prior`, using damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(targets)), *feature_arrays])
    coefs = np.array(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design_matrix @ coefs))
        gradient = design_matrix.T @ (probabilities - targets) + _PRIOR_STRENGTH * (
            coefs - prior
        )
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities))
        ) @ design_matrix
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefs -= step / max(1.0, np.abs(step).max())
    return tuple(coefs.tolist())
