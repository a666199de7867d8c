"""Score document toxicity by matching clauses against the abuse grammar."""

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, log1p

from fleetgauge.llm.abuse_grammar import (
    INSULT,
    VIOLENCE,
    VOCABULARY,
    WORD,
    GrammarWeights,
    build_abuse_grammar,
)
from fleetgauge.llm.frames import Columns, with_text_columns
from fleetgauge.llm.texts import Texts, Words

THRESHOLD = 0.3

TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'(?:t|ll|re)\b)?|[,\"“”„«»]")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")
_CLAUSES_TYPE = pa.list_(pa.struct({"clause": pa.string(), "weight": pa.float64()}))


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters for toxicity scoring. The defaults work without any training.

    Attributes:
        insults: Learned insults with their weights. A term that ends in `*` is a stem, and matches
            every word that starts with it.
        coefficients: Logistic regression intercept, followed by one coefficient per entry in
            `features`.
        weights: Weights for the abuse grammar.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 2.5, 0.7)
    weights: GrammarWeights = GrammarWeights()


class ClauseMatcher:
    """Tags the words in each clause and scores the clause with the abuse grammar."""

    def __init__(self, model: ToxicityModel):
        self._grammar = build_abuse_grammar(model.weights)
        learned_terms = {
            term: (INSULT, weight) for term, weight in model.insults.items()
        }
        builtin_terms = {
            word: (tag, 1.0)
            for tag, words in VOCABULARY.items()
            for word in words.split()
        }
        self._terms = learned_terms | builtin_terms
        self._stem_lengths = sorted(
            {len(term) - 1 for term in learned_terms if term.endswith("*")}
        )
        self._triggers = ahocorasick.Automaton()
        for term, (tag, _) in self._terms.items():
            if tag in (INSULT, VIOLENCE):
                self._triggers.add_word(term.rstrip("*"), len(term.rstrip("*")))
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[str, float]]:
        """Yield `(clause, weight)` for each clause with a nonzero weight.

        Clauses without an insult or violence term cannot match, so they are skipped.
        """
        text = normalize_text(text)
        starts = (end_idx + 1 - length for end_idx, length in self._triggers.iter(text))
        starts = [
            start for start in starts if not (start and text[start - 1].isalpha())
        ]
        if not starts:
            return
        boundaries = [
            0,
            *(delimiter.end() for delimiter in _CLAUSE_END_PATTERN.finditer(text)),
            len(text),
        ]
        for idx in sorted({bisect_right(boundaries, start) for start in starts}):
            clause = text[boundaries[idx - 1] : boundaries[idx]]
            if weight := self._grammar.weigh(
                map(self._tag, TOKEN_PATTERN.findall(clause))
            ):
                yield clause.strip(), weight

    def _tag(self, word: str) -> tuple[str, float]:
        for term in (word, *(f"{word[:length]}*" for length in self._stem_lengths)):
            if term in self._terms:
                return self._terms[term]
        return WORD, 1.0


def normalize_text(text: str) -> str:
    """Lowercase the text and normalize apostrophes to match the vocabulary."""
    return text.lower().replace("’", "'")


def features() -> list[Column]:
    """Return the log-scaled features: total clause weight and smoothed weight per 100 words."""
    return [log1p("abuse"), log1p(100 * col("abuse") / (col("n_words") + 10))]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), text_col: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, based solely on each document's full text.

    Also adds supporting columns: the matched `clauses` with their weights, the total weight
    `abuse`, and `n_words`. Null or empty texts have no clauses and get the lowest score. Rows are
    scored independently. Existing columns are preserved unless they share a name with an output
    column.
    """
    matcher = ClauseMatcher(model)

    def match_batch(texts: Texts) -> Columns:
        clauses = [list(matcher.matches(text)) for text in texts.to_strings()]
        return {
            "n_words": np.diff(Words.of(texts).offsets),
            "clauses": pa.array(clauses, _CLAUSES_TYPE),
            "abuse": np.array(
                [sum(weight for _, weight in matches) for matches in clauses], float
            ),
        }

    schema = "n_words long, clauses array<struct<clause: string, weight: double>>, abuse double"
    intercept, *coefs = model.coefficients
    log_odds = sum(
        (coef * feature for coef, feature in zip(coefs, features())), lit(intercept)
    )
    matched = with_text_columns(documents, text_col, match_batch, schema)
    return matched.withColumn("score", 1 / (1 + exp(-log_odds)))
