"""Queries that run each corpus operator on a full table of a data directory with production settings.

Each query takes `(spark, data_dir)`. Where the operator's output is large, the query returns its
size and digest instead. Tokenizer files are read from the directory set in the TOKENIZER_DIR
environment variable.

A constant named `..._SQL` is the plain DuckDB SQL equivalent of the query next to it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from fleetgauge.llm import bpe, neighbours, packing, toxicity
from fleetgauge.llm.line_dedup import remove_boilerplate
from fleetgauge.llm.near_dedup import NearDedupConfig, find_near_duplicates
from fleetgauge.llm.passage_dedup import remove_repeated_passages
from fleetgauge.llm.quality import assess_quality
from fleetgauge.llm.suffix_dedup import remove_repeated_strings
from fleetgauge.llm.token_counts import count_tokens, load_piece_counter
from fleetgauge.llm.toxicity_training import fit_toxicity
from fleetgauge.sources.datasets import repartition_if_small

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file, in TOKENIZER_DIR by default."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Flag the 25% holdout set of documents, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels that are not held out."""
    return fit_toxicity(
        documents, load(spark, data_dir, "labels").filter(~is_held_out())
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by at least ten sources, but keep the original of a reprinted article."""
    documents = load(spark, data_dir, "documents")
    return remove_boilerplate(documents).select("doc_id", "text", "n_removed_lines")


LINE_DEDUP_SQL = """
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS number,
               strlen(text) AS text_bytes
        FROM documents
    )
), boilerplate AS (
    SELECT core, min(doc_id) AS first_id FROM lines WHERE core <> ''
    GROUP BY core HAVING count(DISTINCT source) >= 10
), originals AS (
    SELECT doc_id FROM lines JOIN boilerplate USING (core) WHERE doc_id = first_id
    GROUP BY doc_id, text_bytes
    HAVING sum(strlen(core)) >= 200 AND 2 * sum(strlen(core)) > text_bytes
), judged AS (
    SELECT *, first_id IS NULL OR (doc_id = first_id AND doc_id IN (FROM originals)) AS stays
    FROM lines LEFT JOIN boilerplate USING (core)
), cleaned AS (
    SELECT doc_id, count(*) FILTER (NOT stays) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (stays), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        _load_texts(spark, data_dir), bpe.load_bpe(get_tokenizer_path(BPE_FILE))
    )
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each whose id is divisible by 100."""
    embeddings = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    model = train_toxicity_model(spark, load(spark, data_dir, "documents"), data_dir)
    return toxicity.score_toxicity(_load_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("clauses").cast("long").alias("n_clauses"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subword tokens in every document."""
    counter = load_piece_counter(get_tokenizer_path(WORD_PIECE_FILE))
    return count_tokens(_load_texts(spark, data_dir), counter).drop("text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the word rules and compression bands."""
    return assess_quality(_load_texts(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "reason", "compression_ratio"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85% of their 3-word shingles, and keep the first of each group."""
    config = NearDedupConfig(shingle_words=3, min_percent=85)
    return find_near_duplicates(_load_texts(spark, data_dir), config).drop("text")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document, and return the remaining text's digest."""
    text = coalesce("text", lit("")).cast("binary").alias("text")
    deduped = remove_repeated_strings(
        load(spark, data_dir, "documents").select("doc_id", text)
    )
    return deduped.select(
        "doc_id",
        (octet_length("text") + _total_span_length("removed")).alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return each piece's checksum."""
    tokenizer = bpe.load_bpe(get_tokenizer_path(BPE_FILE))
    pieces = packing.tokenize_and_split(
        _load_texts(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that are near-duplicates of a passage in an earlier document."""
    deduped = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_removed_words = _total_span_length("passages").alias("n_removed_words")
    return deduped.select("doc_id", "text", "n_words", num_removed_words, "passages")


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = load(spark, data_dir, "documents").select("doc_id", "text")
    return repartition_if_small(texts, f"{data_dir}/documents.parquet")


def _total_span_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda total, span: total + span["end"] - span["start"]
    )
