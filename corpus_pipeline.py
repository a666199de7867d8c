"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the input table directory. Every stage except the last preserves the columns of `docs`.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from fleetgauge.llm import queries
from fleetgauge.llm.bpe import load_bpe
from fleetgauge.llm.frames import load_or_compute
from fleetgauge.llm.line_dedup import remove_boilerplate
from fleetgauge.llm.near_dedup import find_near_duplicates
from fleetgauge.llm.packing import assemble_sequences, tokenize_and_split, pack
from fleetgauge.llm.suffix_dedup import remove_repeated_strings
from fleetgauge.llm.toxicity import THRESHOLD, score_toxicity
from fleetgauge.scratch import create_scratch_folder
from fleetgauge.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using the grammar model trained on `labels`. Null texts are kept."""
    scored_df = score_toxicity(
        _wrap_extra_columns(docs), queries.train_toxicity_model(spark, docs, sf_dir)
    )
    return _restore_columns(scored_df.filter(col("score") < THRESHOLD), docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop any documents this leaves empty.

    If many sources reprint the same article, the first copy is kept.
    """
    cleaned_df = remove_boilerplate(_wrap_extra_columns(docs))
    return _drop_emptied_docs_and_recount(
        cleaned_df.withColumn("is_cut", col("n_removed_lines") > 0), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and all documents with no words."""
    return _restore_columns(
        find_near_duplicates(_wrap_extra_columns(docs)).filter("kept"), docs
    )


def drop_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long substrings seen in earlier documents, and drop documents this leaves empty."""
    cleaned_df = remove_repeated_strings(_wrap_extra_columns(docs))
    return _drop_emptied_docs_and_recount(
        cleaned_df.withColumn("is_cut", size("removed") > 0), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    tokenizer = load_bpe(queries.get_tokenizer_path(queries.BPE_FILE))
    return pack(tokenize_and_split(docs, tokenizer, queries.END_OF_DOCUMENT_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to shared scratch storage.

    Empty input produces no chunks. Null or duplicate IDs are handled as documented by each
    operator. Extra columns, whatever their names, are passed through until the last stage.

    If `work_dir` is set, results are written there and persist after the application exits. A rerun
    with the same directory resumes after the last completed stage, so use a new one for new input.
    """
    work_dir = work_dir or create_scratch_folder(spark, "pipeline")
    docs = queries.load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = load_or_compute(
            spark, f"{work_dir}/{stage_name}", partial(stage_fn, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents and labels"
    )
    parser.add_argument("--out", required=True, help="a new folder for the sequences")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from it"
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session("corpus-pipeline"), args.data_dir, args.work_dir)
    assemble_sequences(packed_df).write.parquet(args.out)


def _wrap_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `text` in a struct to avoid name collisions with operator output."""
    return docs.select(
        "doc_id", "text", "source", struct("*").dropFields("text").alias("row")
    )


def _restore_columns(wrapped_df: DataFrame, docs: DataFrame) -> DataFrame:
    columns = (
        col("text") if name == "text" else col("row")[name] for name in docs.columns
    )
    return wrapped_df.select(*columns).toDF(*docs.columns)


def _drop_emptied_docs_and_recount(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop documents left blank by cleaning, and recompute `n_chars` for modified documents."""
    remaining_df = cleaned_df.filter(~col("is_cut") | col("text").rlike(r"\S"))
    n_chars = when(col("is_cut"), length("text")).otherwise(col("row.n_chars"))
    return _restore_columns(
        remaining_df.withColumn("row", col("row").withField("n_chars", n_chars)), docs
    )


if __name__ == "__main__":
    main()
