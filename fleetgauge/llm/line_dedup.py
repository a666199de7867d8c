"""Remove boilerplate lines that appear on many different sites."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetgauge.llm.frames import row_key, stage, join_results

_WHITESPACE = " \t\v\f\r"

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 10,
    sketch_bits: int = 10,
    min_original_bytes: float = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from every text.

    Texts are split on line feeds, and lines are trimmed and compared by a 64-bit hash.
    Blank lines and lines repeated only within a single site are preserved.

    A widely syndicated article also consists of such lines, but must not be lost from the corpus.
    A document therefore keeps the lines for which it has the smallest id, provided they total more
    than half of its bytes and at least `min_original_bytes`. They are still removed from its
    copies. Set `min_original_bytes` to `math.inf` to disable this exemption.

    Returns every row with its text cleaned and `n_removed_lines` added or replaced. Null and empty
    texts are unchanged. Null sites are excluded from site counts, but their documents are still
    cleaned, as are rows with null or duplicate ids. A row with a null id is never treated as an
    original, and rows that share an id have equal precedence.
    """
    key = row_key(id_col, text_col)
    split_lines = split(text_col, "\n")
    site_hash = when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site")
    lines = stage(
        documents.select(*key, site_hash, split_lines.alias("lines"))
        .select(
            "id", "text_hash", "site", posexplode_outer("lines").alias("number", "line")
        )
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter(col("line") != "")
        .withColumns({"size": octet_length("line"), "line": xxhash64("line")}),
        "lines",
    )
    boilerplate = find_boilerplate_lines(
        lines, min_sites, sketch_bits, [F.min("id").alias("first_id")]
    )
    first_occurrence = when(col("id") == col("first_id"), struct("number", "size"))
    removal_candidates = (
        lines.join(boilerplate, "line")
        .groupBy("id", "text_hash")
        .agg(
            collect_set("number").alias("numbers"),
            collect_set(first_occurrence).alias("firsts"),
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        line_numbers = result["numbers"]
        first_occurrences = result["firsts"]
        original_bytes = aggregate(
            first_occurrences["size"], lit(0).cast("long"), lambda acc, size: acc + size
        )
        is_original = (original_bytes >= min_original_bytes) & (
            2 * original_bytes > octet_length(text_col)
        )
        line_numbers = when(
            is_original, array_except(line_numbers, first_occurrences["number"])
        ).otherwise(line_numbers)
        cleaned_text = array_join(_drop_positions(split_lines, line_numbers), "\n")
        return {
            text_col: when(line_numbers.isNull(), col(text_col)).otherwise(
                cleaned_text
            ),
            "n_removed_lines": coalesce(array_size(line_numbers), lit(0)).cast("long"),
        }

    return join_results(documents, key, removal_candidates, build_output_columns)


def find_boilerplate_lines(
    lines: DataFrame,
    min_sites: int,
    sketch_bits: int = 10,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Find each `line` that has at least `min_sites` distinct `site` values.

    HyperLogLog sketches of `2 ** sketch_bits` registers are built in each task and merged, so a
    line on a million sites costs no more than one sketch per task. Exact counts are computed only
    for lines whose estimate is too close to the threshold to be reliable.

    Returns `line`, `sites`, `is_exact` and the aggregates in `extra_aggs`.
    """
    margin = max(1.5, _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    approx_counts = lines.groupBy("line").agg(estimate, *extra_aggs)
    candidates = stage(
        approx_counts.filter(col("sites") >= min_sites - margin), "spread"
    )
    is_above_margin = col("sites") > min_sites + margin
    exact_results = (
        lines.join(candidates.filter(~is_above_margin), "line", "semi")
        .groupBy("line")
        .agg(
            count_distinct("site").alias("sites"),
            *extra_aggs,
            lit(True).alias("is_exact")
        )
        .filter(col("sites") >= min_sites)
    )
    approx_results = candidates.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return stage(approx_results.unionByName(exact_results), "boilerplate")


def _drop_positions(items: Column, positions: Column) -> Column:
    """Drop the elements at `positions`. The outer transform ensures `items` is evaluated once."""

    def select_remaining(array: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), F.size(array) - 1), positions
        )
        return transform(remaining_positions, lambda position: array[position])

    return transform(F.array(items), select_remaining)[0]
