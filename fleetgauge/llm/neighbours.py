"""Nearest-neighbour search using a block matrix join on int8 codes, with exact reranking.

A vector lies within its quantisation error of its code, so the distance between two codes gives
lower and upper bounds on the true distance. A pair is pruned only if its lower bound rules it out.
The result therefore matches brute force, although few pairs need a full-precision distance.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    pmod,
    size,
    xxhash64,
)

from fleetgauge.llm.arrays import concat_ranges, run_offsets
from fleetgauge.llm.frames import explode_range, repartition_and_group, stage
from fleetgauge.session import choose_task_count

_TILE_QUERIES, _TILE_CANDIDATES = 256, 2048
_MAX_QUANTIZED_CODE = 127
_RECOMPUTE_BATCH_VALUES = 1 << 20
_PAIR_SCHEMA = pa.schema({"query": pa.int64(), "id": pa.int64(), "score": pa.float64()})
_RANKED_SCHEMA = _PAIR_SCHEMA.insert(1, pa.field("rank", pa.int32()))
_RANKED_PER_BATCH = 10_000


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_values: int = 2 << 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's `k` nearest candidates by Euclidean distance, excluding self-matches.

    Both sides are hash-partitioned by id into blocks of about `block_values` vector components, so
    duplicate vectors do not cause skew. Each task joins one block from each side and emits the top
    `k` rows per query.

    Returns `query_id`, `rank` (1-based; ties go to the smaller id), the candidate's id, and `score`,
    the distance in double precision. Other columns are ignored. Rows are skipped if their id or
    vector is null, or if the vector is empty, zero or has a null or non-finite component. Only
    vectors of the same dimension are compared. Rows that share an id are deduplicated by keeping
    the lexicographically smallest vector.
    """
    queries, candidates = (
        _stage_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    (_, query_values), (n_candidates, candidate_values) = (
        df.agg(count("*"), F.sum("dimensions")).first() for df in (queries, candidates)
    )
    n_query_blocks = math.ceil((query_values or 1) / block_values)
    n_tiles = math.ceil(n_candidates / _TILE_CANDIDATES)
    n_candidate_blocks = choose_task_count(
        candidates.sparkSession, n_tiles, (candidate_values or 1) / block_values
    )

    def partition_and_replicate(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        with_block = df.withColumn(block_col, pmod(xxhash64("id"), n_blocks))
        replicated = with_block.withColumn(
            other_block_col, explode_range(n_other_blocks)
        )
        return repartition_and_group(
            replicated,
            max(n_candidate_blocks, n_query_blocks),
            "query_block",
            "block",
            "dimensions",
        )

    return (
        partition_and_replicate(
            queries, "query_block", n_query_blocks, "block", n_candidate_blocks
        )
        .cogroup(
            partition_and_replicate(
                candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(
            lambda left, right: _join_blocks(left, right, k),
            "query long, id long, score double",
        )
        .repartition("query")
        .sortWithinPartitions("query")
        .mapInArrow(
            partial(merge_best, k=k), "query long, rank int, id long, score double"
        )
        .toDF("query_id", "rank", id_col, "score")
    )


def merge_best(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rank the top `k` pairs for each query. The batches must be sorted by query.

    A query has pairs from every block, so they are streamed through a heap to bound memory use.
    """
    columns = (
        [batch[name].to_pylist() for name in ("query", "score", "id")]
        for batch in batches
    )
    pairs = (pair for batch in columns for pair in zip(*batch))
    ranked = (
        {"query": query_id, "rank": rank, "id": candidate_id, "score": score}
        for _, query_pairs in groupby(pairs, itemgetter(0))
        for rank, (query_id, score, candidate_id) in enumerate(
            heapq.nsmallest(k, query_pairs), 1
        )
    )
    while records := list(islice(ranked, _RANKED_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(records, _RANKED_SCHEMA)


class Quantised(NamedTuple):
    """Vectors with their int8 codes. A code times its scale is within `errors` of its vector."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        scales = np.maximum(
            np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_CODE, np.finfo(float).tiny
        )
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_norms = np.square(dequantised).sum(axis=1)
        # The second term allows for floating-point rounding error in `distance_bounds`.
        errors = np.linalg.norm(vectors - dequantised, axis=1) + 1e-6 * np.sqrt(
            squared_norms
        )
        return cls(ids, vectors, codes, scales, squared_norms, errors)

    def tiles(self, tile_size: int) -> Iterator["Quantised"]:
        for start in range(0, len(self.ids), tile_size):
            yield Quantised(*(field[start : start + tile_size] for field in self))


def distance_bounds(left: Quantised, right: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Compute lower and upper bounds on the pairwise distances of two tiles from their codes."""
    # NumPy matrix multiplication is only fast for floats. This dtype holds the products exactly.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTIZED_CODE**2 < 2**24
        else np.float64
    )
    dot_products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    squared_distances = dot_products * (-2 * left.scales[:, None]) * right.scales
    squared_distances += left.squared_norms[:, None] + right.squared_norms
    distances = np.sqrt(np.maximum(squared_distances, 0))
    errors = left.errors[:, None] + right.errors
    return distances - errors, distances + errors


def _stage_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_vectors = (
        df.select(col(id_col).cast("long").alias("id"), col(vector_col).alias("vector"))
        .filter(col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    return stage(valid_vectors.withColumn("dimensions", size("vector")), "vectors")


def _block_to_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    block = block.sort_by("id")
    values = block["vector"].combine_chunks().flatten().to_numpy()
    return block["id"].to_numpy(), values.astype(np.float64).reshape(block.num_rows, -1)


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the first `max_copies` row indices per distinct vector. Later copies lose all ties."""
    as_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    group_offsets = run_offsets(as_bytes[order])
    return np.sort(
        order[
            concat_ranges(
                group_offsets[:-1], np.minimum(np.diff(group_offsets), max_copies)
            )
        ]
    )


def _join_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return _PAIR_SCHEMA.empty_table()
    ids, vectors = _block_to_matrix(candidates)
    row_indices = _limit_duplicate_vectors(vectors, k + 1)
    block = Quantised.of(ids[row_indices], vectors[row_indices])
    result_batches = []
    for tile in Quantised.of(*_block_to_matrix(queries)).tiles(_TILE_QUERIES):
        heaps = _search(tile, block, k)
        query_ids = np.repeat(tile.ids, [len(heap) for heap in heaps])
        pairs = [pair for heap in heaps for pair in heap]
        columns = [
            query_ids,
            [-neg_id for _, neg_id in pairs],
            [-neg_score for neg_score, _ in pairs],
        ]
        result_batches.append(pa.record_batch(columns, _PAIR_SCHEMA))
    return pa.Table.from_batches(result_batches)


def _search(
    queries: Quantised, candidates: Quantised, k: int
) -> list[list[tuple[float, int]]]:
    """Return a top-`k` heap of (distance, id) per query, negated so the farthest is at the root."""
    heaps = [[] for _ in queries.ids]
    thresholds = np.full(len(heaps), np.inf)
    batch_size = max(1, _RECOMPUTE_BATCH_VALUES // candidates.vectors.shape[1])
    for tile in candidates.tiles(_TILE_CANDIDATES):
        lower, upper = distance_bounds(queries, tile)
        if len(tile.ids) > k and np.isinf(thresholds).any():
            # Use index k rather than k - 1, since one of the nearest may be the query itself.
            thresholds = np.fmin(thresholds, np.partition(upper, k, axis=1)[:, k])
        is_pruned = (lower > thresholds[:, None]) | (queries.ids[:, None] == tile.ids)
        candidate_pairs = np.argwhere(~is_pruned)
        for start in range(0, len(candidate_pairs), batch_size):
            query_indices, candidate_indices = candidate_pairs[
                start : start + batch_size
            ].T
            squared_diffs = np.square(
                queries.vectors[query_indices] - tile.vectors[candidate_indices]
            )
            scores = np.sqrt(squared_diffs.cumsum(axis=1)[:, -1])
            within_threshold = scores <= thresholds[query_indices]
            match_columns = (
                column[within_threshold].tolist()
                for column in (query_indices, scores, tile.ids[candidate_indices])
            )
            for query_index, score, candidate_id in zip(*match_columns):
                heap = heaps[query_index]
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (-score, -candidate_id)
                )
                if len(heap) == k:
                    thresholds[query_index] = -heap[0][0]
    return heaps
