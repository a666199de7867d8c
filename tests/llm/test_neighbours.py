import math
import weakref

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.neighbours import (
    Quantised,
    distance_bounds,
    merge_best,
    nearest_neighbours,
)
from tests.llm.corpora import add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    neighbours = []
    for query_id in sorted(set(query_ids) & set(valid_vectors)):
        distances = sorted(
            (
                math.sqrt(
                    np.cumsum(np.subtract(valid_vectors[query_id], vector) ** 2)[-1]
                ),
                vec_id,
            )
            for vec_id, vector in valid_vectors.items()
            if vec_id != query_id and len(vector) == len(valid_vectors[query_id])
        )
        neighbours += [
            (query_id, rank, *pair[::-1]) for rank, pair in enumerate(distances[:k], 1)
        ]
    return neighbours


def test_query_has_full_recall(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    result_df = queries.nearest_neighbours(spark, data_dir)
    expected_schema = "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    assert result_df.schema.simpleString() == expected_schema
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_multiple_blocks_ties_and_edge_case_vectors(spark):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(200, 8)) * 10.0 ** rng.integers(-2, 3, (200, 1))
    clustered = scattered[0] + 1e-9 * rng.normal(size=(50, 8))
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [None] * 8,
        [math.nan] * 8,
        [math.inf] * 8,
        [1.0, 2.0],
        [2.0, 2.0],
    ]
    vectors = dict(
        enumerate(
            [*scattered.tolist(), *clustered.tolist(), *[[1.0] * 8] * 150, *edge_cases]
        )
    )
    rows = [*vectors.items(), (7, vectors[7]), (None, vectors[0])]
    df = add_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    query_ids = [*range(0, 400, 7), *range(400, 408)]
    result_df = nearest_neighbours(
        df.filter(df.vec_id.isin(query_ids)), df, k=4, block_values=256
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbours(
        vectors, query_ids, 4
    )


def test_no_candidates_or_no_queries_returns_no_rows(spark):
    empty_df, single_row_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in ([], [(1, [1.0])])
    )
    assert nearest_neighbours(single_row_df, empty_df).collect() == []
    assert nearest_neighbours(empty_df, single_row_df).collect() == []
    assert nearest_neighbours(single_row_df, single_row_df).collect() == []


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_distance_bounds_hold_and_are_tight(dimensions):
    vectors = np.random.default_rng(2).normal(size=(60, dimensions))
    quantised = Quantised.of(np.arange(60), vectors)
    lower, upper = distance_bounds(quantised, quantised)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert quantised.codes.dtype == np.int8
    assert (lower <= distances).all() and (distances <= upper).all()
    assert (upper - lower).mean() < 0.03 * distances.mean()


def test_top_k_merge_does_not_buffer_all_batches_of_a_query():
    def generate_batches():
        batch_refs = []
        for block in range(100):
            assert sum(ref() is not None for ref in batch_refs) <= 2
            batch = pa.record_batch(
                {"query": [block // 99], "id": [-block], "score": [block % 9]}
            )
            batch_refs.append(weakref.ref(batch))
            yield batch

    ranked = pa.Table.from_batches(merge_best(generate_batches(), k=2)).to_pylist()
    expected = [(0, 1, -90, 0), (0, 2, -81, 0), (1, 1, -99, 0)]
    assert [tuple(row.values()) for row in ranked] == expected
