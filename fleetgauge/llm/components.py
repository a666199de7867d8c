"""Compute connected components using per-partition union-find and iterative shuffle rounds."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from fleetgauge.llm.frames import stage


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each `id` in a two-column edge list to its `component`, the minimum reachable id.

    The minimum id of each component is omitted from the output. Edges are first contracted locally,
    which reduces a high-degree node to one edge per task. Later rounds partition edges by their
    larger endpoint, avoiding skew from the many edges to the root of a large component.
    """

    def contract(edges: DataFrame) -> DataFrame:
        contract_partition = partial(_contract_edges, 2 * links_per_task)
        return stage(
            edges.mapInArrow(contract_partition, "id long, parent long"), "forest"
        )

    links = stage(links.toDF("id", "parent"), "links")
    num_partitions = max(1, -(-links.count() // links_per_task))
    forest = contract(links.coalesce(num_partitions))
    while not (
        unconverged := stage(_find_unconverged_nodes(forest), "unsettled")
    ).isEmpty():
        joined = forest.join(
            unconverged.toDF("parent", "grandparent"), "parent", "left"
        )
        edges = joined.select("id", coalesce("grandparent", "parent").alias("parent"))
        forest = contract(edges.repartition(num_partitions, "id"))
    return forest.withColumnRenamed("parent", "component")


def union_find(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable from each node, merging all pairs in each pass."""
    parents = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return parents


def _contract_edges(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each chunk of a partition's edges with an edge from each non-root node to its root."""
    for first_batch in batches:
        chunk = [first_batch]
        num_rows = first_batch.num_rows
        while num_rows < at_once and (batch := next(batches, None)) is not None:
            chunk.append(batch)
            num_rows += batch.num_rows
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["id"].to_numpy(), edges["parent"].to_numpy()])
        ids, nodes = np.unique(endpoints, return_inverse=True)
        roots = ids[union_find(len(ids), *nodes.reshape(2, -1))]
        yield pa.record_batch({"id": ids[ids != roots], "parent": roots[ids != roots]})


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return the minimum parent of each node with multiple parents, or a parent and a child."""
    endpoints = forest.union(forest.select("parent", lit(None)))
    return (
        endpoints.groupBy("id")
        .agg(F.min("parent").alias("parent"), count("*").alias("roles"))
        .filter(col("parent").isNotNull() & (col("roles") > 1))
        .drop("roles")
    )
