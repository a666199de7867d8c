"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SuperMinHash signature per document, and keep one representative per shingle set.
2. Treat representatives that share an LSH band as candidates. Instead of enumerating pairs, group
   them by the band's minimum id (the leader), so every candidate pair shares at least one group.
3. Load each group's full shingle sets in one task and emit a spanning forest of verified edges.
4. Merge the forests into connected components.

A group too large for one task is split into salt buckets, each including the group's leader. This
connects most of a large near-duplicate cluster in linear time. Only the members outside the group's
largest component are then compared against all buckets, so no edge is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, first, max_by

from fleetgauge.llm.arrays import sizes_to_offsets, sequence_indices, run_start_mask
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.frames import (
    Columns,
    explode_range,
    row_key,
    stage,
    iter_groups,
    join_results,
    salt_skewed_groups,
    with_text_columns,
)
from fleetgauge.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    compute_signatures,
)
from fleetgauge.llm.texts import Texts, Words
from fleetgauge.operators.skew import broadcast_if_small

# Fixed weight added to each document's shingle count, to bound the rows per salt bucket.
_ROW_WEIGHT = 256
_EDGE_SCHEMA = pa.schema({"id": pa.int64(), "other": pa.int64()})
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        min_percent: Minimum Jaccard similarity of near duplicates, in percent.
        signature_size: Number of hash values per signature.
        miss_rate: Probability that a pair exactly at the threshold shares no band.
        part_weight: Target number of shingles per salt bucket, which bounds task memory.
    """

    shingle_words: int = 5
    min_percent: int = 80
    signature_size: int = 192
    miss_rate: float = 1e-6
    part_weight: int = 1 << 18


def find_near_duplicates(
    documents: DataFrame,
    config: NearDedupConfig = NearDedupConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with its connected component of near duplicates.

    Adds `n_shingles`, `component_id` (the minimum id in the component) and `kept` (whether the
    document has that id).

    Words are split on ASCII whitespace, and A to Z are lowercased. Shingles are compared by 64-bit
    hashes, and every match is verified against the full shingle sets of the whole texts.

    Null or blank texts have no shingles and no matches. Rows with a null id are not compared and
    are kept with a null component. Rows that share an id are treated as one document and get the
    same label. Other columns pass through, unless replaced by an output column of the same name.
    """
    key = row_key(id_col, text_col)
    texts = documents.select(*key, col(text_col).alias("text"))
    sketches = stage(_compute_sketches(texts, config), "sketches")
    representatives = stage(
        sketches.filter(col("id").isNotNull() & (col("n_shingles") > 0))
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            *(first(c).alias(c) for c in ("n_shingles", "bands")),
        ),
        "originals",
    )
    exact_duplicates = sketches.join(
        representatives.select("digest", col("id").alias("original")), "digest"
    )
    exact_duplicates = exact_duplicates.filter("id != original").select(
        "id", "original"
    )
    components = _find_duplicate_components(
        exact_duplicates, _build_candidate_groups(representatives), texts, config
    )
    results = sketches.select("id", "text_hash", "n_shingles").join(
        components, "id", "left"
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        component = coalesce(result["component"], result["id"])
        return {
            "n_shingles": result["n_shingles"],
            "component_id": component,
            "kept": component.eqNullSafe(result["id"]),
        }

    return join_results(documents, key, results.distinct(), build_output_columns)


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Words.of(texts.lower_ascii())
    text_indices = sequence_indices(words.offsets)
    is_shingle = (words.remaining() >= width) | run_start_mask(text_indices)
    shingles = words.shingles(width)[is_shingle]
    text_indices = text_indices[is_shingle]
    boundary_indices = np.arange(len(words.offsets))
    for text_shingles in np.split(
        shingles, np.searchsorted(text_indices, boundary_indices[1:-1])
    ):
        text_shingles.sort()
    is_first = run_start_mask(shingles, text_indices)
    return shingles[is_first], np.searchsorted(text_indices[is_first], boundary_indices)


def find_spanning_edges(
    shingle_sets: Texts, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield edges to each component's first set. Already connected sets are not compared again."""
    sizes = shingle_sets.sizes // 8
    bitsets = _build_shared_element_bitsets(
        shingle_sets.data.view(np.uint64), sizes_to_offsets(sizes)
    )
    unvisited = np.arange(len(sizes))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            node = frontier.pop()
            overlap = np.bitwise_count(bitsets[unvisited] & bitsets[node]).sum(
                axis=1, dtype=np.int64
            )
            is_match = 100 * overlap >= min_percent * (
                sizes[unvisited] + sizes[node] - overlap
            )
            yield from ((neighbour, root) for neighbour in unvisited[is_match])
            frontier.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]


def _build_shared_element_bitsets(
    elements: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Encode each set as a bitset over the elements that occur in at least two sets."""
    order = np.argsort(elements)
    is_run_start = run_start_mask(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    bit_indices = np.cumsum(is_run_start[is_shared]) - 1
    bitsets = np.zeros(
        (len(offsets) - 1, (bit_indices.max(initial=0) // 64 + 1)), np.uint64
    )
    flat_indices = sequence_indices(offsets)[order[is_shared]] * bitsets.shape[1] + (
        bit_indices >> 6
    )
    np.add.at(
        bitsets.reshape(-1),
        flat_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return bitsets


def _serialize_sets(elements: np.ndarray, offsets: np.ndarray) -> Texts:
    return Texts(elements.view(np.uint8), offsets * elements.itemsize)


def _compute_sketches(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    band_width = choose_band_width(
        config.min_percent / 100, config.signature_size, config.miss_rate
    )

    def sketch_batch(batch: Texts) -> Columns:
        elements, offsets = build_shingle_sets(batch, config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(elements, offsets, config.signature_size), band_width
        )
        serialized_sets = _serialize_sets(elements, offsets).to_bytes()
        band_offsets = np.arange(len(offsets)) * band_keys.shape[1]
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, serialized_sets), pa.binary()
            ),
            "bands": pa.ListArray.from_arrays(band_offsets, band_keys.ravel()),
        }

    schema = "n_shingles long, digest binary, bands array<long>"
    return with_text_columns(texts, "text", sketch_batch, schema).drop("text")


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Group representatives by `leader`, the minimum id of each LSH band they share."""
    bands = representatives.select("id", "n_shingles", explode("bands").alias("band"))
    band_stats = bands.groupBy("band").agg(
        F.min("id").alias("leader"), count("*").alias("size")
    )
    shared_bands = stage(band_stats.filter("size > 1").drop("size"), "bands")
    return stage(bands.join(shared_bands, "band").drop("band").distinct(), "circles")


def _find_duplicate_components(
    exact_duplicates: DataFrame,
    candidate_groups: DataFrame,
    texts: DataFrame,
    config: NearDedupConfig,
) -> DataFrame:
    """Compute connected components over exact-duplicate edges and verified candidate edges."""

    def compute_shingles(batch: Texts) -> Columns:
        return {
            "shingles": _serialize_sets(
                *build_shingle_sets(batch, config.shingle_words)
            ).to_arrow()
        }

    candidate_ids = broadcast_if_small(
        stage(candidate_groups.select("id").distinct(), "candidates")
    )
    candidates = texts.drop("text_hash").join(candidate_ids, "id", "semi")
    shingle_sets = with_text_columns(
        candidates, "text", compute_shingles, "shingles binary"
    ).drop("text")
    shingle_sets = stage(shingle_sets, "sets")

    def salt_groups(members: DataFrame) -> DataFrame:
        weight = col("n_shingles") + _ROW_WEIGHT
        return salt_skewed_groups(
            members, "leader", weight, config.part_weight, col("id")
        )

    members = salt_groups(candidate_groups)
    skewed_members = members.filter("parts > 1")
    replicated_leaders = skewed_members.select(
        "leader", "part", col("leader").alias("id")
    ).distinct()
    assignments = members.select("leader", "part", "id").union(replicated_leaders)
    components = connected_components(
        exact_duplicates.union(_verify_candidates(assignments, shingle_sets, config))
    )
    if skewed_members.isEmpty():
        return components

    remaining = stage(
        salt_groups(
            stage(_exclude_largest_component(skewed_members, components), "strays")
        ),
        "strays",
    )
    bucket_counts = stage(
        remaining.selectExpr("leader", "parts AS stray_parts").distinct(), "spread"
    )
    replicated_remaining = remaining.select(
        "leader", explode_range(col("circle_parts")), "part", "id"
    )
    replicated_members = skewed_members.join(bucket_counts, "leader")
    replicated_members = replicated_members.select(
        "leader", "part", explode_range(col("stray_parts")).alias("guests"), "id"
    )
    return connected_components(
        components.union(
            _verify_candidates(
                replicated_members.union(replicated_remaining), shingle_sets, config
            )
        )
    )


def _exclude_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members outside the largest component of their candidate group."""
    labelled = members.join(components, "id", "left")
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    sizes = labelled.groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        max_by("component", "count").alias("component")
    )
    remaining = labelled.join(
        stage(largest, "largest"), ["leader", "component"], "anti"
    )
    return remaining.select(
        "leader", "id", "n_shingles", col("parts").alias("circle_parts")
    )


def _verify_candidates(
    assignments: DataFrame, shingle_sets: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Group `assignments` by all columns except `id` and return each group's spanning edges."""
    group_cols = [name for name in assignments.columns if name != "id"]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for group in iter_groups(batches, *group_cols):
            ids = group["id"].to_pylist()
            pairs = find_spanning_edges(Texts.of(group["shingles"]), config.min_percent)
            edges += ({"id": ids[node], "other": ids[root]} for node, root in pairs)
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)
                edges = []
        yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)

    assignments = broadcast_if_small(stage(assignments, "seats"))
    partitioned_sets = (
        shingle_sets.join(assignments, "id")
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "id")
    )
    return partitioned_sets.mapInArrow(
        verify_partition, "id long, other long"
    ).distinct()
