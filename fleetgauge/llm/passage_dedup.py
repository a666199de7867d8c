"""Remove passages that are near-duplicates of a passage in an earlier document.

1. Two similar passages consist mostly of shingles that occur in multiple documents. Only spans of
   such passages are kept as candidates, with no loss of recall.
2. The spans are partitioned into shards of bounded size, with related spans colocated. Within each
   shard, a compact window index finds and verifies duplicates among its own (resident) spans.
3. An unmatched passage may have a match in another shard. A match can lack only a few of its
   shingles, so it must contain one of the rarest (prefix filtering). The passage is sent as a probe
   (guest) to the shards where these first occur, and then to all shards that contain them.
4. A passage is sent only while it has a word that no duplicate covers yet, since a match would
   otherwise remove nothing new. This avoids shuffling the edges and junctions of passages that
   occur in millions of documents.
5. A passage is also not sent to every shard with a common shingle if its MinHashes show that a
   match needs a rarer one too. A shard with many probes is replicated, and each replica gets a
   bounded partition of them.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import (
    split_spans,
    merge_spans,
    splitmix64,
    sizes_to_offsets,
    sequence_indices,
    sequence_indices_at,
    concat_ranges,
    run_offsets,
    segmented_sum,
)
from fleetgauge.llm.blocks import BLOCK_BYTES, Block, Blocks, lookup_shared_keys
from fleetgauge.llm.compact_windows import (
    PassageDedupConfig,
    ShingleSpans,
    WindowIndex,
    count_flags_per_passage,
)
from fleetgauge.llm.frames import (
    Columns,
    explode_range,
    repartition_and_group,
    stage,
    salt_skewed_groups,
)
from fleetgauge.llm.texts import Texts, Words, merge_spans_by_text, group_spans_by_text

_PASSAGES_PER_SPAN = 2048
_RANK_BATCH_SIZE = 1 << 13

# `position` is the word offset of the span's start within its block.
_SPAN_SCHEMA = "block long, id long, position long, shingles binary, uses binary"
_SPAN_COLUMNS = [field.split()[0] for field in _SPAN_SCHEMA.split(",")]

# A search returns three kinds of rows: `repeat` is a duplicate from `position` to `end` with its
# `source_id`, `left` is an unmatched span, and `first` lists as `keys` the shingles whose first
# occurrence in the shard is in that id. The `shelf` column holds the shard id.
_RESULT_SCHEMA = f"kind string, shelf long, {_SPAN_SCHEMA}, end long, source_id long, keys array<long>"


def remove_repeated_passages(
    documents: DataFrame,
    config: PassageDedupConfig = PassageDedupConfig(),
    shingles_per_shard: int = 1 << 18,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that are similar to a passage in a document with a smaller id.

    Words are split on ASCII whitespace, and ASCII case is ignored. Passages are compared against
    the original input. Previously unseen words at the edges of a duplicate are kept.

    Returns every row with its deduplicated text, `n_words` (before removal) and `passages`: the
    `start` and `end` of each span of removed words, and the `source_id` of an earlier document that
    it duplicates. Null texts and texts shorter than a passage are unchanged. Rows with a null id
    are excluded from matching, and rows that share an id are not deduplicated against each other.
    Other columns pass through unless their names collide with the added columns.

    Args:
        shingles_per_shard: Number of shingles that a task indexes at once, and probes for at once.
        block_bytes: Number of bytes of text that a task scans at once.
    """
    blocks = Blocks(documents, id_col, text_col, block_bytes)
    num_buckets = blocks.buckets

    def extract_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        words, shingles, ids = _shingle_block(block, config)
        is_complete = words.remaining() >= config.shingle_words
        return shingles[is_complete], ids[is_complete]

    def find_candidates(block: Block, key_stats: pa.Table) -> pa.Table:
        return _find_candidate_spans(block, key_stats, num_buckets, config)

    def remove_duplicates(texts: Texts, duplicates: pa.Table) -> tuple[Texts, Columns]:
        words = Words.of(texts)
        dup_starts, ends, dup_sources = (
            duplicates[c].to_numpy() for c in ("position", "end", "source_id")
        )
        starts, ends = merge_spans_by_text(dup_starts, ends, words.offsets)
        source_ids = np.full(len(starts), np.iinfo(np.int64).max)
        np.minimum.at(source_ids, sequence_indices_at(starts, dup_starts), dup_sources)
        passages = group_spans_by_text(
            starts, ends, words.offsets, source_id=source_ids
        )
        cleaned = texts.without(words.starts[starts], words.ends[ends - 1])
        return cleaned, {"n_words": np.diff(words.offsets), "passages": passages}

    shared_keys = blocks.shared_keys(extract_shingles)
    spans = blocks.visit(
        shared_keys, find_candidates, f"{_SPAN_SCHEMA}, home long, size long"
    )
    duplicates = _find_repeats(stage(spans, "suspects"), config, shingles_per_shard)
    added_schema = (
        "n_words long, passages array<struct<start: long, end: long, source_id: long>>"
    )
    return blocks.rewrite(duplicates, remove_duplicates, added_schema)


def _shingle_block(
    block: Block, config: PassageDedupConfig
) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return a block's words, the shingle starting at each word, and each word's document id."""
    words = Words.of(block.texts.lower_ascii())
    return (
        words,
        words.shingles(config.shingle_words),
        block.ids[sequence_indices(words.offsets)],
    )


def _find_candidate_spans(
    block: Block, key_stats: pa.Table, num_buckets: int, config: PassageDedupConfig
) -> pa.Table:
    """Return the spans of passages that have enough shared shingles.

    `home` is the median, over a span's shingles, of the first document id that contains each.
    """
    words, shingles, ids = _shingle_block(block, config)
    freqs, first_ids = lookup_shared_keys(shingles, key_stats, num_buckets)
    starts = np.flatnonzero(words.remaining() >= config.words)
    starts = starts[
        count_flags_per_passage(freqs > 0, starts, config.shingles) >= config.min_common
    ]
    span_starts, span_ends = merge_spans_by_text(starts, starts + 1, words.offsets)
    span_starts, span_ends = split_spans(span_starts, span_ends, _PASSAGES_PER_SPAN)
    span_ends += config.shingles - 1

    log_freqs = np.where(first_ids < ids, np.ceil(4 * np.log1p(freqs)), 0).astype(
        np.uint8
    )
    median_ids = [
        np.sort(first_ids[start:end])[(end - start) // 2]
        for start, end in zip(span_starts, span_ends)
    ]
    return pa.table(
        {
            "block": np.full(len(span_starts), block.number),
            "id": ids[span_starts],
            "position": span_starts,
            **_serialize_spans(shingles, log_freqs, span_starts, span_ends),
            "home": np.array(median_ids, np.int64),
            "size": span_ends - span_starts,
        }
    )


def _serialize_spans(
    shingles: np.ndarray, freqs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    positions = concat_ranges(starts, ends - starts)
    offsets = sizes_to_offsets(ends - starts)

    def to_binary(values: np.ndarray) -> pa.Array:
        return (
            Texts(values.view(np.uint8), offsets * values.itemsize)
            .to_arrow()
            .cast("binary")
        )

    return {
        "shingles": to_binary(shingles[positions]),
        "uses": to_binary(freqs[positions]),
    }


def _find_repeats(
    spans: DataFrame, config: PassageDedupConfig, shingles_per_shard: int
) -> DataFrame:
    num_shards = -(-(spans.agg(F.sum("size")).first()[0] or 1) // shingles_per_shard)
    salted = salt_skewed_groups(
        spans, "home", col("size"), shingles_per_shard // 2, col("id")
    )
    shard_id = pmod(xxhash64("home", "part"), num_shards).alias("shelf")
    resident_spans = salted.select(
        shard_id, *_SPAN_COLUMNS, lit(True).alias("is_resident")
    )
    parallelism = spans.sparkSession.sparkContext.defaultParallelism
    empty_result = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA)).empty_table()

    def apply_per_group(
        group_cols: list[str],
        rows: DataFrame,
        func: Callable[[pa.Table], list[pa.Table]],
        max_tasks: int,
    ) -> DataFrame:
        def process_group(table: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [empty_result, *func(table)], promote_options="default"
            )

        num_tasks = min(max_tasks, max(max_tasks // 4, parallelism))
        return stage(
            repartition_and_group(rows, num_tasks, *group_cols).applyInArrow(
                process_group, _RESULT_SCHEMA
            ),
            "findings",
        )

    def find_unresolved(results: DataFrame, prune_by_minhash: bool) -> DataFrame:
        return apply_per_group(
            ["block"],
            results,
            lambda rows: _find_unresolved_spans(rows, config, prune_by_minhash),
            num_shards,
        )

    def match_within_shard(rows: pa.Table) -> list[pa.Table]:
        return _SearchShard(rows, config).search_among_residents()

    def match_probes(rows: pa.Table) -> list[pa.Table]:
        return _SearchShard(rows, config).search_for_guests()

    def search_other_shards(unresolved: DataFrame, key_shards: DataFrame) -> DataFrame:
        # Force sort-merge joins: key shards and routes are so compact on disk that Spark would
        # otherwise broadcast millions of rows.
        key_matches = _keys(unresolved).join(key_shards.hint("merge"), "key")
        earlier_matches = key_matches.where("first_id < id AND host != shelf")
        routes = stage(
            earlier_matches.select("block", "position", "size", "host").distinct(),
            "visits",
        )
        if routes.isEmpty():
            return unresolved.limit(0)
        search_input, num_partitions = _partition_probe_spans(
            resident_spans, unresolved, routes, shingles_per_shard
        )
        return apply_per_group(
            ["shelf", "part"], search_input, match_probes, num_partitions
        )

    local_results = apply_per_group(
        ["shelf"], resident_spans, match_within_shard, num_shards
    )
    results = local_results.where("kind != 'first'")
    unresolved = find_unresolved(results, prune_by_minhash=False)
    key_shards = _find_shards_for_keys(
        local_results.where("kind = 'first'"), unresolved
    )
    results = results.union(
        search_other_shards(unresolved, _keep_first_shard_per_key(key_shards))
    )
    results = results.union(
        search_other_shards(find_unresolved(results, prune_by_minhash=True), key_shards)
    )
    return results.where("kind = 'repeat'").select(
        "block", "position", "end", "source_id"
    )


def _partition_probe_spans(
    resident_spans: DataFrame,
    unresolved: DataFrame,
    routes: DataFrame,
    shingles_per_shard: int,
) -> tuple[DataFrame, int]:
    """Split each shard's probes into partitions of about `shingles_per_shard` shingles.

    A shard's resident spans are replicated to each of its partitions. Returns the combined rows
    and the total number of partitions.
    """
    partitions_needed = ceil(F.sum("size") / shingles_per_shard).alias("parts")
    partition_counts = stage(
        routes.groupBy("host").agg(partitions_needed), "guest-parts"
    )
    partition_id = pmod(xxhash64("host", "block", "position"), col("parts"))
    probes = unresolved.join(
        routes.join(partition_counts, "host").hint("merge"), ["block", "position"]
    )
    target_spans = resident_spans.join(
        partition_counts.withColumnRenamed("host", "shelf"), "shelf"
    )
    replicas = target_spans.select(
        *resident_spans.columns, explode_range(col("parts")).alias("part")
    )
    combined = replicas.union(
        probes.select("host", *_SPAN_COLUMNS, lit(False), partition_id)
    )
    return combined, partition_counts.agg(F.sum("parts")).first()[0]


def _keys(results: DataFrame) -> DataFrame:
    size = octet_length("uses").alias("size")
    key = explode("keys").alias("key")
    with_size = results.select("block", "position", "id", "shelf", size, "keys")
    return with_size.select("*", key).drop("keys")


def _find_shards_for_keys(
    first_occurrences: DataFrame, unresolved: DataFrame
) -> DataFrame:
    """List each shard (`host`) containing a key of an unresolved span, with the key's `first_id` there."""
    key_shards = _keys(first_occurrences).selectExpr(
        "key", "shelf AS host", "id AS first_id"
    )
    probe_keys = stage(_keys(unresolved).select("key").distinct(), "wanted-keys")
    return stage(key_shards.join(probe_keys, "key", "semi"), "hosts")


def _keep_first_shard_per_key(key_shards: DataFrame) -> DataFrame:
    """Keep the shard with the smallest `first_id` for each key."""
    aggs = F.min("first_id").alias("first_id"), min_by("host", "first_id").alias("host")
    return stage(key_shards.groupBy("key").agg(*aggs), "first-hosts")


def _find_unresolved_spans(
    results: pa.Table, config: PassageDedupConfig, prune_by_minhash: bool
) -> list[pa.Table]:
    """Filter a block's unmatched passages to those whose match would remove additional words.

    Each run of these passages is returned with its rarest shingles as `keys`.
    """
    duplicates, unmatched = (
        results.filter(pc.field("kind") == kind) for kind in ("repeat", "left")
    )
    if not unmatched.num_rows:
        return []
    _, offsets, shingles, freqs = spans = _deserialize_spans(unmatched)
    starts = spans.passages(config.shingles)
    seen_starts, sizes = _find_seen_word_ranges(freqs, starts, starts, config)
    positions = _locate_shingles(unmatched, offsets, seen_starts)["position"]
    dup_starts, dup_ends = merge_spans(
        duplicates["position"].to_numpy(), duplicates["end"].to_numpy()
    )
    starts = starts[
        np.append(dup_ends, 0)[sequence_indices_at(dup_starts, positions)]
        < positions + sizes
    ]

    run_bounds = _passage_run_offsets(starts, offsets)
    run_ids, rarest = _select_rarest_shingles(
        spans, starts, sequence_indices(run_bounds), config, prune_by_minhash
    )
    probe_keys = pd.DataFrame({"run": run_ids, "key": shingles[rarest].view(np.int64)})
    run_ids, keys = probe_keys.drop_duplicates().to_numpy().T
    keys = pa.ListArray.from_arrays(
        np.searchsorted(run_ids, np.arange(len(run_bounds))), keys
    )
    return [
        _build_remaining_spans(unmatched, spans, starts, config).append_column(
            "keys", keys
        )
    ]


class _SearchShard:
    """The spans that one task searches: a shard's resident spans and any probes from other shards."""

    def __init__(self, rows: pa.Table, config: PassageDedupConfig):
        self._rule = config
        if not rows["is_resident"].to_numpy().all():
            rows = rows.filter(_is_probe_or_candidate(rows, config))
        self._rows = rows.sort_by(
            [(name, "ascending") for name in ("id", "block", "position")]
        )
        self._is_resident = self._rows["is_resident"].to_numpy()
        self._stretches = _deserialize_spans(self._rows)
        self._index = WindowIndex(self._stretches, config)

    def search_among_residents(self) -> list[pa.Table]:
        ids, offsets, shingles, _ = self._stretches
        first_positions = np.flatnonzero(~pd.Index(shingles).duplicated())
        key_offsets = np.searchsorted(first_positions, offsets)
        keys = shingles[first_positions].view(np.int64)
        key_columns = {
            "shelf": self._rows["shelf"],
            "keys": pa.ListArray.from_arrays(key_offsets, keys),
        }
        duplicates, unmatched = self._search(self._is_resident)
        remaining = _build_remaining_spans(
            self._rows, self._stretches, unmatched, self._rule
        )
        return [
            _build_result_table("first", {"id": ids, **key_columns}),
            duplicates,
            remaining,
        ]

    def search_for_guests(self) -> list[pa.Table]:
        return [self._search(~self._is_resident)[0]]

    def _search(self, span_mask: np.ndarray) -> tuple[pa.Table, np.ndarray]:
        """Return the duplicates in the selected spans and the starts of the unmatched passages."""
        starts = self._stretches.passages(self._rule.shingles, span_mask)
        seen_counts = count_flags_per_passage(
            self._stretches.uses > 0, starts, self._rule.shingles
        )
        starts = starts[seen_counts >= self._rule.min_common]
        matches = self._index.match(starts, self._is_resident)
        is_matched = matches >= 0
        return (
            self._repeats(starts[is_matched], matches[is_matched]),
            starts[~is_matched],
        )

    def _repeats(self, starts: np.ndarray, matches: np.ndarray) -> pa.Table:
        """Merge consecutive matched passages into word spans."""
        ids, offsets, _, freqs = self._stretches
        run_bounds = _passage_run_offsets(starts, offsets)
        seen_starts, sizes = _find_seen_word_ranges(
            freqs, starts[run_bounds[:-1]], starts[run_bounds[1:] - 1], self._rule
        )
        columns = _locate_shingles(self._rows, offsets, seen_starts)
        columns["end"] = columns["position"] + sizes
        columns["source_id"] = ids[
            sequence_indices_at(offsets, np.minimum.reduceat(matches, run_bounds[:-1]))
        ]
        return _build_result_table("repeat", columns)


def _passage_run_offsets(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive passages within the same span."""
    return run_offsets(
        starts - np.arange(len(starts)), sequence_indices_at(offsets, starts)
    )


def _find_seen_word_ranges(
    freqs: np.ndarray,
    first_starts: np.ndarray,
    last_starts: np.ndarray,
    config: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each run of passages to its first and last shingle seen in an earlier document.

    Returns the start of each range and its length in words.
    """
    seen = np.flatnonzero(freqs)
    first_seen = seen[np.searchsorted(seen, first_starts)]
    last_seen = seen[np.searchsorted(seen, last_starts + config.shingles) - 1]
    return first_seen, last_seen - first_seen + config.shingle_words


def _build_remaining_spans(
    rows: pa.Table, spans: ShingleSpans, starts: np.ndarray, config: PassageDedupConfig
) -> pa.Table:
    """Build one unmatched span from each run of the passages at `starts`."""
    _, offsets, shingles, freqs = spans
    run_bounds = _passage_run_offsets(starts, offsets)
    span_starts = starts[run_bounds[:-1]]
    span_ends = starts[run_bounds[1:] - 1] + config.shingles
    serialized = _serialize_spans(shingles, freqs, span_starts, span_ends)
    return _build_result_table(
        "left", {**_locate_shingles(rows, offsets, span_starts), **serialized}
    )


def _locate_shingles(
    rows: pa.Table, offsets: np.ndarray, shingle_indices: np.ndarray
) -> dict[str, np.ndarray]:
    span_indices = sequence_indices_at(offsets, shingle_indices)
    names = ("shelf", "block", "id", "position")
    columns = {name: rows[name].to_numpy()[span_indices] for name in names}
    columns["position"] += shingle_indices - offsets[span_indices]
    return columns


def _build_result_table(kind: str, columns: Columns) -> pa.Table:
    return pa.table({"kind": pa.repeat(kind, len(columns["id"])), **columns})


def _select_rarest_shingles(
    spans: ShingleSpans,
    starts: np.ndarray,
    run_ids: np.ndarray,
    config: PassageDedupConfig,
    prune_by_minhash: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each run of passages with the positions of shingles, one of which any match must contain.

    Each passage contributes one more shingle than a match may lack. Shingles that occur in no
    earlier document are skipped. With `prune_by_minhash`, selection stops as soon as it covers
    more MinHashes than a match may differ in.
    """
    _, _, shingles, freqs = spans
    packed_pairs = [np.empty(0, np.int64)]
    for batch_start in range(0, len(starts), _RANK_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _RANK_BATCH_SIZE)
        positions = starts[batch, None] + np.arange(config.shingles)
        ranked = np.sort(freqs[positions].astype(np.int64) << 32 | positions, axis=1)
        rarest = ranked[:, : config.shingles - config.min_common + 1]
        rarest_positions = rarest & 0xFFFFFFFF
        is_needed = rarest >> 32 > 0
        if prune_by_minhash:
            lost_counts = _count_lost_minhashes(
                shingles[positions], rarest_positions - starts[batch, None], config
            )
            is_needed[:, 1:] &= (
                lost_counts[:, :-1] <= config.hashes - config.min_agreeing
            )
        packed_pairs.append(
            pd.unique((run_ids[batch, None] << 32 | rarest_positions)[is_needed])
        )
    return np.divmod(np.sort(np.concatenate(packed_pairs)), 1 << 32)


def _count_lost_minhashes(
    passages: np.ndarray, positions: np.ndarray, config: PassageDedupConfig
) -> np.ndarray:
    """Count the MinHashes that must differ if a match lacks the shingles in each prefix of `positions`."""
    lost_counts = np.zeros(positions.shape, np.int64)
    for seed in range(config.hashes):
        hashes = splitmix64(passages, seed)
        is_min = np.take_along_axis(hashes, positions, axis=1) == hashes.min(
            axis=1, keepdims=True
        )
        lost_counts += np.logical_or.accumulate(is_min, axis=1)
    return lost_counts


def _deserialize_spans(rows: pa.Table) -> ShingleSpans:
    shingles = Texts.of(rows["shingles"]).data.view(np.uint64)
    freqs = Texts.of(rows["uses"])
    return ShingleSpans(rows["id"].to_numpy(), freqs.offsets, shingles, freqs.data)


def _is_probe_or_candidate(rows: pa.Table, config: PassageDedupConfig) -> np.ndarray:
    """Flag the probes, and the resident spans that contain enough probe shingles to match one."""
    _, offsets, shingles, _ = _deserialize_spans(rows)
    is_probe = np.repeat(~rows["is_resident"].to_numpy(), np.diff(offsets))
    occurs_in_probe = pc.is_in(shingles, pa.array(shingles[is_probe])).to_numpy(
        zero_copy_only=False
    )
    return segmented_sum(occurs_in_probe, offsets) >= config.min_common
