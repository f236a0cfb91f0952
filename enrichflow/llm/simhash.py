"""Near-duplicate detection with SimHash and an exact search in vantage-point trees.

Fingerprints are deduplicated first, so any number of exact copies becomes a single point. The top
levels of each tree partition the points into shards that overlap at their boundaries, each task
searches its shard with the remaining levels, and a distributed union-find merges the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from enrichflow.llm.steps import (
    Checkpoint,
    select_with_doc_key,
    run_step,
    repartition_if_small,
    join_decisions,
)
from enrichflow.llm.texts import (
    WHITESPACE_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_batches,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from enrichflow.llm.vantage_tree import (
    find_close_pairs,
    build_shard_tree,
    route_to_shards,
    build_projections,
)
from enrichflow.operators.graphs import find_component_roots
from enrichflow.session import get_task_slots

HASH_SEED = 42

_IDENTITY_COLUMNS = ("doc_id", "text")
_SAMPLED_PER_SHARD = 64
_MIN_SHARD_SIZE = 2048


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Documents match within a Hamming distance of ``max_distance`` bits.

    Fingerprints are computed from shingles of ``shingle_words`` words. The other two settings never
    affect results: each shard owns about ``shard_size`` fingerprints, and the trees that assign
    shards are fitted on a sample of at most ``max_sample`` fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 200_000
    max_sample: int = 4_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "A shingle needs a word, and the distance must be 0 to 63 bits"
            )


def fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on whitespace, ASCII-lowercased and joined with a single space. A text with too
    few words forms one shingle, and a text with no words has fingerprint zero.
    """
    words = WordBatch(texts, WHITESPACE_TABLE.lower())
    data, offsets = words.joined
    shingle_counts = np.minimum(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1)
    )
    shingle_starts = concat_ranges(words.firsts[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words, np.repeat(words.firsts[1:], shingle_counts)
    )
    byte_ranges = zip(
        offsets[shingle_starts].tolist(), (offsets[shingle_ends] - 1).tolist()
    )
    hashes = np.array(
        [xxh64_intdigest(data[start:end], HASH_SEED) for start, end in byte_ranges],
        np.uint64,
    )

    bit_counts = np.zeros((len(texts), 64), np.int32)
    for i, text_hashes in enumerate(
        np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    ):
        np.unpackbits(text_hashes.view(np.uint8)).reshape(-1, 64).sum(
            0, np.int32, bit_counts[i]
        )
    return np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)


def find_simhash_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``fingerprint`` and the connected component per input row.

    ``component_id`` is the smallest id in the row's component, including its own. Rows with a null
    id are matched like any other; a component with only null ids is identified by its ``root``
    fingerprint alone. Identical rows get identical results, and all texts without words match.
    """
    keyed = repartition_if_small(select_with_doc_key(docs, _IDENTITY_COLUMNS))
    fingerprinted = map_texts(
        keyed,
        lambda texts: {"fingerprint": fingerprints(texts, config.shingle_words)},
        "fingerprint bigint",
        keep=["doc_id", "doc_key"],
    )
    fingerprinted = run_step(
        fingerprinted.select("row.*", "fingerprint"), "fingerprints"
    ).rows
    points = run_step(fingerprinted.select("fingerprint").distinct(), "points")

    roots = find_component_roots(_build_edges(points, config)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = fingerprinted.join(roots, "fingerprint", "left")
    with_roots = run_step(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "rooted"
    ).rows
    component_ids = run_step(
        with_roots.groupBy("root").agg(F.min("doc_id").alias("component_id")), "names"
    )
    return with_roots.join(component_ids.rows, "root").select(
        *fingerprinted.columns, "component_id", "root"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns.

    Exactly one row per component is kept, even if ids are null or duplicated.
    """
    components = find_simhash_components(docs, config)
    min_id_rows = components.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    representatives = min_id_rows.groupBy("root").agg(F.min("doc_key").alias("doc_key"))
    return join_decisions(
        docs, _IDENTITY_COLUMNS, representatives.select("doc_key")
    ).select("row.*")


def _build_edges(points: Checkpoint, config: SimHashConfig) -> DataFrame:
    """Build edges ``a``-``b`` with the same connected components as the graph of all close pairs.

    Each shard emits at most one edge per point, so output is linear even for a dense cluster.
    """
    projections = build_projections(config.max_distance)
    sample = _sample_points(points, config)
    trees = [
        build_shard_tree(sample, projection, _SAMPLED_PER_SHARD)
        for projection in projections
    ]

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            hashes = batch["fingerprint"].to_numpy()
            for tree_index, tree in enumerate(trees):
                shard_ids, *index_groups = zip(
                    *route_to_shards(hashes.view(np.uint64), tree)
                )
                for is_primary, indices_by_shard in zip((True, False), index_groups):
                    point_indices = np.concatenate(indices_by_shard)
                    yield {
                        "view": np.full(len(point_indices), tree_index),
                        "shard": np.repeat(
                            shard_ids, [len(indices) for indices in indices_by_shard]
                        ),
                        "at_home": np.full(len(point_indices), is_primary),
                        "fingerprint": hashes[point_indices],
                    }

    def search_shard(shard: pa.Table) -> pa.Table:
        hashes = shard["fingerprint"].to_numpy()
        is_primary = shard["at_home"].to_numpy()
        index_groups = np.flatnonzero(is_primary), np.flatnonzero(~is_primary)
        projection = projections[shard["view"][0].as_py()]
        parents = np.arange(len(hashes))
        for a, b in find_close_pairs(
            hashes.view(np.uint64),
            *index_groups,
            projection,
            partial(_find_roots, parents),
        ):
            _union(parents, a, b)
        has_parent = parents != np.arange(len(hashes))
        return pa.table({"a": hashes[parents[has_parent]], "b": hashes[has_parent]})

    schema = "view int, shard int, at_home boolean, fingerprint bigint"
    assignments = map_batches(points.rows, assign_shards, schema)
    # Shards are small in bytes but expensive to search, so Spark must not coalesce them by size.
    num_partitions = max(
        get_task_slots(assignments.sparkSession),
        len(trees) * points.size // config.shard_size,
    )
    shards = assignments.repartition(num_partitions, "view", "shard").groupBy(
        "view", "shard"
    )
    return shards.applyInArrow(search_shard, "a bigint, b bigint")


def _sample_points(points: Checkpoint, config: SimHashConfig) -> np.ndarray:
    """Sample about ``_SAMPLED_PER_SHARD`` points per target shard."""
    points_per_slot = points.size // get_task_slots(points.rows.sparkSession)
    shard_size = min(config.shard_size, max(_MIN_SHARD_SIZE, points_per_slot))
    if points.size <= shard_size:
        return np.empty(0, np.uint64)
    sample_modulus = 1 + max(
        shard_size // _SAMPLED_PER_SHARD, points.size // config.max_sample
    )
    sampled = points.rows.filter(F.xxhash64("fingerprint") % sample_modulus == 0)
    return np.sort(
        sampled.limit(config.max_sample)
        .toArrow()["fingerprint"]
        .to_numpy()
        .view(np.uint64)
    )


def _union(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge each pair's sets in a union-find forest where no parent is greater than its child."""
    while len(a):
        a = _find_roots(parents, a)
        b = _find_roots(parents, b)
        disjoint = a != b
        a, b = np.minimum(a[disjoint], b[disjoint]), np.maximum(
            a[disjoint], b[disjoint]
        )
        np.minimum.at(parents, b, a)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while not np.array_equal(
        ancestors := parents[nodes], next_ancestors := parents[ancestors]
    ):
        parents[nodes] = next_ancestors
    return ancestors
