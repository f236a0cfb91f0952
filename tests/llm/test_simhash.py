"""Test SimHash connected components against a brute-force pairwise comparison."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from enrichflow.llm import simhash
from enrichflow.llm.queries import simhash_dedup
from enrichflow.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_simhash_components,
)
from enrichflow.llm.vantage_tree import (
    find_close_pairs,
    build_shard_tree,
    route_to_shards,
    build_projections,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    find_connected_components,
    documents,
    replace_words,
    lower,
    random_text,
    tokenize_whitespace,
)
from tests.support import to_multiset


def fingerprint(text):
    words = tokenize_whitespace(lower(text))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_sharded_trees_find_exactly_the_close_pairs(max_distance):
    rng = np.random.default_rng(max_distance)
    centres = rng.integers(2**64, size=600, dtype=np.uint64)
    # Skew the data by clustering a third of the points around one centre.
    points = np.concatenate([np.repeat(centres, 4), np.repeat(centres[0], 1200)])
    for _ in range(3):
        points ^= np.uint64(1) << rng.integers(64, size=len(points), dtype=np.uint64)
    points = np.unique(points)

    actual_pairs, mean_shard_size_sum = set(), 0
    for projection in build_projections(max_distance):
        shards = list(
            route_to_shards(
                points, build_shard_tree(points[::8], projection, per_shard=64)
            )
        )
        assert len(shards) > 6 and sum(
            len(primaries) for _, primaries, _ in shards
        ) == len(points)
        for _, primaries, replicas in shards:
            mean_shard_size_sum += (len(primaries) + len(replicas)) / len(shards)
            for a, b in find_close_pairs(points, primaries, replicas, projection):
                actual_pairs |= set(zip(np.minimum(a, b), np.maximum(a, b)))
    is_close = np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    assert actual_pairs == set(zip(*np.nonzero(is_close)))
    assert mean_shard_size_sum < 0.3 * len(points) * len(
        build_projections(max_distance)
    )


@pytest.mark.parametrize("max_distance", [1, 4])
def test_pruning_preserves_components_of_dense_clusters_with_fewer_pairs(max_distance):
    # Mimic near-duplicates: in each cluster, a few bits flip often and the rest rarely.
    rng = np.random.default_rng(max_distance)
    clusters = []
    for size in (20_000, 3000, 300):
        flips = rng.random((size, 64)) < rng.permutation(0.5 * 0.85 ** np.arange(64))
        clusters.append(
            np.packbits(flips).view(np.uint64) ^ rng.integers(2**64, dtype=np.uint64)
        )
    points = rng.permutation(np.unique(np.concatenate(clusters)))
    primaries, replicas = np.split(np.arange(len(points)), [len(points) * 3 // 4])

    def find_components(projection, prune):
        parents, pair_count = np.arange(len(points)), 0
        component_of = partial(simhash._find_roots, parents) if prune else np.asarray
        for a, b in find_close_pairs(
            points, primaries, replicas, projection, component_of
        ):
            simhash._union(parents, a, b)
            pair_count += len(a)
        return simhash._find_roots(parents, np.arange(len(points))), pair_count

    for projection in build_projections(max_distance):
        (expected, full_count), (actual, pair_count) = find_components(
            projection, False
        ), find_components(projection, True)
        assert np.array_equal(actual, expected) and len(set(actual)) > len(clusters)
        assert pair_count < max(full_count / 4, 10 * len(points))


def test_report_matches_reference_on_edge_case_texts(spark, folder):
    base = random_text("base", 400)
    variants = [
        replace_words(base, *range(0, 20 * num_edits, 20)) for num_edits in range(12)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB",
        "a b c d e",
        "x " * 9,
        random_text("long", 12_000),
        *variants,
        base,
    ]
    documents(spark, enumerate(texts, -3)).write.parquet(f"{folder}/documents.parquet")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in enumerate(texts, -3)}
    expected = brute_force_components(fingerprints)
    assert to_multiset(simhash_dedup(spark, folder.path)) == to_multiset(
        (doc_id, f"{bits:016x}", expected[doc_id])
        for doc_id, bits in fingerprints.items()
    )


def test_components_match_brute_force_with_many_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SAMPLED_PER_SHARD", 8)
    texts = [replace_words(random_text(i % 150, 300), i % 299) for i in range(600)]
    docs = documents(spark, enumerate(texts))
    rows = find_simhash_components(docs, SimHashConfig(shard_size=40)).collect()
    expected = brute_force_components(
        {row.doc_id: row.fingerprint % 2**64 for row in rows}
    )
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert 150 <= len(set(expected.values())) < 450


def test_keeps_one_row_per_component(spark):
    a, b, c = (random_text(seed, 40) for seed in "abc")
    rows = [
        (2, a),
        (2, a),
        (5, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(2, a), (2, b), (None, c), (7, None)]
    )
    assert_columns_preserved(deduped_df, docs)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
