"""Tests for source mixing: targets against a reference, and systematic sampling guarantees."""

import math
import random
from collections import defaultdict
from itertools import cycle

import pytest

from enrichflow.llm.mixing import (
    MixConfig,
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
)
from enrichflow.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    tokenize_whitespace,
)
from tests.support import to_multiset, settings


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([5, 2, 1])))
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 2 * sizes[name]]
        if not over_cap:
            return {**capped_targets, **shares}
        for name in over_cap:
            capped_targets[name] = 2 * sizes[name]
            del weights[name]


def test_mix_meets_targets_regardless_of_partitioning(spark, folder):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "￿", "🌱", None], [40, 1, 20, 8, 3, 9], k=3000
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 99), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1, "w " * 300_000, "hot"), (-2, None, "no words"), (None, "w w", "a")]
    rows += [(doc_id, text, "") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 5000)]
    docs_df = documents(spark, rows, ", source string")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    plan = source_mix(spark, folder.path).collect()
    assert to_multiset(row[:2] for row in plan) == to_multiset(
        (n, len(tokenize_whitespace(text))) for n, text, _ in rows
    )

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row[2:4] == (sizes[source], pytest.approx(target)) for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert {row.copies for row in source_rows if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        repartitioned_plan_df = plan_mix(
            docs_df.repartition(5), round_robin_weights([5, 2, 1])
        )
        assert to_multiset(
            repartitioned_plan_df.select("doc_id", "copies")
        ) == to_multiset((r.doc_id, r.copies) for r in plan)


def test_upsampling_preserves_columns_and_counts_duplicate_rows_once(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c d", "x"),
        (None, "e f", None),
        (3, "g h", "z"),
    ]
    docs_df = documents(spark, rows, ", source string")
    mixed_df = mix_sources(
        docs_df, weights_by_name({"x": 4, None: 1}), MixConfig(budget=1.25)
    )
    assert to_multiset(mixed_df.select("text", "copy_no")) == to_multiset(
        [("a b", 1), ("a b", 2), ("c d", 1), ("c d", 2), ("e f", 1)]
    )
    assert_columns_preserved(mixed_df.drop("copy_no"), docs_df)


def test_empty_table(spark):
    assert mix_sources(
        documents(spark, [], ", source string"), round_robin_weights([1])
    ).isEmpty()
