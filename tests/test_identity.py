"""Tests for merge resolution and duplicate detection on long chains, cycles and skewed keys."""

import random
from itertools import pairwise

import pytest

from enrichflow.operators import balance
from enrichflow.operators.identity import find_duplicate_groups, resolve_merge_chains
from tests.support import to_multiset

POINTERS_SCHEMA = "vanid bigint, points_to bigint"
EXTERNAL_IDS_SCHEMA = "vanid bigint, id_type string, external_id string"


@pytest.fixture(autouse=True)
def salt_small_groups(monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_SALT", 50)


def test_merge_chains_resolve_to_survivor_or_flag_cycle(spark):
    chain_edges = [(n, n + 1) for n in range(70)]
    fan_in_edges = [(n, 69) for n in range(1000, 1200)]
    cycle_with_tail = [(201, 202), (202, 203), (203, 201), (204, 201), (205, 204)]
    resolved_df = resolve_merge_chains(
        spark.createDataFrame(
            chain_edges + fan_in_edges + cycle_with_tail, POINTERS_SCHEMA
        )
    )
    assert to_multiset(resolved_df) == to_multiset(
        [(vanid, target, 70, 70 - vanid, False) for vanid, target in chain_edges]
        + [(vanid, target, 70, 2, False) for vanid, target in fan_in_edges]
        + [(vanid, target, None, None, True) for vanid, target in cycle_with_tail]
    )


def test_resolve_merge_chains_handles_empty_input(spark):
    assert resolve_merge_chains(spark.createDataFrame([], POINTERS_SCHEMA)).isEmpty()


def test_duplicate_groups_span_long_chains_and_skewed_external_ids(spark):
    chain_ids = random.Random(1).sample(range(100, 400), 300)
    chain_rows = [
        (vanid, "dwid", f"D{n}")
        for n, pair in enumerate(pairwise(chain_ids))
        for vanid in pair
    ]
    hot_key_rows = [(vanid, "formid", "7") for vanid in range(1000, 1400)]
    groups_df = find_duplicate_groups(
        spark.createDataFrame(chain_rows + hot_key_rows * 2, EXTERNAL_IDS_SCHEMA)
    )
    assert to_multiset(groups_df) == to_multiset(
        [(vanid, 100, 300) for vanid in chain_ids]
        + [(vanid, 1000, 400) for vanid, *_ in hot_key_rows]
    )


def test_placeholder_ids_and_near_matches_do_not_link_contacts(spark):
    invalid_ids = [
        ("dwid", "0"),
        ("dwid", ""),
        ("dwid", "  "),
        ("dwid", None),
        (None, "5"),
    ]
    rows = [(vanid, *identifier) for vanid in (1, 2) for identifier in invalid_ids]
    rows += [
        (1, "dwid", "07"),
        (2, "dwid", "7"),
        (2, "DWID", "07"),
        (None, "dwid", "07"),
    ]
    groups_df = find_duplicate_groups(spark.createDataFrame(rows, EXTERNAL_IDS_SCHEMA))
    assert to_multiset(groups_df) == to_multiset([(1, 1, 1), (2, 2, 1)])
