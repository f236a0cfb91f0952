"""Test that skew-resistant joins and rankings return exact results."""

import random

import pytest
from pyspark.sql import functions as F

from enrichflow.operators import balance
from enrichflow.operators.ranking import max_row_per_group, with_global_row_number
from tests.support import to_multiset, physical_plan, settings

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a skewed table (one third hot key, one third null keys) and a lookup table."""
    monkeypatch.setattr(balance, "ROWS_PER_SALT", 20)
    rows = [([7, None, n][n % 3], n) for n in range(3000)]
    lookup_rows = [(key, f"value {key}") for key in [None, *range(1, 3000, 2)]]
    return (
        spark.createDataFrame(rows, "key bigint, n bigint"),
        spark.createDataFrame(lookup_rows, "key bigint, value string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    skewed_df, lookup_df = skewed
    joined_df = balance.salted_join(skewed_df, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_hot_keys_are_bounded_by_row_fraction_without_a_limit(skewed, monkeypatch):
    monkeypatch.setattr(balance, "HOT_KEY_DIVISOR", 1)
    skewed_df, lookup_df = skewed
    joined_df = balance.salted_join(skewed_df, lookup_df, ["key"])
    assert "TakeOrdered" not in physical_plan(
        joined_df
    ) and "Limit" not in physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark, skewed):
    def max_partition_fraction(joined_df):
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("n"), F.count("value")
        )
        return max(row[1] for row in partition_counts_df.collect()) / 3000

    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert max_partition_fraction(skewed[0].join(skewed[1], "key", "left")) > 1 / 3
        assert max_partition_fraction(balance.salted_join(*skewed, ["key"])) < 1 / 5
        duplicates_df = spark.range(0, 3000, 1, 100).selectExpr("7L AS key", "1L AS n")
        assert (
            max_partition_fraction(
                balance.salted_join(duplicates_df, skewed[1], ["key"])
            )
            < 1 / 3
        )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(1).sample(range(10**12), 2000)
    df = spark.createDataFrame([(value,) for value in values], "value bigint")
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        numbered_df = with_global_row_number(df, ["value"], "place").select(
            "place", "value"
        )
        assert len(numbered_df.inputFiles()) > 1
        assert to_multiset(numbered_df) == to_multiset(enumerate(sorted(values), 1))


def test_max_row_per_group_orders_by_code_point_with_nulls_lowest(spark):
    rows = [
        (1, None, "z"),
        (1, "", None),
        (2, chr(0xFFFF), "a"),
        (2, "🌱", "b"),
        (3, None, None),
    ]
    df = spark.createDataFrame(rows, "key int, first string, second string")
    result = max_row_per_group(df, ["key"], ["first", "second"])
    assert to_multiset(result) == to_multiset(
        [(1, "", None), (2, "🌱", "b"), (3, None, None)]
    )
