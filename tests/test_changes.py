"""Tests for change detection and prioritization of contacts due for sync."""

from datetime import date, timedelta

import pytest

from enrichflow.operators import changes
from enrichflow.queries.changes import limit_batch
from tests.support import parse_timestamp, to_multiset


@pytest.fixture(scope="module")
def tables(spark):
    """Return contacts, history and errors DataFrames with one contact per test case."""
    cases = {
        1: ("2021-03-01 10:00", []),
        2: ("2021-03-01 10:00", ["02/01/2021"]),
        3: ("2021-03-01 10:00", ["02/01/2021", "03/02/2021"]),
        4: ("2021-03-01 00:00", ["03/01/2021"]),
        5: ("2021-03-01 00:00:00.000001", ["03/01/2021"]),
        6: ("2021-03-01 10:00", []),
        7: ("2021-01-01 10:00", ["12/31/2020", "01/02/2021"]),
        8: (None, ["01/02/2021"]),
        9: (None, ["2021-01-02", None]),
        None: ("2021-03-01 10:00", ["01/01/2020"]),
    }
    edits = [
        (vanid, modified_at and parse_timestamp(modified_at))
        for vanid, (modified_at, _) in cases.items()
    ]
    syncs = [
        (vanid, sync_date)
        for vanid, (_, sync_dates) in cases.items()
        for sync_date in sync_dates
    ]
    return (
        spark.createDataFrame(edits * 2, "vanid bigint, datemodified timestamp_ntz"),
        spark.createDataFrame(syncs * 2, "vanid bigint, date_updated string"),
        spark.createDataFrame([(6,), (6,), (None,)], "vanid bigint"),
    )


def ids(df):
    return sorted((row.vanid for row in df.collect()), key=lambda vanid: vanid or 0)


def test_new_and_stale_contacts_are_due_unless_failed(tables):
    assert ids(changes.due_contacts(*tables)) == [1, 2, 5, 9]


def test_no_contacts_are_excluded_without_error_table(tables):
    assert ids(changes.due_contacts(*tables[:2])) == [1, 2, 5, 6, 9]


def test_string_date_comparison_causes_redundant_fetch_across_year_boundary(tables):
    due_df = changes.find_due_by_string_comparison(*tables)
    assert (ids(due_df.filter("needless")), ids(due_df.filter("NOT needless"))) == (
        [7],
        [1, 2, 5, 9],
    )


def test_merged_id_uses_sync_history_of_merge_target(spark, tables):
    pointers_df = spark.createDataFrame(
        [(1, 3), (2, 7), (9, 99)], "vanid bigint, points_to bigint"
    )
    due_df = changes.filter_due_after_merges(
        changes.due_contacts(*tables), tables[1], pointers_df
    )
    assert ids(due_df) == [2, 5, 9]


@pytest.mark.parametrize("failed", [[], [2], [2, None]])
def test_null_aware_exclusion_matches_sql_not_in(spark, failed):
    contacts_df = spark.createDataFrame([(1,), (2,), (None,)], "vanid bigint")
    errors_df = spark.createDataFrame([(vanid,) for vanid in failed], "vanid bigint")
    expected_df = spark.sql(
        "SELECT * FROM {c} WHERE vanid NOT IN (FROM {e})", c=contacts_df, e=errors_df
    )
    assert to_multiset(
        changes.exclude_failed(contacts_df, errors_df, null_aware=True)
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("largest_top_k", [0, 1000])
def test_cap_selects_highest_priority_contacts_with_and_without_top_k(
    spark, monkeypatch, largest_top_k
):
    monkeypatch.setattr(changes, "MAX_TOP_K", largest_top_k)
    rows = [
        (n, date(2021, 1, 9) - timedelta(n % 7) if n % 5 else None) for n in range(300)
    ]
    due_df = spark.createDataFrame(rows, "vanid bigint, last_sync date")
    sorted_rows = sorted(rows, key=lambda row: (row[1] or date.min, row[0]))
    assert to_multiset(changes.select_highest_priority(due_df, 111)) == to_multiset(
        sorted_rows[:111]
    )
    expected_plan = [
        (*row, index + 1, index // 40 + 1) for index, row in enumerate(sorted_rows)
    ]
    assert to_multiset(changes.plan_batches(due_df, 40)) == to_multiset(expected_plan)


def test_scheduled_batch_selects_top_10000_by_priority(spark, tables, folder):
    contacts_df = spark.range(100, 10_600).selectExpr(
        "id AS vanid", "localtimestamp() datemodified"
    )
    for name, df in zip(
        ("contacts", "sync_history", "sync_errors"), (contacts_df, *tables[1:])
    ):
        df.write.parquet(f"{folder}/{name}.parquet")
    assert to_multiset(limit_batch(spark, folder.path).select("vanid")) == to_multiset(
        spark.range(100, 10_100)
    )
