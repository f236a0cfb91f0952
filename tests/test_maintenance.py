"""Tests for jobs that rewrite tables or load them from the response archive."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from enrichflow.mapping import CustomField
from enrichflow.plans import archive, maintenance
from enrichflow.plans.run import Run
from enrichflow.schemas import (
    ANSWERS_SCHEMA,
    DOCUMENTS_SCHEMA,
    ERRORS_SCHEMA,
    HISTORY_SCHEMA,
    RESPONSES_SCHEMA,
)
from enrichflow.sources.api import StoredApi
from enrichflow.sources.tables import FolderTable
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_history_row,
    max_rows_written_per_task,
    make_person_json,
)


@pytest.fixture
def table(spark, folder):
    def create_table(name, rows, schema=HISTORY_SCHEMA):
        new_table = FolderTable(folder / name)
        new_table.append(spark.createDataFrame(rows, schema), "initial")
        return new_table

    return create_table


@pytest.fixture
def responses(spark):
    """Return two days of API responses, each duplicated. The fourth payload is deliberately truncated."""
    rows = [
        (
            1,
            1,
            parse_timestamp("2021-01-01 09:00"),
            200,
            5,
            make_person_json(1, "North"),
            None,
        ),
        (
            2,
            9,
            parse_timestamp("2021-01-01 09:00"),
            200,
            5,
            make_person_json(1, "South"),
            None,
        ),
        (
            3,
            1,
            parse_timestamp("2021-01-01 23:00"),
            500,
            5,
            make_person_json(1, "West"),
            "500 " + "x" * 999,
        ),
        (4, 1, parse_timestamp("2021-01-03 23:00"), 200, 5, '{"vanId":1', None),
        (5, 1, parse_timestamp("2021-01-03 22:00"), 200, 5, make_person_json(1), None),
    ]
    return spark.createDataFrame(rows * 2, RESPONSES_SCHEMA)


def test_compaction_keeps_first_last_and_changed_rows_and_quarantines_invalid_rows(
    table,
):
    hubs = ["a", "a", None, "", "a", "a", "a"]
    rows = [
        make_history_row(1, f"01/0{day}/2021", hub=hub)
        for day, hub in enumerate(hubs, 1)
    ]
    invalid_rows = [
        make_history_row(None, "01/01/2021"),
        make_history_row(1, "soon"),
        make_history_row(1, None),
    ]
    history = table("history", rows * 2 + invalid_rows)
    quarantine = table("quarantine", [])
    for _ in range(2):
        maintenance.compact_history(history, quarantine)
        assert to_multiset(history.read()) == to_multiset(
            rows[index] for index in (0, 2, 3, 4, 6)
        )
        assert to_multiset(quarantine.read()) == to_multiset(invalid_rows)


def test_compaction_quarantines_each_row_once_across_interruptions_and_appends(
    spark, table, monkeypatch
):
    def interrupt_rewrite(df):
        raise KeyboardInterrupt

    invalid_rows = [make_history_row(1, "soon")]
    history = table("history", invalid_rows)
    quarantine = table("quarantine", [])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(history, "rewrite", interrupt_rewrite)
        maintenance.compact_history(history, quarantine)
    maintenance.compact_history(history, quarantine)
    history.append(spark.createDataFrame(invalid_rows, HISTORY_SCHEMA), "later")
    maintenance.compact_history(history, quarantine)
    assert to_multiset(quarantine.read()) == to_multiset(invalid_rows * 2)


def test_relabel_history_is_idempotent(table):
    history = table(
        "history",
        [make_history_row(1, None, race="Asian,Other"), make_history_row(2, None)],
    )
    assert maintenance.relabel_history(history).filter("changed").count() == 1
    assert maintenance.relabel_history(history).filter("changed").count() == 0
    assert to_multiset(history.read().select("race")) == to_multiset(
        [("Asian/Asian American,Other",), (None,)]
    )
    with pytest.raises(ValueError, match="second pass"):
        maintenance.relabel_history(history, (("a", "b"), ("b", "c")))


def test_backfill_uses_point_in_time_values(table, responses):
    sync_dates = ["12/31/2020", "01/01/2021", "01/02/2021", "01/03/2021", "never"]
    history = table(
        "history", [make_history_row(1, sync_date) for sync_date in sync_dates]
    )
    expected_values = [
        (None, None),
        ("South", 2),
        ("South", 2),
        (None, 5),
        (None, None),
    ]
    for _ in range(2):
        maintenance.backfill_field(history, responses, CustomField("old_hub", 12))
        assert to_multiset(history.read()) == to_multiset(
            (*make_history_row(1, sync_date), *values)
            for sync_date, values in zip(sync_dates, expected_values)
        )


def test_backfill_preserves_existing_values(table, responses):
    history = table(
        "history", [make_history_row(1, "01/01/2021", hub=hub) for hub in ("own", None)]
    )
    maintenance.backfill_field(history, responses, CustomField("hub", 12))
    assert to_multiset(history.read().select("hub", "response_id")) == to_multiset(
        [("own", None), ("South", 2)]
    )


def test_purge_rewrites_once_and_removes_deleted_ids_from_all_history_files(
    spark, table, monkeypatch
):
    history = table(
        "history",
        [make_history_row(vanid, "01/01/2021") for vanid in (1, 1, 2, 4, None)],
    )
    errors = table("errors", [(2, "earlier"), (None, "earlier")], ERRORS_SCHEMA)
    status_by_id = {1: 404, 2: 404, 3: 404, 4: 500}
    answers_df = spark.createDataFrame(
        [(*pair, None, None) for pair in status_by_id.items()], ANSWERS_SCHEMA
    )

    rewrite_calls = []
    original_rewrite = history.rewrite
    monkeypatch.setattr(
        history, "rewrite", lambda df: rewrite_calls.append(original_rewrite(df))
    )
    assert maintenance.purge_deleted(history, errors, answers_df) == (2, 3)
    assert len(rewrite_calls) == 1
    files = Path(history.location.path).rglob("*.parquet")
    stored_ids = {
        vanid for file in files for vanid in pq.read_table(file)["vanid"].to_pylist()
    }
    assert stored_ids == {4, None}
    assert maintenance.purge_deleted(history, errors, answers_df) == (0, 0)
    assert to_multiset(errors.read().select("vanid")) == to_multiset(
        [(1,), (2,), (3,), (None,)]
    )


def test_upsert_prefers_directly_requested_id_and_is_idempotent(spark, folder, table):
    person_by_requested_id = {
        1: (5, "merged"),
        5: (5, "own"),
        2: (6, "low"),
        3: (6, "high"),
    }
    rows = [
        (vanid, 200, make_person_json(*person), None)
        for vanid, person in person_by_requested_id.items()
    ]
    answers_df = spark.createDataFrame(rows, ANSWERS_SCHEMA)
    run = Run(
        folder / "runs",
        "run",
        date(2021, 7, 1),
        lambda: answers_df,
        StoredApi(answers_df),
    )
    profiles = table(
        "profiles",
        [make_history_row(vanid, "01/01/2021", dob="old") for vanid in (5, 7)],
    )

    assert to_multiset(maintenance.upsert_profiles(profiles, run)) == to_multiset(
        [(5, "updated"), (6, "inserted")]
    )
    after_first_upsert = to_multiset(profiles.read())
    expected = [(5, None, "own"), (6, None, "low"), (7, "old", None)]
    assert to_multiset(profiles.read().select("vanid", "dob", "hub")) == to_multiset(
        expected
    )
    maintenance.upsert_profiles(profiles, run)
    assert to_multiset(profiles.read()) == after_first_upsert


def test_parse_archive_writes_typed_documents_and_quarantines_malformed_payloads(
    folder, responses
):
    parsed = archive.parse_archive(responses, folder, "load")
    assert (
        parsed.documents.drop("response_id", "requested_id").schema == DOCUMENTS_SCHEMA
    )
    assert to_multiset(parsed.documents.select("response_id")) == to_multiset(
        [(1,), (2,), (5,)]
    )
    assert to_multiset(parsed.quarantine) == to_multiset(
        [(4, 1, "malformed", '{"vanId":1')]
    )


def test_large_archive_is_deduplicated_and_parsed_in_small_tasks(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(archive, "MANY_DOCUMENTS", 100, raising=False)
    rows = [
        (n, n, parse_timestamp("2021-01-01"), 200, 5, make_person_json(n), None)
        for n in range(2000)
    ]
    responses_df = spark.createDataFrame(
        [*rows, *rows[:50], *rows[7:8] * 500], RESPONSES_SCHEMA
    )
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    parsed = archive.parse_archive(responses_df, folder, "load")
    assert max_rows_written_per_task(folder / "load") < 150
    assert to_multiset(parsed.documents.select("response_id", "vanid")) == to_multiset(
        row[:2] for row in rows
    )
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_each_response_is_routed_to_dead_letter_table_or_output(
    spark, folder, responses
):
    dead_letters = FolderTable(folder / "dead")
    archive.split_failures(responses, dead_letters, folder / "passed", "load")
    assert to_multiset(dead_letters.read()) == to_multiset([(1, "500 " + "x" * 995)])
    passed_df = spark.read.parquet(f"{folder}/passed/load")
    assert to_multiset(passed_df) == to_multiset(
        responses.filter("response_id <> 3").distinct()
    )


def test_rebuild_overwrites_only_requested_date_partition(spark, folder, responses):
    rebuilt_df = archive.rebuild_history(responses, folder)
    assert to_multiset(rebuilt_df.select("hub", "response_id")) == to_multiset(
        [("South", 2), (None, 5)]
    )
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert to_multiset(quarantine_df.select("vanid", "response_id")) == to_multiset(
        [(1, 3), (1, 4)]
    )

    first_day = date(2021, 1, 1)
    other_partition_files = [
        path for path in rebuilt_df.inputFiles() if str(first_day) not in path
    ]
    rerun_df = archive.rebuild_history(
        responses.filter("vanid = 1"), folder, (first_day, first_day)
    )
    assert to_multiset(rerun_df.select("hub", "response_id")) == to_multiset(
        [("North", 1), (None, 5)]
    )
    assert other_partition_files and set(other_partition_files) < set(
        rerun_df.inputFiles()
    )


def test_rebuild_clears_partition_without_valid_responses(folder, responses):
    archive.rebuild_history(responses, folder)
    first_day = date(2021, 1, 1)
    rerun_df = archive.rebuild_history(
        responses.filter("status = 500"), folder, (first_day, first_day)
    )
    assert to_multiset(rerun_df.select("response_id")) == to_multiset([(5,)])
