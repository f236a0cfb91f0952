"""End-to-end tests for sync pipeline outputs and failure recovery."""

import json
import os
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark import TaskContext

from enrichflow.mapping import STANDARD_FIELDS, CustomField, ProfileMapping
from enrichflow.plans.enrichment import enrich_lookups
from enrichflow.plans.maintenance import rollback_run
from enrichflow.plans.sync import SyncPipeline
from enrichflow.schemas import BASIC_HISTORY_SCHEMA, ERRORS_SCHEMA, HISTORY_SCHEMA
from enrichflow.sources.api import ClientApi, StoredApi
from enrichflow.sources.clients import ApiResponse
from enrichflow.sources.files import MissingColumnsError, read_csv
from enrichflow.sources.tables import FolderTable
from tests.support import (
    parse_timestamp,
    to_multiset,
    make_history_row,
    max_rows_written_per_task,
    make_person_json,
)

SYNC_DATE = date(2021, 7, 1)
API_RESPONSES = {
    1: ApiResponse(200, make_person_json(1, "North")),
    2: ApiResponse(200, make_person_json(2, "South")),
    3: ApiResponse(503, error="503 " + "x" * 2000),
    4: ApiResponse(200, "<html>"),
}
EXPECTED_HISTORY = [
    make_history_row(1, "07/01/2021", race="", gender="", hub="North"),
    make_history_row(2, "07/01/2021", race="", gender="", hub="South"),
]
EXPECTED_ERRORS = [(3, "503 " + "x" * 995), (4, "Invalid document: malformed")]


class UnreachableTable(FolderTable):
    def append(self, batch, load_id):
        raise ConnectionError("the table is unreachable")


def make_edits(spark, ids, timestamp="2021-06-30 10:00"):
    rows = [(vanid, parse_timestamp(timestamp)) for vanid in ids]
    return spark.createDataFrame(rows, "vanid bigint, datemodified timestamp_ntz")


@pytest.fixture
def calls(tmp_path):
    """Return a function that counts the API requests made so far for each ID."""
    return lambda: Counter(map(int, (tmp_path / "calls").read_text().split()))


@pytest.fixture
def sync(folder, tmp_path):
    def client(request, call_no):
        with (tmp_path / "calls").open("a") as log:
            log.write(f"{request['vanid']}\n")
        return API_RESPONSES[request["vanid"]]

    history = FolderTable(folder / "history")
    errors = FolderTable(folder / "errors")
    return SyncPipeline(history, errors, ClientApi(lambda: client, 2), folder / "runs")


def test_run_appends_exports_and_counts_with_one_call_per_id(
    spark, folder, sync, calls
):
    run = replace(sync, exports=folder / "csv").run(
        make_edits(spark, [1, 1, 2, 3, 4]), "first", SYNC_DATE
    )
    assert (run.counts, run.counts.failed) == ((2, 1, 1), 2)
    assert to_multiset(sync.history.read()) == to_multiset(EXPECTED_HISTORY)
    assert to_multiset(sync.errors.read()) == to_multiset(EXPECTED_ERRORS)
    assert to_multiset(
        read_csv(folder / "csv/first/results", HISTORY_SCHEMA)
    ) == to_multiset(EXPECTED_HISTORY)
    assert to_multiset(
        read_csv(folder / "csv/first/failures", ERRORS_SCHEMA)
    ) == to_multiset(EXPECTED_ERRORS)
    assert to_multiset(run.answers) == to_multiset(
        (vanid, *response[:3]) for vanid, response in API_RESPONSES.items()
    )
    assert calls() == {1: 1, 2: 1, 3: 1, 4: 1}


def test_incremental_runs_request_only_changed_contacts_without_errors(
    spark, sync, calls, tmp_path
):
    contacts_df = make_edits(spark, API_RESPONSES)
    sync.run(contacts_df, "first", SYNC_DATE)
    assert sync.run(contacts_df, "second", SYNC_DATE).counts == (0, 0, 0)
    assert to_multiset(sync.history.read()) == to_multiset(EXPECTED_HISTORY)
    sync.run(
        contacts_df.union(make_edits(spark, [1, 3], "2021-07-02 09:00")),
        "third",
        date(2021, 7, 3),
    )
    assert calls() == {1: 2, 2: 1, 3: 1, 4: 1}
    assert not list(tmp_path.rglob("*.csv"))


@pytest.mark.parametrize("table", ["history", "errors"])
def test_restart_between_appends_is_idempotent(spark, folder, sync, calls, table):
    with pytest.raises(ConnectionError):
        replace(sync, **{table: UnreachableTable(folder / table)}).run(
            make_edits(spark, API_RESPONSES), "run", SYNC_DATE
        )
    assert getattr(sync, table).read().isEmpty()

    for _ in range(2):
        sync.run(make_edits(spark, [99]), "run", SYNC_DATE)
        assert (to_multiset(sync.history.read()), to_multiset(sync.errors.read())) == (
            to_multiset(EXPECTED_HISTORY),
            to_multiset(EXPECTED_ERRORS),
        )
    assert calls() == {1: 1, 2: 1, 3: 1, 4: 1}


def test_task_failure_during_fetch_does_not_drop_or_duplicate_rows(
    spark, sync, tmp_path
):
    def crashing_client(request, call_no):
        if request["vanid"] == 2900 and TaskContext.get().attemptNumber() == 0:
            (tmp_path / "lost").touch()
            os._exit(1)
        return ApiResponse(200, json.dumps({"vanId": request["vanid"]}))

    ids = range(3000)
    replace(sync, api=ClientApi(lambda: crashing_client, 2)).run(
        make_edits(spark, ids), "run", SYNC_DATE
    )
    assert (tmp_path / "lost").exists()
    assert to_multiset(sync.history.read().select("vanid")) == to_multiset(
        (vanid,) for vanid in ids
    )


def test_run_id_cannot_be_reused_with_different_date_cap_or_mapping(spark, sync):
    contacts_df = make_edits(spark, [1])
    sync.start(lambda: contacts_df, "run", SYNC_DATE, cap=5)
    with pytest.raises(ValueError, match="other settings: run_date"):
        sync.run(contacts_df, "run", date(2021, 7, 2), cap=5)
    with pytest.raises(ValueError, match="other settings: cap"):
        sync.run(contacts_df, "run", SYNC_DATE, cap=None)
    with pytest.raises(ValueError, match="other settings: race_rules"):
        replace(sync, mapping=ProfileMapping(race_rules=())).run(
            contacts_df, "run", SYNC_DATE, cap=5
        )


def test_new_field_evolves_history_schema_with_nulls_in_existing_rows(spark, sync):
    sync.run(make_edits(spark, [1]), "first", SYNC_DATE)
    mapping = ProfileMapping(
        (*STANDARD_FIELDS, CustomField("hub_code", 12, decoded=False))
    )
    replace(sync, mapping=mapping).run(make_edits(spark, [2]), "second", SYNC_DATE)
    assert to_multiset(sync.history.read()) == to_multiset(
        [(*EXPECTED_HISTORY[0], None), (*EXPECTED_HISTORY[1], "1")]
    )


def test_drain_terminates_when_same_day_edits_remain_pending(
    spark, sync, calls, monkeypatch
):
    contacts_df = make_edits(spark, API_RESPONSES, "2021-07-01 09:00")
    scans = []
    original_read_stamps = sync.history.read_stamps
    monkeypatch.setattr(
        sync.history,
        "read_stamps",
        lambda name: scans.append(name) or original_read_stamps(name),
    )
    for _ in range(2):
        assert [
            run.size for run in sync.drain(contacts_df, "job", SYNC_DATE, cap=3)
        ] == [3, 1]
    assert calls() == {1: 1, 2: 1, 3: 1, 4: 1}
    assert len(scans) == 1
    assert sync.due(contacts_df).count() == 2


def test_redrive_clears_errors_only_for_recovered_contacts(spark, sync, calls):
    retained_errors = [
        (2, "500 busy"),
        (2, None),
        (3, "429 slow down"),
        (None, "500 busy"),
    ]
    sync.errors.append(
        spark.createDataFrame(
            [(1, "503 down"), (1, "429 x"), *retained_errors], ERRORS_SCHEMA
        ),
        "old",
    )
    for _ in range(2):
        sync.redrive("again", SYNC_DATE)
        assert to_multiset(sync.errors.read()) == to_multiset(
            [*retained_errors, EXPECTED_ERRORS[0]]
        )
    assert (to_multiset(sync.history.read()), calls()) == (
        to_multiset(EXPECTED_HISTORY[:1]),
        {1: 1, 3: 1},
    )


def test_redrive_accepts_additional_status_codes(spark, sync):
    auth_errors = [(1, "401 Unauthorized"), (2, "403 Forbidden")]
    sync.errors.append(spark.createDataFrame(auth_errors, ERRORS_SCHEMA), "wrong-key")
    assert sync.redrive("again", SYNC_DATE, statuses=[401]).counts == (1, 0, 0)
    assert to_multiset(sync.errors.read()) == to_multiset(auth_errors[1:])


def test_rollback_removes_only_target_run_even_after_interruption(spark, sync, calls):
    sync.run(make_edits(spark, API_RESPONSES), "faulty", SYNC_DATE)
    sync.history.append(
        spark.createDataFrame(EXPECTED_HISTORY[:1], HISTORY_SCHEMA), "equal-row"
    )
    with pytest.raises(ValueError, match="no run equal-row"):
        rollback_run(sync.runs, "equal-row", sync.history, sync.errors)
    sync.history.retract("faulty")

    for _ in range(2):
        rollback_run(sync.runs, "faulty", sync.history, sync.errors)
        assert (
            to_multiset(sync.history.read_by_key()) == to_multiset(EXPECTED_HISTORY[:1])
            and sync.errors.read().isEmpty()
        )
    assert to_multiset(
        sync.due(make_edits(spark, API_RESPONSES)).select("vanid")
    ) == to_multiset([(2,), (3,), (4,)])
    assert calls() == {1: 1, 2: 1, 3: 1, 4: 1}


def test_rollback_fails_without_changes_after_table_rewrite(spark, sync):
    sync.run(make_edits(spark, API_RESPONSES), "faulty", SYNC_DATE)
    sync.errors.rewrite(sync.errors.read())
    with pytest.raises(ValueError, match="rewritten"):
        rollback_run(sync.runs, "faulty", sync.history, sync.errors)
    assert to_multiset(sync.history.read()) == to_multiset(EXPECTED_HISTORY)


def test_lookups_fetch_each_contact_once_and_partition_output_by_result(
    spark, folder, sync, calls
):
    lookup_keys = [
        ("1", None),
        ("01", "vanid"),
        ("A", "dwid"),
        ("B", "dwid"),
        ("3", None),
        ("1.0", None),
    ]
    lookups_df = spark.createDataFrame(
        [
            (request_id, *lookup_key)
            for request_id, lookup_key in enumerate(lookup_keys)
        ],
        "request_id bigint, id string, id_type string",
    )
    id_pairs = [(1, "A"), (1, "A"), (None, "A"), (1, "B"), (2, "B")]
    external_ids_df = spark.createDataFrame(
        [(*id_pair, "dwid") for id_pair in id_pairs],
        "vanid bigint, external_id string, id_type string",
    )
    enrich_lookups(lookups_df, external_ids_df, sync.api, folder, "run", SYNC_DATE)

    def read_output(result, column):
        df = spark.read.parquet(f"{folder}/run/lookups/result={result}")
        return dict(df.select("request_id", column).collect())

    assert read_output("enriched", "hub") == {0: "North", 1: "North", 2: "North"}
    assert read_output("unanswered", "outcome") == {
        3: "ambiguous",
        4: "http_error",
        5: "unknown",
    }
    assert calls() == {1: 1, 3: 1}


def test_large_run_with_basic_history_schema_has_bounded_task_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("enrichflow.sources.api.REQUESTS_PER_TASK", 50, raising=False)
    stored_responses = [
        (vanid, 200, make_person_json(vanid, "North"), None) for vanid in range(900)
    ]
    stored_responses = spark.createDataFrame(
        stored_responses, "vanid bigint, status int, payload string, error string"
    )
    history = FolderTable(folder / "history")
    history.create(BASIC_HISTORY_SCHEMA)
    sync = SyncPipeline(history, None, StoredApi(stored_responses), folder / "runs")
    run = sync.run(make_edits(spark, range(900)), "run", SYNC_DATE, cap=None)
    assert max_rows_written_per_task(run.folder / "outcomes") < 75
    assert to_multiset(history.read().select("vanid", "hub")) == to_multiset(
        (n, "North") for n in range(900)
    )
