"""Test streaming jobs with late data, duplicates, crashes and restarts."""

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from enrichflow.plans.sync import SyncPipeline
from enrichflow.schemas import ANSWERS_SCHEMA, EDITS_SCHEMA, RESPONSES_SCHEMA
from enrichflow.sources.api import StoredApi
from enrichflow.sources.tables import FolderTable
from enrichflow.streaming.edits import EditSessions, sync_edits
from enrichflow.streaming.jobs import Batch, read_file_stream
from enrichflow.streaming.ledger import ResponseLedger
from enrichflow.streaming.matching import FetchMatches
from enrichflow.streaming.merging import MergeOnReadTable
from enrichflow.streaming.responses import ErrorRates, LiveProfiles, load_responses
from tests.support import (
    parse_timestamp,
    to_multiset,
    max_rows_per_task,
    max_rows_written_per_task,
    simulate_partial_commit,
    make_person_json,
    physical_plan,
)


class Inbox:
    def __init__(self, folder, schema):
        folder.make()
        self.folder = folder
        self.schema = schema
        self.stream = read_file_stream(folder, schema)

    def receive(self, *rows):
        df = self.folder.spark.createDataFrame(list(rows), self.schema)
        df.coalesce(2).write.parquet(self.folder.path, "append")


@pytest.fixture
def edits(folder):
    return Inbox(folder / "edits", EDITS_SCHEMA)


@pytest.fixture
def responses(folder):
    return Inbox(folder / "responses", RESPONSES_SCHEMA)


@pytest.fixture
def process(folder, tmp_path):
    """Return a helper that crashes a job, then restarts it to replay the micro-batch.

    The first crash in a test leaves each load partially committed; later crashes occur after commit.
    """
    crashed_batches = []

    def crash_and_restart(job):
        def write_and_crash(batch):
            job.write(batch)
            if not crashed_batches:
                for load_dir in tmp_path.rglob(f"blue/{batch.load_id}"):
                    simulate_partial_commit(load_dir)
                (tmp_path / "runs" / batch.load_id / "finished.json").unlink(
                    missing_ok=True
                )
            crashed_batches.append(batch.number)
            raise RuntimeError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(job, write=write_and_crash).catch_up(folder / "checkpoint")
        job.catch_up(folder / "checkpoint")

    return crash_and_restart


def make_response(response_id, timestamp, status=200, vanid=1, hub=None):
    return (
        response_id,
        vanid,
        parse_timestamp(timestamp),
        status,
        5,
        make_person_json(vanid, hub),
        None,
    )


def test_responses_load_exactly_once_despite_late_duplicates(
    spark, folder, responses, process
):
    history = FolderTable(folder / "history")
    errors = FolderTable(folder / "errors")
    job = load_responses(responses.stream, history, errors, folder / "ledger")
    duplicates = [make_response(1, "2020-01-01"), make_response(2, "2020-01-01", 500)]
    for new_response in (
        make_response(3, "2021-06-01"),
        make_response(4, "2019-01-01"),
    ):
        responses.receive(*duplicates, *duplicates, new_response)
        process(job)
    job.catch_up(folder / "replacement-for-a-lost-checkpoint")
    assert to_multiset(history.read().select("response_id")) == to_multiset(
        [(1,), (3,), (4,)]
    )
    assert to_multiset(errors.read().select("response_id")) == to_multiset([(2,)])

    ledger_df = spark.read.parquet(f"{folder}/ledger")
    assert to_multiset(ledger_df.select("response_id")) == to_multiset(
        [(1,), (2,), (3,), (4,)]
    )
    day_no = ledger_df.filter("response_id = 3").first().day_no
    processed_df = ResponseLedger(folder / "ledger").handled([day_no], "next")
    assert len(processed_df.inputFiles()) == 1 < len(ledger_df.inputFiles())
    assert "PartitionFilters: [isnotnull(load_id" in physical_plan(processed_df)


def test_late_document_does_not_overwrite_newer_or_restore_deleted_profile(
    folder, responses, process
):
    profiles = LiveProfiles(folder / "profiles")
    job = profiles.follow(responses.stream)
    responses.receive(
        make_response(5, "2021-02-01", 404),
        make_response(6, "2021-02-01", vanid=2, hub="new"),
    )
    process(job)
    responses.receive(
        make_response(4, "2021-02-01"),
        make_response(7, "2021-01-01", vanid=2, hub="old"),
    )
    responses.receive(make_response(8, "2021-03-01", 500, vanid=2))
    process(job)
    assert to_multiset(
        profiles.read().select("vanid", "hub", "response_id")
    ) == to_multiset([(2, "new", 6)])


def test_late_response_is_counted_once_per_sliding_window(folder, responses, process):
    rates = ErrorRates(folder / "rates")
    job = rates.follow(responses.stream)
    responses.receive(
        make_response(1, "2021-01-02 00:00"), make_response(2, "2021-06-01")
    )
    process(job)
    responses.receive(
        make_response(1, "2021-01-02 00:00"),
        *[make_response(3, "2021-01-02 05:59", 429)] * 2,
    )
    process(job)
    window_starts = [
        "2021-01-01 06:00",
        "2021-01-01 12:00",
        "2021-01-01 18:00",
        "2021-01-02 00:00",
    ]
    january_df = rates.read().filter(F.month("window_start") == 1)
    assert to_multiset(january_df) == to_multiset(
        (parse_timestamp(start), 2, 1, 1, 0.5) for start in window_starts
    )


def test_late_edit_merges_two_sessions(folder, edits, process):
    sessions = EditSessions(folder / "bursts")
    job = sessions.follow(edits.stream)
    edits.receive(
        (1, parse_timestamp("2021-01-01 10:00")),
        (1, parse_timestamp("2021-01-01 11:00")),
        (1, parse_timestamp("2030-01-01")),
    )
    process(job)
    assert sessions.read().count() == 3
    edits.receive(
        (1, parse_timestamp("2021-01-01 10:30")),
        (1, parse_timestamp("2021-01-01 10:30")),
        (1, None),
    )
    process(job)
    assert to_multiset(sessions.read()) == to_multiset(
        [
            (
                1,
                parse_timestamp("2021-01-01 10:00"),
                parse_timestamp("2021-01-01 11:00"),
                4,
            ),
            (1, parse_timestamp("2030-01-01"), parse_timestamp("2030-01-01"), 1),
        ]
    )


def test_skewed_edits_are_matched_and_read_with_bounded_task_size(
    folder, edits, responses, monkeypatch
):
    for module in ("operators.balance", "streaming.matching", "streaming.merging"):
        monkeypatch.setattr(f"enrichflow.{module}.ROWS_PER_TASK", 200, raising=False)
    matches = FetchMatches(folder / "matches")
    fetch_time = parse_timestamp("2021-02-01")
    edit_times = [
        parse_timestamp("2021-01-01") + timedelta(hours=n) for n in range(2000)
    ]
    edits.receive(*((1, t) for t in [*edit_times, *edit_times[:1] * 300]))
    responses.receive(make_response(1, "2021-02-01"))
    matches.follow(edits.stream, responses.stream).catch_up(folder / "checkpoint")

    assert (
        max_rows_written_per_task(folder / "matches") < 300
        and max_rows_per_task(matches.read()) < 300
    )
    matched = {
        t: fetch_time
        for t in edit_times
        if fetch_time - timedelta(1) <= t <= fetch_time
    }
    assert to_multiset(matches.read()) == to_multiset(
        (1, t, matched.get(t), t not in matched) for t in edit_times
    )


def test_edits_match_fetches_regardless_of_arrival_order(
    folder, edits, responses, process
):
    matches = FetchMatches(folder / "matches")
    job = matches.follow(edits.stream, responses.stream)
    edits.receive(
        (1, parse_timestamp("2021-01-01 23:00")),
        (3, parse_timestamp("2021-01-01 23:00")),
    )
    responses.receive(
        make_response(1, "2021-01-02 23:00"),
        make_response(2, "2021-05-02 08:00", vanid=2),
    )
    process(job)
    edits.receive((2, parse_timestamp("2021-05-01 08:00")))
    responses.receive(
        make_response(3, "2021-01-02 01:00"),
        make_response(4, "2021-01-02", 500, vanid=3),
    )
    process(job)
    edits.receive((None, None))
    job.catch_up(folder / "checkpoint")
    assert to_multiset(matches.read().drop("datemodified")) == to_multiset(
        [
            (1, parse_timestamp("2021-01-02 01:00"), False),
            (2, parse_timestamp("2021-05-02 08:00"), False),
            (3, None, True),
        ]
    )


def test_streaming_sync_requests_each_id_once_and_ignores_own_output(
    spark, folder, edits, process
):
    responses_df = spark.createDataFrame(
        [(vanid, 200, make_person_json(2), None) for vanid in (1, 2)], ANSWERS_SCHEMA
    )
    history = FolderTable(folder / "history")
    errors = FolderTable(folder / "errors")
    sync = SyncPipeline(history, errors, StoredApi(responses_df), folder / "runs")
    for ids in ([1, 3], [1, 2, 3]):
        edits.receive(*((vanid, parse_timestamp("2021-06-01")) for vanid in ids))
        process(
            sync_edits(edits.stream, sync, folder / "state", lambda: date(2021, 7, 1))
        )
    assert to_multiset(history.read().select("vanid")) == to_multiset([(2,), (2,)])
    assert to_multiset(errors.read()) == to_multiset([(3, "404 Not Found")])


def test_streaming_sync_rolls_over_to_new_run_date(spark, folder, edits):
    responses_df = spark.createDataFrame(
        [(n, 200, make_person_json(n), None) for n in (1, 2, 3)], ANSWERS_SCHEMA
    )
    history = FolderTable(folder / "history")
    sync = SyncPipeline(history, None, StoredApi(responses_df), folder / "runs")
    edits_by_run_date = {
        date(2021, 7, 1): [
            (1, "2021-06-30"),
            (2, "2021-07-01 09:00"),
            (3, "2021-06-30"),
        ],
        date(2021, 7, 9): [(1, "2021-07-08"), (3, "2021-06-29")],
    }
    for run_date, new_edits in edits_by_run_date.items():
        edits.receive(
            *((vanid, parse_timestamp(timestamp)) for vanid, timestamp in new_edits)
        )
        job = sync_edits(
            edits.stream, sync, folder / "state", lambda today=run_date: today
        )
        job.catch_up(folder / "checkpoint")
    assert to_multiset(history.read().select("vanid", "date_updated")) == to_multiset(
        [
            *((vanid, "07/01/2021") for vanid in (1, 2, 3)),
            (1, "07/09/2021"),
            (2, "07/09/2021"),
        ]
    )


def test_compaction_during_retried_batch_does_not_double_count(folder, edits, process):
    def sum_counts(df):
        return df.groupBy("vanid").agg(F.sum("count").alias("count"))

    counts = MergeOnReadTable(FolderTable(folder / "counts"), sum_counts, fold_every=1)
    job = counts.follow(edits.stream, lambda df: df.groupBy("vanid").count())
    for _ in range(3):
        edits.receive((1, None), (1, None))
        process(job)
    assert to_multiset(counts.read()) == to_multiset([(1, 6)])
    assert to_multiset(counts.table.read()) == to_multiset([(1, 4), (1, 2)])


def test_large_table_is_not_rewritten_for_small_changes(spark, folder):
    merged_table = MergeOnReadTable(
        FolderTable(folder), lambda df: df.distinct(), 1, max_loads=2
    )
    merged_table.table.rewrite(spark.range(50_000).selectExpr("xxhash64(id) AS vanid"))
    changes_df = spark.range(1).toDF("vanid")
    pending_load_counts = []
    for batch_id in (1, 2, 3):
        merged_table.merge(
            changes_df, Batch(changes_df, batch_id, f"batch-{batch_id}", folder)
        )
        pending_load_counts.append(merged_table.table.since_rewrite()[0])
    assert pending_load_counts == [1, 2, 1] and merged_table.read().count() == 50_001
