"""Streaming jobs for contact edits, which may arrive weeks late with arbitrary event times."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.operators.changes import (
    get_distinct_ids,
    is_due,
    last_modified,
    get_last_sync_dates,
)
from enrichflow.operators.timelines import join_bursts, partial_bursts
from enrichflow.plans.run import STARTED
from enrichflow.plans.sync import SyncPipeline
from enrichflow.schemas import EDITS_SCHEMA
from enrichflow.session import run_concurrently
from enrichflow.sources.folders import Folder
from enrichflow.sources.tables import FolderTable
from enrichflow.streaming.jobs import Batch, StreamJob
from enrichflow.streaming.merging import MergeOnReadTable

log = logging.getLogger(__name__)

# Batches with at most this many contacts use key lookups. Larger ones join against full tables.
MAX_LOOKUPS = 1_000


def sync_edits(
    edits: DataFrame,
    pipeline: SyncPipeline,
    state_dir: Folder,
    today: Callable[[], date] = date.today,
) -> StreamJob:
    """Build a job that syncs each contact as soon as an edit makes it due, at most once a day.

    Edits are evaluated against table snapshots taken at the day's first batch. Same-day appends
    must be excluded: a merged contact's row is stored under another ID, so whether that ID is
    requested would otherwise depend on arrival order. An edit that may have occurred after its
    contact was fetched is re-evaluated in the first batch of the next day.
    """
    pipeline.create_tables()

    def process_batch(batch: Batch) -> None:
        # A batch retried after midnight keeps the run date of its first attempt.
        run_metadata = (pipeline.runs / batch.load_id).read_note(STARTED)
        run_date = (
            date.fromisoformat(run_metadata["run_date"]) if run_metadata else today()
        )
        _DailySyncState(pipeline, state_dir, run_date).add(batch)

    return StreamJob(edits.select(EDITS_SCHEMA.names), process_batch)


class _DailySyncState:
    """A start-of-day snapshot of the sync state, plus the edits found to be due since then."""

    def __init__(self, pipeline: SyncPipeline, state_dir: Folder, day: date) -> None:
        self._sync = pipeline
        self._state = state_dir
        self._day = day
        self._folder = state_dir / "days" / day.isoformat()
        make_sorted_table = partial(FolderTable, sort_by="vanid")
        self._synced, self._failed = make_sorted_table(
            self._folder / "synced"
        ), make_sorted_table(self._folder / "failed")
        self._due = MergeOnReadTable(
            make_sorted_table(self._folder / "due"), _get_latest_edits
        )

    def add(self, batch: Batch) -> None:
        def read_for_batch(table: FolderTable) -> DataFrame:
            return (
                table.read_by_key()
                if lookup_ids is None
                else table.read_keys(lookup_ids)
            )

        def get_unrequested_contacts() -> DataFrame:
            return due_df.join(read_for_batch(self._due.table), "vanid", "left_anti")

        self._take_snapshots()
        edits_df = last_modified(self._with_carried_edits(batch))
        edits_df, metrics = batch.stage(edits_df, F.count("*").alias("contacts"))
        lookup_ids = (
            [row.vanid for row in edits_df.collect()]
            if metrics["contacts"] <= MAX_LOOKUPS
            else None
        )
        changed_df = edits_df.join(
            read_for_batch(self._synced), "vanid", "left"
        ).filter(is_due())
        due_df = changed_df.join(read_for_batch(self._failed), "vanid", "left_anti")

        run = self._sync.start(get_unrequested_contacts, batch.load_id, self._day)
        # Counting materializes the work list. Otherwise, merging the batch's edits would empty it.
        log.info("Batch %d requests %d contacts", batch.number, run.size)
        run_concurrently(
            self._folder.spark,
            partial(self._sync.finish, run),
            partial(
                self._due.merge,
                due_df.select(edits_df.columns).toDF(*EDITS_SCHEMA.names),
                batch,
            ),
        )

    def _take_snapshots(self) -> None:
        if self._due.table.exists():
            return
        spark = self._folder.spark
        history = self._sync.history
        errors = self._sync.errors
        failed_ids_df = (
            spark.range(0).toDF("vanid") if errors is None else errors.read_ids()
        )
        run_concurrently(
            spark,
            partial(
                self._synced.append,
                get_last_sync_dates(history.read_stamps("date_updated")),
                "start",
            ),
            partial(self._failed.append, get_distinct_ids(failed_ids_df), "start"),
        )
        self._due.table.create(EDITS_SCHEMA)

    def _with_carried_edits(self, batch: Batch) -> DataFrame:
        """Return the batch's edits, plus the previous day's due edits for the day's first batch."""
        if self._folder.read_note("first.json") is None:
            self._folder.write_note("first.json", {"load_id": batch.load_id})
        if self._folder.read_note("first.json")["load_id"] != batch.load_id:
            return batch.rows
        days = map(date.fromisoformat, (self._state / "days").names())
        previous_day = max((day for day in days if day < self._day), default=None)
        if previous_day is None:
            return batch.rows
        return batch.rows.unionByName(
            _DailySyncState(self._sync, self._state, previous_day)._due.read()
        )


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    return last_modified(edits).toDF(*EDITS_SCHEMA.names)


class EditSessions:
    """Sessionizes edits per contact, starting a new session after inactivity longer than ``gap``.

    Spark's session windows need a watermark to emit updates, which would drop late edits. Instead,
    each batch appends partial sessions to a table that merges overlapping or adjacent ones on read.
    """

    def __init__(
        self, location: Folder, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        self._table = MergeOnReadTable(
            FolderTable(location), partial(join_bursts, gap=gap)
        )
        self._gap = gap

    def follow(self, edits: DataFrame) -> StreamJob:
        """Build a job that merges a stream of edits into the table."""
        edits = edits.select("vanid", "datemodified")
        return self._table.follow(edits, partial(partial_bursts, gap=self._gap))

    def read(self) -> DataFrame:
        """Return ``vanid``, ``first_edit``, ``last_edit`` and ``edit_rows`` for each session."""
        return self._table.read()
