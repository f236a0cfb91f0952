"""Streaming jobs for raw API responses, which may be late, out of order or duplicated."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.statuses import NOT_FOUND, THROTTLED, is_failure
from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.outcomes import to_error_rows, is_synced
from enrichflow.operators.responses import (
    CALL_ORDER,
    get_latest_calls,
    get_response_outcomes,
)
from enrichflow.session import run_concurrently
from enrichflow.sources.folders import Folder
from enrichflow.sources.tables import FolderTable, Table
from enrichflow.streaming.jobs import Batch, StreamJob
from enrichflow.streaming.ledger import ResponseLedger
from enrichflow.streaming.merging import MergeOnReadTable


def load_responses(
    responses_df: DataFrame,
    history_table: Table,
    errors_table: Table,
    ledger_dir: Folder,
    mapping: ProfileMapping = STANDARD_MAPPING,
) -> StreamJob:
    """Append each response, with its ``response_id``, exactly once to the history or errors table.

    Loaded IDs are tracked in ``ledger_dir``, so a micro-batch never has to read either table.
    """

    def select_synced(outcomes_df: DataFrame) -> DataFrame:
        return outcomes_df.filter(is_synced()).select(
            *mapping.columns, "response_id", "requested_id"
        )

    def select_failed(outcomes_df: DataFrame) -> DataFrame:
        return to_error_rows(outcomes_df, keep=["response_id", "outcome"])

    def append_batch(new_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            new_df.sparkSession,
            partial(history_table.append, select_synced(new_df), batch.load_id),
            partial(errors_table.append, select_failed(new_df), batch.load_id),
        )

    # Flatten first to avoid shuffling the raw payloads.
    flattened_df = get_response_outcomes(responses_df, mapping)
    history_table.create(select_synced(flattened_df).schema)
    errors_table.create(select_failed(flattened_df).schema)
    return ResponseLedger(ledger_dir).follow(flattened_df, append_batch)


class ErrorRates:
    """Sliding-window counts of responses, failures and throttled calls.

    Late data may update any window, so each micro-batch adds its new responses' counts to a table.
    """

    def __init__(
        self, location: Folder, length: str = "24 hours", slide: str = "6 hours"
    ) -> None:
        windows_table = FolderTable(location / "windows", key="window_start", buckets=1)
        self._table = MergeOnReadTable(
            windows_table, _sum_counts_by_window, keys=("window_start",)
        )
        self._ledger = ResponseLedger(location / "ledger")
        self._window = F.window("fetched_at", length, slide)

    def follow(self, responses_df: DataFrame) -> StreamJob:
        """Return a job that aggregates a response stream into the window counts."""
        calls_df = responses_df.select("response_id", "fetched_at", "status")
        self._table.table.create(self._counts(calls_df).schema)
        return self._ledger.follow(calls_df, self._add)

    def read(self) -> DataFrame:
        """Return the counts and ``failure_rate`` of every non-empty window."""
        return self._table.read().withColumn(
            "failure_rate", F.col("failures") / F.col("responses")
        )

    def _add(self, calls_df: DataFrame, batch: Batch) -> None:
        self._table.merge(self._counts(calls_df), batch)

    def _counts(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.groupBy(self._window["start"].alias("window_start")).agg(
            F.count("*").alias("responses"),
            F.count_if(is_failure(F.col("status"))).alias("failures"),
            F.count_if(F.col("status") == THROTTLED).alias("throttled"),
        )


def _sum_counts_by_window(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in ("responses", "failures", "throttled")
    )
    return counts.groupBy("window_start").agg(*totals)


class LiveProfiles:
    """Current profiles: a valid document upserts one, a 404 deletes it, and the latest call wins.

    Deletes are stored as tombstones, so that an older document cannot restore a deleted profile.
    """

    def __init__(
        self, location: Folder, mapping: ProfileMapping = STANDARD_MAPPING
    ) -> None:
        self._table = MergeOnReadTable(
            FolderTable(location), lambda df: get_latest_calls(df, "vanid")
        )
        self._mapping = mapping

    def follow(self, responses_df: DataFrame) -> StreamJob:
        """Return a job that merges a response stream into the table."""
        is_delete = F.col("status") == NOT_FOUND
        changes_df = (
            get_response_outcomes(responses_df, self._mapping, keep=["status"])
            .filter(is_synced() | is_delete)
            .withColumn("vanid", F.coalesce("vanid", "requested_id"))
            .select(*self._mapping.columns, *CALL_ORDER, is_delete.alias("deleted"))
        )
        return self._table.follow(changes_df, self._table.fold)

    def read(self) -> DataFrame:
        """Return one row per non-deleted profile, with the ``response_id`` that last updated it."""
        active_df = self._table.read().filter(~F.col("deleted"))
        return active_df.select(*self._mapping.columns, "response_id")
