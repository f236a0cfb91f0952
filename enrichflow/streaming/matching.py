"""Incremental as-of join between the edit stream and the response stream."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.nulls import all_not_null
from enrichflow.functions.statuses import is_failure
from enrichflow.operators.balance import ROWS_PER_TASK
from enrichflow.operators.copies import deduplicate_by_keys
from enrichflow.operators.timelines import match_next_event
from enrichflow.schemas import ID_TYPE, INT_TYPE, TIMESTAMP_TYPE, build_schema
from enrichflow.session import run_concurrently
from enrichflow.sources.folders import Folder
from enrichflow.sources.tables import FolderTable
from enrichflow.streaming.days import day_number, filter_by_days
from enrichflow.streaming.jobs import Batch, StreamJob
from enrichflow.streaming.merging import MergeOnReadTable


class FetchMatches:
    """Matches each edit to the contact's next successful fetch within ``tolerance``.

    A stream-stream join would drop late rows and pair every edit of a high-volume contact with
    every fetch. Instead, each batch is matched together with the stored edits and fetches for the
    days it can affect. An edit and a fetch are therefore matched once both have arrived, and the
    table keeps the earliest matching fetch for each edit.
    """

    def __init__(
        self, location: Folder, tolerance: timedelta = timedelta(hours=24)
    ) -> None:
        make_sorted_table = partial(FolderTable, sort_by="day_no")
        make_event_table = partial(MergeOnReadTable, keys=("vanid", "time"))
        self._edits = make_event_table(
            make_sorted_table(location / "edits"), _get_earliest_matches
        )
        self._fetches = make_event_table(
            make_sorted_table(location / "fetches"), lambda rows: rows.distinct()
        )
        self._within = tolerance

    def follow(self, edits: DataFrame, responses: DataFrame) -> StreamJob:
        """Build a job that merges both streams into the table."""
        self._edits.table.create(
            build_schema(
                vanid=ID_TYPE,
                time=TIMESTAMP_TYPE,
                day_no=INT_TYPE,
                matched=TIMESTAMP_TYPE,
            )
        )
        self._fetches.table.create(
            build_schema(vanid=ID_TYPE, time=TIMESTAMP_TYPE, day_no=INT_TYPE)
        )
        fetches_df = responses.filter(~is_failure(F.col("status")))
        edit_events_df = edits.select("vanid", "datemodified", F.lit(False))
        fetch_events_df = fetches_df.select("vanid", "fetched_at", F.lit(True))
        events_df = edit_events_df.union(fetch_events_df).toDF(
            "vanid", "time", "is_fetch"
        )
        return StreamJob(events_df.filter(all_not_null("vanid", "time")), self._write)

    def read(self) -> DataFrame:
        """Return each distinct edit with its ``first_fetch`` timestamp and ``missed`` flag."""
        return self._edits.read().select(
            "vanid",
            F.col("time").alias("datemodified"),
            F.col("matched").alias("first_fetch"),
            F.col("matched").isNull().alias("missed"),
        )

    def _write(self, batch: Batch) -> None:
        is_fetch = F.col("is_fetch")
        day_col = F.col("day_no")
        deduplicated_df = deduplicate_by_keys(
            batch.rows, batch.rows.columns, ROWS_PER_TASK
        )
        staged_df, batch_days = batch.stage(
            deduplicated_df.select("*", day_number("time")),
            F.collect_set(F.when(~is_fetch, day_col)).alias("edited"),
            F.collect_set(F.when(is_fetch, day_col)).alias("fetched"),
        )
        new_edits_df = staged_df.filter(~is_fetch).drop("is_fetch")
        new_fetches_df = staged_df.filter(is_fetch).drop("is_fetch")

        day_offsets = range(math.ceil(self._within / timedelta(days=1)) + 1)
        lookback_days = (
            fetch_day - offset
            for fetch_day in batch_days["fetched"]
            for offset in day_offsets
        )
        lookahead_days = (
            edit_day + offset
            for edit_day in batch_days["edited"]
            for offset in day_offsets
        )
        stored_edits_df = filter_by_days(self._edits.table.read(), lookback_days).drop(
            "matched"
        )
        stored_fetches_df = filter_by_days(self._fetches.table.read(), lookahead_days)

        edits_df = new_edits_df.withColumn("is_new", F.lit(True))
        edits_df = edits_df.unionByName(stored_edits_df, allowMissingColumns=True)
        fetches_df = new_fetches_df.unionByName(stored_fetches_df)
        row_count = edits_df.select().union(fetches_df.select()).count()
        matches_df = match_next_event(edits_df, fetches_df, self._within, row_count)
        changes_df = matches_df.filter(
            F.col("is_new") | F.col("matched").isNotNull()
        ).drop("is_new")
        run_concurrently(
            staged_df.sparkSession,
            lambda: self._edits.merge(changes_df, batch),
            lambda: self._fetches.merge(new_fetches_df, batch),
        )


def _get_earliest_matches(rows: DataFrame) -> DataFrame:
    return rows.groupBy("vanid", "time", "day_no").agg(
        F.min("matched").alias("matched")
    )
