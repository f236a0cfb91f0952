"""A merge-on-read table for streaming upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from enrichflow.operators.balance import ROWS_PER_TASK, repartition_by_row_count
from enrichflow.sources.tables import FolderTable
from enrichflow.streaming.jobs import Batch, StreamJob


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table whose merge cost scales with the batch size rather than the table size.

    Changes are appended and then merged at read time by ``fold``, which reduces stored rows and
    changes, in any order, to the current rows. It must only combine rows with the same ``keys``.

    Every ``fold_every`` batches, the table is compacted if changes make up at least ``fold_share``
    of its bytes, which keeps compaction cost proportional to the change volume. Reaching
    ``max_loads`` also triggers compaction, bounding the file count even when changes are small.
    """

    table: FolderTable
    fold: Callable[[DataFrame], DataFrame]
    fold_every: int = 50
    fold_share: float = 0.2
    max_loads: int = 2000
    keys: Sequence[str] = ("vanid",)

    def follow(
        self, stream_df: DataFrame, to_changes: Callable[[DataFrame], DataFrame]
    ) -> StreamJob:
        """Build a job that transforms each micro-batch into changes and merges them."""
        self.table.create(to_changes(stream_df).schema)
        return StreamJob(
            stream_df, lambda batch: self.merge(to_changes(batch.rows), batch)
        )

    def merge(self, changes_df: DataFrame, batch: Batch) -> None:
        """Apply a batch's changes exactly once, even if the batch is retried."""
        if self.table.has_load(batch.load_id):
            return
        if batch.number > 0 and batch.number % self.fold_every == 0:
            load_count, appended_fraction = self.table.since_rewrite()
            if appended_fraction >= self.fold_share or load_count >= self.max_loads:
                self.table.rewrite(self.read())
        self.table.append(changes_df, batch.load_id)

    def read(self) -> DataFrame:
        """Read the table with all changes applied.

        Bucket sizes grow with the table, so a large table is repartitioned by ``keys`` first.
        """
        df = self.table.read()
        if (row_count := df.count()) > ROWS_PER_TASK:
            return self.fold(repartition_by_row_count(df, self.keys, row_count))
        return self.fold(self.table.read_by_key())
