"""Replay stored tables as streams, to backfill a streaming job's tables or to test the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.operators.balance import repartition_by_row_count, repartition_scan
from enrichflow.sources.folders import Folder
from enrichflow.streaming.jobs import StreamJob, read_file_stream


class ReplayFeed:
    """A Parquet table split into batches in row order; ``stream`` reads the delivered batches."""

    def __init__(
        self,
        source_df: DataFrame,
        schema: StructType,
        work_dir: Folder,
        num_batches: int = 3,
    ) -> None:
        self.deliveries = num_batches
        self._waiting = work_dir / "waiting"
        self._inbox = work_dir / "inbox"

        indexed_df = source_df.select(
            *schema.names, F.col("_metadata.row_index").alias("_row")
        )
        max_file_rows = indexed_df.agg(F.max("_row") + 1).scalar()
        # Each batch needs enough files of its own to use the cluster's full parallelism.
        indexed_df = repartition_scan(indexed_df, "_row", splits_per_slot=num_batches)
        batched_df = repartition_by_row_count(
            indexed_df, indexed_df.columns, source_df.count()
        ).select(
            *schema.names,
            F.floor(F.col("_row") * num_batches / max_file_rows).alias("delivery"),
        )
        batched_df.write.partitionBy("delivery").parquet(self._waiting.path)

        self._inbox.make()
        self.stream = read_file_stream(self._inbox, schema)

    def deliver(self, batch_index: int) -> None:
        """Move one batch's files into the stream's input directory."""
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.rename(self._inbox / str(batch_index))


def replay(job: StreamJob, checkpoint: Folder, *feeds: ReplayFeed) -> None:
    """Run a job on every batch of its feeds, restarting from the checkpoint between batches."""
    for batch_index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(batch_index)
        job.catch_up(checkpoint)
