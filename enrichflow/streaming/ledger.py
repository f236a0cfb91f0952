"""Streaming deduplication of responses, regardless of how late duplicates arrive."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.schemas import ID_TYPE, INT_TYPE, STRING_TYPE, build_schema
from enrichflow.sources.folders import Folder
from enrichflow.streaming.days import day_number, filter_by_days
from enrichflow.streaming.jobs import Batch, StreamJob

# Days per partition. Files are sorted by day, so data skipping also works within a partition.
PARTITION_DAYS = 7

_LEDGER_SCHEMA = build_schema(
    response_id=ID_TYPE, day_no=INT_TYPE, period=ID_TYPE, load_id=STRING_TYPE
)


@dataclass(frozen=True)
class ResponseLedger:
    """The distinct response IDs that a job has processed, partitioned by fetch time.

    A duplicate can arrive at any time, so a streaming state store could never evict an ID.
    Duplicates share the original's timestamp, however, so each batch lists and reads only the
    partitions for its own days, and its cost does not grow with the job's history.
    """

    location: Folder

    def follow(
        self, responses: DataFrame, handler: Callable[[DataFrame, Batch], None]
    ) -> StreamJob:
        """Build a job that passes each batch's new responses to ``handler``.

        A retried batch passes the same responses again.
        """

        def process_batch(batch: Batch) -> None:
            deduplicated_df = batch.rows.dropDuplicates(["response_id"])
            staged_df, metrics = batch.stage(
                deduplicated_df, F.collect_set("day_no").alias("days")
            )
            new_df = staged_df.join(
                self.handled(metrics["days"], batch.load_id), "response_id", "left_anti"
            )
            handler(new_df, batch)
            self._record(new_df, batch.load_id)

        return StreamJob(responses.select("*", day_number("fetched_at")), process_batch)

    def handled(self, day_numbers: Sequence[int], current_load_id: str) -> DataFrame:
        """Return ledger entries for the given days, excluding previous attempts of this load."""
        periods = {day // PARTITION_DAYS for day in day_numbers}
        partition_dirs = (
            self.location / f"period={period}" for period in sorted(periods)
        )
        paths = [folder.path for folder in partition_dirs if folder.exists()]
        if not paths:
            return self.location.spark.range(0).select().to(_LEDGER_SCHEMA).limit(0)
        reader = self.location.spark.read.schema(_LEDGER_SCHEMA).option(
            "basePath", self.location.path
        )
        return filter_by_days(reader.parquet(*paths), day_numbers).filter(
            F.col("load_id") != current_load_id
        )

    def _record(self, responses: DataFrame, load_id: str) -> None:
        period = F.floor(F.col("day_no") / PARTITION_DAYS).alias("period")
        entries_df = responses.select(
            "response_id", "day_no", period, F.lit(load_id).alias("load_id")
        )
        sorted_df = entries_df.hint("rebalance", "period").sortWithinPartitions(
            "period", "day_no"
        )
        writer = sorted_df.write.partitionBy("period", "load_id")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.location.path, "overwrite"
        )
