"""Helpers for reading, starting and resuming streams."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from enrichflow.sources.folders import Folder, create_scratch_folder, stage


def read_file_stream(
    input_dir: Folder, schema: StructType, max_bytes: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files arriving under a folder, up to ``max_bytes`` per micro-batch."""
    reader = input_dir.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    return reader.parquet(input_dir.path, recursiveFileLookup=True)


class Batch(NamedTuple):
    """A micro-batch whose ``load_id`` is unique to it and stable across retries."""

    rows: DataFrame
    number: int
    load_id: str
    scratch: Folder

    def stage(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """Materialize a DataFrame for reuse and compute named aggregates in the same pass.

        The staged data is valid until the next batch.
        """
        observation = Observation()
        return (
            stage(df.observe(observation, *metrics), self.scratch / "batch"),
            observation.get,
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch write function, which must be idempotent."""

    rows: DataFrame
    write: Callable[[Batch], None]

    def start(self, checkpoint: Folder, **trigger: object) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        # Batch IDs restart with a new checkpoint, so load IDs also need a stream ID to be unique.
        if checkpoint.read_note("stream.json") is None:
            checkpoint.write_note("stream.json", {"id": uuid.uuid4().hex[:12]})
        stream_id = checkpoint.read_note("stream.json")["id"]
        scratch_dir = create_scratch_folder(checkpoint.spark, "stream")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write(
                Batch(batch_df, batch_id, f"stream-{stream_id}-{batch_id}", scratch_dir)
            )

        writer = self.rows.writeStream.foreachBatch(process_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint.path)

    def catch_up(self, checkpoint: Folder) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(checkpoint, availableNow=True).awaitTermination()
