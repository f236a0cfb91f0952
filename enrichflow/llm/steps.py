"""Split a long job into checkpointed steps whose results survive executor loss."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.session import get_task_slots
from enrichflow.sources.folders import Folder, create_scratch_folder, stage_and_count

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Broadcast limit: this many rows of a few numeric columns take about 50 MB.
MAX_BROADCAST_ROWS = 500_000

# A table with more partitions than this is never shuffled just to increase parallelism.
_SMALL_PARTITION_COUNT = 32


class Checkpoint(NamedTuple):
    """A DataFrame materialized in the shared scratch folder, and its row count."""

    rows: DataFrame
    size: int

    def as_lookup(self) -> DataFrame:
        """Return the rows for a join, broadcast if few enough. Assumes a few numeric columns."""
        return F.broadcast(self.rows) if self.size <= MAX_BROADCAST_ROWS else self.rows


def run_step(rows: DataFrame, label: str) -> Checkpoint:
    """Materialize ``rows`` once in ``spark.checkpoint.dir`` and clean up the shuffle files.

    Joining two staged tables reshuffles both sides, which lets Spark split skewed join keys.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return Checkpoint(
            *stage_and_count(rows, create_scratch_folder(spark, label) / "rows")
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def get_or_create_checkpoint(
    folder: Folder, compute: Callable[[], DataFrame]
) -> Checkpoint:
    """Load a checkpoint that survives application restarts, computing it if no attempt completed.

    Each attempt writes to its own folder and a commit marker records the completed one, so nothing
    is ever overwritten and partial output from an interrupted attempt is never read.
    """
    marker = folder.read_note("done.json")
    if marker is None:
        attempt_id = uuid.uuid4().hex
        _, row_count = stage_and_count(compute(), folder / attempt_id)
        marker = {"attempt": attempt_id, "rows": row_count}
        folder.write_note("done.json", marker)
    return Checkpoint(
        folder.spark.read.parquet((folder / marker["attempt"]).path), marker["rows"]
    )


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table across all task slots if it has very few partitions.

    The check reads no columns and stops at the first row beyond the partition threshold.
    """
    slots = get_task_slots(docs.sparkSession)
    partition_ids = docs.select(F.spark_partition_id().alias("number"))
    is_small = partition_ids.filter(
        F.col("number") >= min(slots // 2, _SMALL_PARTITION_COUNT)
    ).isEmpty()
    return docs.repartition(slots) if is_small else docs


def pack_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in names)
    ).alias("row")


def document_key_columns() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a composite key that distinguishes rows sharing an id."""
    return [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_with_doc_key(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and a deterministic, non-null ``doc_key`` derived from their values."""
    return docs.select(*columns, _build_doc_key(columns))


def join_decisions(
    docs: DataFrame, columns: Sequence[str], decisions: DataFrame
) -> DataFrame:
    """Join one full document ``row`` to each row of ``decisions``, whose ``doc_key`` must be unique.

    The deduplication window shares the join's shuffle and sort, so the texts are shuffled only once.
    """
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy("doc_key"))
    rows = docs.select(pack_columns(docs.columns), _build_doc_key(columns)).withColumn(
        "copy", row_number
    )
    return rows.filter("copy = 1").drop("copy").join(decisions.hint("merge"), "doc_key")


def unpack_with_new_text(edited: DataFrame) -> DataFrame:
    """Unpack ``row``, replacing its text with the ``text`` column and keeping ``n_chars`` in sync."""
    row = F.col("row").withField("text", F.col("text"))
    row_schema = edited.schema["row"].dataType
    if "n_chars" in row_schema.names:
        text_changed = F.col("text") != F.col("row.text")
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(text_changed, length).otherwise(F.col("row.n_chars"))
        )
    return edited.select(row.alias("row")).select("row.*")


def _build_doc_key(columns: Sequence[str]) -> Column:
    values = (value for name in columns for value in (F.isnull(name), F.col(name)))
    return F.concat_ws("/", F.hex(F.xxhash64(*values)), "doc_id").alias("doc_key")
