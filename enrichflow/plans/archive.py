"""Jobs that load tables from archived responses, without calling the API."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.statuses import MAX_ERROR_LENGTH, is_failure, truncate_error
from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.balance import MANY_DOCUMENTS
from enrichflow.operators.copies import deduplicate_by_keys
from enrichflow.operators.documents import parse_answers
from enrichflow.operators.outcomes import to_error_rows, is_synced
from enrichflow.operators.responses import get_latest_calls, get_response_outcomes
from enrichflow.session import run_concurrently, splits_of_at_most, get_task_slots
from enrichflow.sources.folders import (
    Folder,
    validate_folder_name,
    stage,
    stage_in_scratch,
    stage_once,
    stage_partitioned,
)
from enrichflow.sources.tables import Table

# Payloads decompress to about 30x their size on disk, and a wide shuffle buffers a whole split.
PAYLOAD_SPLIT_BYTES = 16 << 20


class ParsedArchive(NamedTuple):
    """The two tables that ``parse_archive`` writes."""

    documents: DataFrame
    quarantine: DataFrame


def parse_archive(responses: DataFrame, output: Folder, load_id: str) -> ParsedArchive:
    """Write deduplicated successful responses to ``output/<load id>``, partitioned by ``verdict``.

    The ``verdict=valid`` partition holds the typed documents. The other partitions make up the
    quarantine, and only they retain the raw payload.
    """
    calls = responses.select("response_id", "vanid", "status", "payload")
    successes = calls.filter(~is_failure(F.col("status")))
    is_valid = F.col("verdict") == "valid"
    parsed = parse_answers(
        deduplicate_by_keys(successes, ["response_id"], MANY_DOCUMENTS)
    ).select(
        "response_id",
        F.col("vanid").alias("requested_id"),
        "document.*",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        "verdict",
    )
    with splits_of_at_most(responses.sparkSession, PAYLOAD_SPLIT_BYTES):
        staged = stage_partitioned(
            parsed, "verdict", output / validate_folder_name(load_id)
        )
    quarantine = staged.filter(~is_valid).select(
        "response_id", "requested_id", "verdict", "payload"
    )
    return ParsedArchive(staged.filter(is_valid).drop("payload", "verdict"), quarantine)


def split_failures(
    responses: DataFrame, dead_letters: Table, output: Folder, load_id: str
) -> DataFrame:
    """Append HTTP failures to the dead-letter table and write all other responses to ``output``.

    Each response is written once, to one of the two. Returns the failures with a ``truncated`` flag.
    """
    is_failed = is_failure(F.col("status"))
    failures = (
        responses.filter(is_failed)
        .select(
            "response_id",
            "vanid",
            truncate_error(F.col("error")).alias("error"),
            F.coalesce(F.length("error") > MAX_ERROR_LENGTH, F.lit(False)).alias(
                "truncated"
            ),
        )
        .distinct()
    )
    run_concurrently(
        output.spark,
        partial(dead_letters.append, failures.select("vanid", "error"), load_id),
        partial(
            stage_once,
            output / validate_folder_name(load_id),
            responses.filter(~is_failed).distinct,
        ),
    )
    return failures


def rebuild_history(
    responses: DataFrame,
    output: Folder,
    days: tuple[date, date] | None = None,
    mapping: ProfileMapping = STANDARD_MAPPING,
) -> DataFrame:
    """Write the latest valid response per contact and day to ``history``, and return that table.

    Failed and invalid responses go to ``quarantine``. Both tables are partitioned by ``day``. If
    ``days`` is given, only that inclusive date range is read from the archive. Exactly the days
    present in the responses read are overwritten.
    """
    if days:
        start, end = (F.lit(day).cast("timestamp_ntz") for day in days)
        end = end + F.expr("INTERVAL 1 DAY")
        responses = responses.filter(
            (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
        )
    outcomes = get_response_outcomes(responses, mapping).withColumn(
        "day", F.to_date("fetched_at")
    )
    outcomes = stage_in_scratch(outcomes, "outcomes")

    latest = get_latest_calls(outcomes.filter(is_synced()), "vanid", "day")
    history = latest.select(*mapping.columns, "response_id", "day")
    quarantine = to_error_rows(outcomes, keep=["response_id", "day"]).distinct()
    run_concurrently(
        output.spark,
        partial(_overwrite_day_partitions, history, outcomes, output / "history"),
        partial(_overwrite_day_partitions, quarantine, outcomes, output / "quarantine"),
    )
    return output.spark.read.schema(history.schema).parquet((output / "history").path)


def _overwrite_day_partitions(
    rows: DataFrame, covered: DataFrame, table: Folder
) -> None:
    """Overwrite the table's partitions for the days in ``covered`` with ``rows``."""
    existing_partitions = set(table.names())
    num_tasks = max(
        get_task_slots(table.spark),
        int(table.spark.conf.get("spark.sql.shuffle.partitions")),
    )
    # Range partitioning gives each task a few whole days and splits a skewed day across tasks.
    writer = rows.repartitionByRange(num_tasks, "day", "response_id").write.partitionBy(
        "day"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(table.path, "overwrite")
    if not existing_partitions:
        return

    # Dynamic partition overwrite skips days that no longer have any rows, so clear them explicitly.
    empty_days = (
        covered.select("day").distinct().subtract(rows.select("day").distinct())
    )
    for partition in existing_partitions.intersection(
        f"day={day}" for (day,) in empty_days.collect()
    ):
        stage(rows.drop("day").limit(0), table / partition)
