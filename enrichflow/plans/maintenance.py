"""Table maintenance jobs that modify existing rows. Each is atomic and idempotent."""

import hashlib
import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.functions.custom_fields import extract_field_value
from enrichflow.functions.dates import sync_date
from enrichflow.functions.labels import SEPARATOR, replace_whole_terms
from enrichflow.functions.statuses import NOT_FOUND, NOT_FOUND_MESSAGE, truncate_error
from enrichflow.mapping import DEFAULT_RACE_LABEL_RULES, CustomField, LabelRules
from enrichflow.operators.balance import salted_join
from enrichflow.operators.changes import exclude_failed
from enrichflow.operators.documents import parse_answers
from enrichflow.operators.history import is_valid_history_row, drop_unchanged_rows
from enrichflow.operators.outcomes import is_synced
from enrichflow.operators.ranking import top_n_per_group
from enrichflow.operators.responses import CALL_ORDER, get_latest_calls
from enrichflow.operators.timelines import with_value_as_of
from enrichflow.plans.run import STARTED, Run
from enrichflow.schemas import ID_TYPE, STRING_TYPE, build_schema
from enrichflow.session import run_concurrently
from enrichflow.sources.folders import Folder, validate_folder_name, stage_in_scratch
from enrichflow.sources.tables import FolderTable, Table, get_new_columns

log = logging.getLogger(__name__)


class PurgeCounts(NamedTuple):
    """Number of ids and rows that a purge removed from the history."""

    ids: int
    rows: int


def compact_history(history: FolderTable, quarantine: Table) -> None:
    """Drop history rows that record no change, preserving sync dates and current profiles.

    Rows without an id or a parseable date are quarantined first, so an interruption loses no data.
    The load id is a hash of the input file paths, so a rerun on the same files adds no duplicates.
    """
    history_df = history.read()
    input_files_hash = hashlib.sha256(
        "\n".join(sorted(history_df.inputFiles())).encode()
    ).hexdigest()
    quarantine.append(
        history_df.filter(~is_valid_history_row()), f"compaction-{input_files_hash}"
    )
    history.rewrite(drop_unchanged_rows(history_df))


def relabel_history(
    history: FolderTable, rules: LabelRules = DEFAULT_RACE_LABEL_RULES
) -> DataFrame:
    """Normalize stored race labels using ``rules``, and return all rows with a ``changed`` flag."""
    replacement_terms = {
        term for old, new in rules if new != old for term in new.split(SEPARATOR)
    }
    if replacement_terms & dict(rules).keys():
        raise ValueError(
            "A rule's result is replaced by a rule, so a second pass would change it"
        )
    normalized_race = replace_whole_terms(F.col("race"), rules)
    original = history.read()
    changes = original.filter(normalized_race != F.col("race")).withColumn(
        "race", normalized_race
    )
    changes = stage_in_scratch(changes, "changes")
    history.rewrite(original.withColumn("race", normalized_race))
    rewritten = history.read()
    changed_rows = rewritten.intersectAll(changes).withColumn("changed", F.lit(True))
    return changed_rows.union(
        rewritten.exceptAll(changes).withColumn("changed", F.lit(False))
    )


def backfill_field(
    history: FolderTable, responses: DataFrame, field: CustomField
) -> None:
    """Backfill a custom field with its archived value as of each history row's date.

    The ``response_id`` column identifies the archived response that each value came from. Existing
    non-null values are preserved.
    """
    archived = (
        parse_answers(responses)
        .filter(F.col("verdict") == "valid")
        .select(
            F.col("document.vanid").alias("vanid"),
            F.to_date("fetched_at").alias("day"),
            *CALL_ORDER,
            extract_field_value(F.col("document.customfields"), field).alias("field"),
        )
    )
    daily_values = get_latest_calls(archived, "vanid", "day").select(
        "vanid", "day", F.struct("field", "response_id").alias("value")
    )
    history_df = history.read()
    new_fields = get_new_columns(
        history_df.schema,
        build_schema(**{field.column: STRING_TYPE}, response_id=ID_TYPE),
    )
    evolved_df = history_df.to(StructType([*history_df.schema, *new_fields]))
    dated_df = evolved_df.withColumn("day", sync_date(F.col("date_updated")))
    is_missing = F.col(field.column).isNull()
    backfill_cols = {
        field.column: F.coalesce(field.column, "value.field"),
        "response_id": F.when(is_missing, F.col("value.response_id")).otherwise(
            F.col("response_id")
        ),
    }
    history.rewrite(
        with_value_as_of(dated_df, daily_values)
        .withColumns(backfill_cols)
        .select(evolved_df.columns)
    )


def purge_deleted(
    history: FolderTable, errors: Table, responses: DataFrame
) -> PurgeCounts:
    """Hard-delete the contacts that the API reports as deleted from all history files.

    They are appended to the error table first. Otherwise, an interruption between the two writes
    would make them appear never synced, and the next run would request them again.
    """
    message = truncate_error(F.coalesce("error", F.lit(NOT_FOUND_MESSAGE))).alias(
        "error"
    )
    deleted = responses.filter(F.col("status") == NOT_FOUND).select("vanid", message)
    history_df = history.read()
    deleted_row_counts = (
        history_df.groupBy("vanid").count().join(deleted, "vanid", "left_semi")
    )
    totals, _ = run_concurrently(
        history.spark,
        lambda: deleted_row_counts.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first(),
        lambda: errors.append(
            exclude_failed(deleted, errors.read()), f"purge-{uuid.uuid4().hex}"
        ),
    )
    history.rewrite(
        salted_join(history_df, deleted.select("vanid"), ["vanid"], "left_anti")
    )
    history.clear_superseded()
    counts = PurgeCounts(*totals)
    log.info("Purged %d rows of %d deleted contacts", counts.rows, counts.ids)
    return counts


def rollback_run(runs: Folder, run_id: str, *tables: FolderTable) -> None:
    """Remove the rows that one run appended, leaving all other rows, even identical ones.

    No API calls or rewrites are needed, so the cost is independent of table size. Raises before
    making any change if the run is unknown or a later rewrite has mixed its rows with others.
    """
    if (runs / validate_folder_name(run_id)).read_note(STARTED) is None:
        raise ValueError(f"There is no run {run_id} in {runs}")
    if not any(table.has_load(run_id) for table in tables):
        raise ValueError(f"Run {run_id} has appended to none of these tables")
    for table in tables:
        if not table.exists() or not table.can_retract(run_id):
            raise ValueError(
                f"{table.location} is missing or has been rewritten since {run_id}"
            )
    for table in tables:
        table.retract(run_id)


def upsert_profiles(profiles: FolderTable, run: Run) -> DataFrame:
    """Upsert a run's results into a table with one row per contact, replacing whole rows.

    Duplicate results for a contact are resolved by preferring the one requested under its own id,
    then the smallest requested id. Returns each upserted ``vanid`` and its ``action``.
    """
    priority_order = [F.col("requested_id") != F.col("vanid"), "requested_id"]
    batch = top_n_per_group(
        run.outcomes.filter(is_synced()), ["vanid"], priority_order, 1, "preference"
    )
    batch = batch.select(run.mapping.columns)

    profiles.create(batch.schema)
    target = profiles.read_by_key()
    unchanged = target.join(batch, "vanid", "left_anti")
    profiles.rewrite(unchanged.unionByName(batch, allowMissingColumns=True))
    existing_ids = target.select("vanid", F.lit("updated").alias("action"))
    return (
        batch.select("vanid")
        .join(existing_ids, "vanid", "left")
        .fillna({"action": "inserted"})
    )
