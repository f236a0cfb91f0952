"""End-to-end sync runs for different deployment configurations."""

import math
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.dates import sync_date
from enrichflow.mapping import STANDARD_FIELDS, ColumnNames, CustomField, ProfileMapping
from enrichflow.operators.changes import get_distinct_ids, due_contacts
from enrichflow.operators.history import get_current_profiles
from enrichflow.operators.outcomes import is_synced
from enrichflow.plans.file_sync import Delivery, sync_files
from enrichflow.plans.maintenance import rollback_run, upsert_profiles
from enrichflow.plans.run import Run
from enrichflow.plans.selection import sync_selected
from enrichflow.plans.sync import SyncPipeline
from enrichflow.queries.workspace import RUN_DATE, RUN_ID, Workspace
from enrichflow.schemas import BASIC_HISTORY_SCHEMA, HISTORY_COLUMNS
from enrichflow.session import run_concurrently
from enrichflow.sources.database import DatabaseTable
from enrichflow.sources.embedded import embedded_database
from enrichflow.sources.files import write_csv, write_json_lines
from enrichflow.sources.folders import stage
from enrichflow.sources.tables import FolderTable, ColumnMappedTable

UNKNOWN_RACE_QUERY = """
    SELECT DISTINCT contact_id FROM contacts
    EXCEPT SELECT DISTINCT contact_id FROM history WHERE race <> ''
"""


def sync_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled sync of the top 10,000 due contacts, and export and append the results."""
    workspace = Workspace(spark, data_dir)
    pipeline = workspace.installation(exports=workspace.folder / "exports")
    return pipeline.run(workspace["contacts"], RUN_ID, RUN_DATE).outcomes.drop(
        "verdict"
    )


def run_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled sync and return the updated history table."""
    workspace = Workspace(spark, data_dir)
    pipeline = workspace.installation()
    pipeline.run(workspace["contacts"], RUN_ID, RUN_DATE)
    return pipeline.history.read()


def sync_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load, which creates the history and error tables and fetches all contacts."""
    workspace = Workspace(spark, data_dir)
    pipeline = SyncPipeline(
        workspace.table("history"),
        workspace.table("errors"),
        workspace.api(),
        workspace.folder / "runs",
    )
    return pipeline.run(
        workspace["contacts"], RUN_ID, RUN_DATE, cap=None
    ).outcomes.drop("verdict")


def sync_into_legacy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync into a five-column history with no error table, and return it after schema evolution."""
    workspace = Workspace(spark, data_dir)
    history = workspace.table("history")
    history.create(BASIC_HISTORY_SCHEMA)
    history.append(workspace["legacy_history"], "initial")
    pipeline = SyncPipeline(history, None, workspace.api(), workspace.folder / "runs")
    pipeline.run(workspace["contacts"], RUN_ID, RUN_DATE, cap=None)
    return history.read().select(*HISTORY_COLUMNS)


def sync_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with three additional custom fields and deployment-specific label rules."""
    workspace = Workspace(spark, data_dir)
    extra_fields = (
        CustomField("contact_preference", 21),
        CustomField("training", 23),
        CustomField("notes", 25, decoded=False),
    )
    mapping = ProfileMapping(STANDARD_FIELDS + extra_fields).with_rule_table(
        workspace["label_rules"]
    )
    run = workspace.installation(mapping=mapping).run(
        workspace["contacts"], RUN_ID, RUN_DATE, cap=None
    )
    return run.outcomes.filter(is_synced()).select("requested_id", *mapping.columns)


def sync_selected_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync contacts with an unknown race, selected by SQL from tables with custom column names."""
    workspace = Workspace(spark, data_dir)
    column_names = ColumnNames("contact_id", "modified_at", "synced_on")

    def create_mapped_table(name: str) -> ColumnMappedTable:
        table = ColumnMappedTable(
            FolderTable(workspace.folder / name, column_names.vanid),
            column_names._asdict(),
        )
        table.append(workspace[name], "initial")
        return table

    tables = run_concurrently(
        spark,
        *(partial(create_mapped_table, n) for n in ("sync_history", "sync_errors")),
    )
    pipeline = SyncPipeline(*tables, workspace.api(), workspace.folder / "runs")
    contacts = workspace["contacts"]
    run = sync_selected(
        pipeline,
        column_names.from_standard(contacts),
        UNKNOWN_RACE_QUERY,
        RUN_ID,
        RUN_DATE,
        column_names,
    )
    return column_names.from_standard(run.outcomes.drop("verdict"))


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run between its appends, resubmit it twice, and return row counts per ID."""
    workspace = Workspace(spark, data_dir)
    pipeline = workspace.installation()
    contacts = workspace["contacts"]

    interrupted_run = pipeline.start(lambda: pipeline.due(contacts), RUN_ID, RUN_DATE)
    pipeline.history.append(interrupted_run.results, interrupted_run.id)

    # The first submission completes the interrupted run; the second is a no-op.
    pipeline.run(contacts, RUN_ID, RUN_DATE, cap=None)
    pipeline.run(contacts, RUN_ID, RUN_DATE, cap=None)
    return _count_rows_per_id(pipeline)


def sync_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inputs as CSV and JSON Lines, then sync from those files to an output folder."""
    workspace = Workspace(spark, data_dir)
    input_dir = workspace.folder / "delivery"
    delivery = Delivery(
        input_dir / "contacts",
        input_dir / "history",
        input_dir / "errors",
        input_dir / "answers",
    )
    run_concurrently(
        spark,
        lambda: write_csv(workspace["contacts"], delivery.contacts),
        lambda: write_csv(workspace["sync_history"], delivery.history),
        lambda: write_csv(workspace["sync_errors"], delivery.errors),
        lambda: write_json_lines(workspace["person_api"], delivery.answers),
    )
    return sync_files(
        delivery, workspace.folder / "output", RUN_ID, RUN_DATE
    ).outcomes.drop("verdict")


def sync_database_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync against an embedded database that simulates a SQL warehouse, and return its history."""
    workspace = Workspace(spark, data_dir)
    table_names = ("contacts", "sync_history", "sync_errors")
    with embedded_database(spark) as warehouse:
        run_concurrently(
            spark,
            *(partial(warehouse.write, workspace[name], name) for name in table_names),
        )
        contacts, history, errors = (
            DatabaseTable(warehouse, name) for name in table_names
        )
        pipeline = SyncPipeline(
            history, errors, workspace.api(), workspace.folder / "runs"
        )
        pipeline.run(contacts.read_greatest("datemodified"), RUN_ID, RUN_DATE, cap=None)
        return stage(history.read(), workspace.folder / "history")


def sync_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog in batches of 25%, and return which run requested each contact."""
    workspace = Workspace(spark, data_dir)
    pipeline = workspace.installation()
    contacts = workspace["contacts"]
    batch_size = max(1, math.ceil(pipeline.due(contacts).count() / 4))
    runs = pipeline.drain(contacts, RUN_ID, RUN_DATE, batch_size)
    request_dfs = (
        run.outcomes.select(
            "requested_id", F.lit(run_number).alias("run_no"), _synced()
        )
        for run_number, run in enumerate(runs, 1)
    )
    empty_df = spark.createDataFrame(
        [], "requested_id bigint, run_no int, synced boolean"
    )
    return reduce(DataFrame.unionByName, request_dfs) if runs else empty_df


def sync_consecutive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three daily runs in order, and return the contacts requested by each."""
    workspace = Workspace(spark, data_dir)
    runs = workspace.installation().catch_up(
        workspace["contacts"], RUN_DATE - timedelta(2), RUN_DATE
    )
    request_dfs = (
        run.outcomes.select(
            F.lit(run.date).alias("run_date"), "requested_id", _synced()
        )
        for run in runs
    )
    return reduce(DataFrame.unionByName, request_dfs)


def undo_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the first of three daily runs; return removed row counts and due status per ID."""
    workspace = Workspace(spark, data_dir)
    pipeline = workspace.installation()
    contacts = workspace["contacts"]
    first_run, *_ = pipeline.catch_up(contacts, RUN_DATE - timedelta(2), RUN_DATE)
    counts_before = (
        _count_rows_per_id(pipeline)
        .drop("last_sync")
        .toDF("vanid", "history_before", "errors_before")
    )
    counts_before = stage(counts_before, workspace.folder / "before")

    rollback_run(pipeline.runs, first_run.id, pipeline.history, pipeline.errors)
    return (
        counts_before.join(_count_rows_per_id(pipeline), "vanid", "left")
        .join(
            pipeline.due(contacts).select("vanid", F.lit(True).alias("due")),
            "vanid",
            "left",
        )
        .fillna({"history_rows": 0, "error_rows": 0, "due": False})
        .select(
            "vanid",
            (F.col("history_before") - F.col("history_rows")).alias("removed_history"),
            (F.col("errors_before") - F.col("error_rows")).alias("removed_errors"),
            *("history_rows", "error_rows", "last_sync", "due"),
        )
    )


def redrive_failed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry contacts that have only transient errors, and return the result for each failed ID."""
    workspace = Workspace(spark, data_dir)
    pipeline = workspace.installation()
    retried_df = pipeline.redrive(RUN_ID, RUN_DATE).outcomes.select(
        F.col("requested_id").alias("vanid"),
        F.when(is_synced(), "recovered").otherwise("failed_again").alias("action"),
    )
    return (
        get_distinct_ids(workspace["sync_errors"])
        .join(retried_df, "vanid", "left")
        .join(_count_rows_per_id(pipeline).drop("last_sync"), "vanid", "left")
        .fillna({"action": "not_retried", "error_rows": 0, "history_rows": 0})
        .select("vanid", "action", "error_rows", "history_rows")
    )


def upsert_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's results into the current profiles, and return each row with its action."""
    workspace = Workspace(spark, data_dir)
    get_backlog = partial(
        due_contacts,
        workspace["contacts"],
        workspace["sync_history"],
        workspace["sync_errors"],
    )
    run = Run(workspace.folder / "runs", RUN_ID, RUN_DATE, get_backlog, workspace.api())
    current_df = get_current_profiles(workspace["sync_history"]).drop("last_sync")
    profiles, _ = run_concurrently(
        spark, lambda: workspace.table("profiles", current_df), lambda: run.outcomes
    )
    actions = upsert_profiles(profiles, run)
    return profiles.read().join(actions, "vanid", "left").fillna({"action": "kept"})


def _synced() -> Column:
    return is_synced().alias("synced")


def _count_rows_per_id(pipeline: SyncPipeline) -> DataFrame:
    """Compute ``history_rows``, ``error_rows`` and ``last_sync`` per ID from the stored tables."""
    day = sync_date(F.col("date_updated")).alias("day")
    synced_df = pipeline.history.read().select(
        "vanid", F.lit(True).alias("synced"), day
    )
    failed_df = pipeline.errors.read().select("vanid", F.lit(False).alias("synced"))
    return (
        synced_df.unionByName(failed_df, allowMissingColumns=True)
        .filter(F.col("vanid").isNotNull())
        .groupBy("vanid")
        .agg(
            F.count_if("synced").alias("history_rows"),
            F.count_if(~F.col("synced")).alias("error_rows"),
            F.max("day").alias("last_sync"),
        )
    )
