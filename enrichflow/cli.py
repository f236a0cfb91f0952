"""Command-line interface with one subcommand per schedulable job."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from enrichflow.mapping import (
    STANDARD_MAPPING,
    ColumnNames,
    CustomField,
    ProfileMapping,
)
from enrichflow.operators.changes import MAX_CONTACTS_PER_RUN
from enrichflow.operators.lookups import lookup_requests
from enrichflow.plans import archive, maintenance, warehouse
from enrichflow.plans.fetching import fetch_requests
from enrichflow.plans.file_sync import Delivery, sync_files
from enrichflow.plans.run import Run, next_job_id
from enrichflow.plans.selection import sync_selected
from enrichflow.plans.sync import SyncPipeline
from enrichflow.queries.catalog import all_queries
from enrichflow.reports.retention import folders_holding
from enrichflow.schemas import EDITS_SCHEMA, RESPONSES_SCHEMA
from enrichflow.session import build_session
from enrichflow.sources.api import Api, ClientApi, StoredApi
from enrichflow.sources.clients import HttpClient, RetryPolicy
from enrichflow.sources.database import Database, DatabaseTable
from enrichflow.sources.folders import Folder, validate_folder_name
from enrichflow.sources.tables import (
    CatalogTable,
    FolderTable,
    ColumnMappedTable,
    Table,
)
from enrichflow.streaming.edits import sync_edits
from enrichflow.streaming.jobs import StreamJob, read_file_stream
from enrichflow.streaming.responses import load_responses

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. Sync runs print their counts as JSON Lines."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("enrichflow").setLevel(logging.INFO)
    args.job(build_session(args.master), args)


def _sync(spark: SparkSession, args: Arguments) -> None:
    """Sync the highest-priority new and changed contacts."""
    pipeline = _build_sync(spark, args)
    contacts = _load_contact_edits(spark, args)
    _print_run_summaries(
        pipeline.run(
            contacts,
            _resolve_run_id(pipeline.runs, args),
            args.run_date,
            args.cap or None,
        )
    )


def _drain_backlog(spark: SparkSession, args: Arguments) -> None:
    """Repeat capped runs until the backlog is empty."""
    pipeline = _build_sync(spark, args)
    contacts = _load_contact_edits(spark, args)
    _print_run_summaries(
        *pipeline.drain(
            contacts,
            _resolve_run_id(pipeline.runs, args),
            args.run_date,
            args.cap or None,
        )
    )


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Backfill missed daily runs from --first-date to --run-date."""
    pipeline = _build_sync(spark, args)
    contacts = _load_contact_edits(spark, args, "loaded_at")
    _print_run_summaries(
        *pipeline.catch_up(contacts, args.first_date, args.run_date, args.cap or None)
    )


def _sync_selected(spark: SparkSession, args: Arguments) -> None:
    """Sync the contacts that --query selects from the contacts, history and errors tables."""
    pipeline = _build_sync(spark, args)
    contacts = _read_stored_contacts(spark, args)
    run_id = _resolve_run_id(pipeline.runs, args)
    _print_run_summaries(
        sync_selected(
            pipeline,
            contacts,
            args.query,
            run_id,
            args.run_date,
            _build_column_names(args),
        )
    )


def _redrive(spark: SparkSession, args: Arguments) -> None:
    """Retry contacts excluded only by transient errors or by errors listed in --statuses."""
    pipeline = _build_sync(spark, args)
    _print_run_summaries(
        pipeline.redrive(
            _resolve_run_id(pipeline.runs, args), args.run_date, args.statuses
        )
    )


def _rollback_run(spark: SparkSession, args: Arguments) -> None:
    """Roll back a run by deleting its rows from the history and error tables."""
    tables = _build_folder_tables(spark, *filter(None, (args.history, args.errors)))
    maintenance.rollback_run(Folder(spark, args.runs), args.run_id, *tables)


def _sync_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream edits from the --contacts folder, syncing each contact at most once a day."""
    pipeline = _build_sync(spark, args)
    column_names = _build_column_names(args)
    state_folder = pipeline.runs / validate_folder_name(args.run_id)
    schema = column_names.from_standard(spark.createDataFrame([], EDITS_SCHEMA)).schema
    edits = column_names.to_standard(
        read_file_stream(Folder(spark, args.contacts), schema)
    )
    job = sync_edits(
        edits, pipeline, state_folder, lambda: args.run_date or date.today()
    )
    _run_streaming_job(job, state_folder / "checkpoint", args)


def _fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch and store API responses for a table of lookups by native or external id."""
    requests = lookup_requests(spark.read.parquet(args.lookups))
    fetch_requests(
        requests, _build_client_api(args), Folder(spark, args.output), args.run_id
    )


def _load_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream responses from a folder into the history and error tables."""
    responses = read_file_stream(Folder(spark, args.responses), RESPONSES_SCHEMA)
    history, errors = _build_folder_tables(spark, args.history, args.errors)
    ledger = Folder(spark, args.ledger) if args.ledger else history.location / "ledger"
    job = load_responses(responses, history, errors, ledger, args.mapping)
    _run_streaming_job(job, Folder(spark, args.checkpoint), args)


def _load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Append Parquet results and failures to SQL warehouse tables, with schema evolution."""
    paths_by_table = {args.history: args.results, args.errors: args.failures}
    dfs_by_table = {
        table: spark.read.parquet(path) for table, path in paths_by_table.items()
    }
    warehouse.load_tables(
        _build_database(spark, args), dfs_by_table, args.load_id, args.distribution
    )


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append Parquet rows to a table, for example to import an existing history."""
    table = FolderTable(Folder(spark, args.table), buckets=args.buckets)
    table.append(spark.read.parquet(args.rows), args.load_id)


def _sync_files(spark: SparkSession, args: Arguments) -> None:
    """Sync from folders of CSV and JSON Lines files, writing one output folder per run."""
    input_paths = (args.contacts, args.history, args.errors, args.answers)
    delivery = Delivery(*(Folder(spark, path) for path in input_paths))
    output = Folder(spark, args.output)
    run_id = _resolve_run_id(output, args)
    _print_run_summaries(
        sync_files(delivery, output, run_id, args.run_date, mapping=args.mapping)
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the history table by dropping rows that record no change."""
    maintenance.compact_history(
        *_build_folder_tables(spark, args.history, args.quarantine)
    )


def _relabel(spark: SparkSession, args: Arguments) -> None:
    """Update stored race labels using the mapping's rules."""
    maintenance.relabel_history(
        *_build_folder_tables(spark, args.history), args.mapping.race_rules
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a custom field in the history table from archived responses."""
    field = CustomField(args.column, args.field_id, decoded=not args.raw)
    responses = spark.read.parquet(args.responses)
    maintenance.backfill_field(
        *_build_folder_tables(spark, args.history), responses, field
    )


def _purge(spark: SparkSession, args: Arguments) -> None:
    """Purge contacts that were deleted in the CRM."""
    history, errors = _build_folder_tables(spark, args.history, args.errors)
    responses = spark.read.parquet(args.answers)
    print(json.dumps(maintenance.purge_deleted(history, errors, responses)._asdict()))


def _find_purged_contacts(spark: SparkSession, args: Arguments) -> None:
    """List the run folders and exports that still contain a vanid from the --purged table."""
    locations = Folder(spark, args.runs), Folder(spark, args.exports)
    matching_folders = folders_holding(*locations, spark.read.parquet(args.purged))
    for folder in matching_folders.orderBy("kind", "run_id").toLocalIterator():
        print(json.dumps(folder.asDict()))


def _rebucket(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table with a new bucket count."""
    (table,) = _build_folder_tables(spark, args.table)
    table.rewrite(table.read(), args.buckets)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a history table, or a date range of it, from archived responses."""
    responses = spark.read.parquet(args.responses)
    output = Folder(spark, args.output)
    archive.rebuild_history(responses, output, args.days, args.mapping)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of tables and write the result to a new folder."""
    all_queries()[args.name](spark, args.data).write.parquet(args.output)


def _build_sync(spark: SparkSession, args: Arguments) -> SyncPipeline:
    return SyncPipeline(
        history=_table(spark, args, args.history),
        errors=_table(spark, args, args.errors) if args.errors else None,
        api=_api(spark, args),
        runs=Folder(spark, args.runs),
        mapping=args.mapping,
        exports=Folder(spark, args.exports) if args.exports else None,
    )


def _table(spark: SparkSession, args: Arguments, name: str) -> Table:
    column_names = _build_column_names(args)
    if args.jdbc_url_variable:
        table = DatabaseTable(
            _build_database(spark, args), name, column_names.vanid, args.distribution
        )
    elif args.catalog:
        table = CatalogTable(spark, name, column_names.vanid, args.buckets)
    else:
        table = FolderTable(Folder(spark, name), column_names.vanid, args.buckets)
    return (
        table
        if column_names == ColumnNames()
        else ColumnMappedTable(table, column_names._asdict())
    )


def _build_column_names(args: Arguments) -> ColumnNames:
    return ColumnNames(args.id_column, args.modified_column, args.synced_column)


def _build_database(spark: SparkSession, args: Arguments) -> Database:
    url = os.environ[args.jdbc_url_variable]
    properties = dict(args.jdbc_property)
    return Database(spark, url, properties, args.connections, args.widening)


def _load_contact_edits(
    spark: SparkSession, args: Arguments, *group_columns: str
) -> DataFrame:
    """Load contact edits with the standard column names.

    A warehouse source returns only the latest edit per contact and ``group_columns``.
    """
    column_names = _build_column_names(args)
    if args.jdbc_url_variable:
        table = DatabaseTable(
            _build_database(spark, args), args.contacts, column_names.vanid
        )
        return column_names.to_standard(
            table.read_greatest(column_names.datemodified, *group_columns)
        )
    return column_names.to_standard(_read_stored_contacts(spark, args))


def _read_stored_contacts(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.jdbc_url_variable:
        return DatabaseTable(
            _build_database(spark, args), args.contacts, args.id_column
        ).read()
    return (
        spark.table(args.contacts)
        if args.catalog
        else spark.read.parquet(args.contacts)
    )


def _build_folder_tables(spark: SparkSession, *locations: str) -> list[FolderTable]:
    return [FolderTable(Folder(spark, location)) for location in locations]


def _api(spark: SparkSession, args: Arguments) -> Api:
    return (
        StoredApi(spark.read.parquet(args.answers))
        if args.answers
        else _build_client_api(args)
    )


def _build_client_api(args: Arguments) -> ClientApi:
    if not args.credentials_variable:
        raise SystemExit("--api-url needs --credentials-variable")
    client_factory = partial(HttpClient, args.api_url, args.credentials_variable)
    retry_policy = RetryPolicy(args.max_calls, args.wait_seconds)
    limits = args.calls_per_second, args.requests_per_chunk
    return ClientApi(client_factory, args.simultaneous_calls, retry_policy, *limits)


def _run_streaming_job(job: StreamJob, checkpoint: Folder, args: Arguments) -> None:
    if args.every:
        job.start(checkpoint, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(checkpoint)


def _resolve_run_id(runs_folder: Folder, args: Arguments) -> str:
    return args.run_id or next_job_id(runs_folder, f"{args.command}-{args.run_date}")


def _print_run_summaries(*runs: Run) -> None:
    for run in runs:
        print(
            json.dumps(
                {"run_id": run.id, **run.counts._asdict(), "left_over": run.left_over}
            )
        )


def _build_parser() -> Parser:
    parser = Parser(prog="enrichflow", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, required_options: str, *option_groups: Callable
    ) -> Parser:
        sub = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job)
        for option in required_options.split():
            sub.add_argument(f"--{option}", required=True)
        for add_options in option_groups:
            add_options(sub)
        return sub

    common_options = (
        _add_sync_options,
        _add_errors_option,
        _add_store_options,
        _add_column_options,
    )
    add_command(
        "sync", _sync, "contacts", _add_run_options, *common_options, _add_cap_option
    )
    add_command(
        "drain",
        _drain_backlog,
        "contacts",
        _add_run_options,
        *common_options,
        _add_cap_option,
    )
    sub = add_command(
        "catch-up",
        _catch_up,
        "contacts",
        *common_options,
        partial(_add_cap_option, default=0),
    )
    sub.add_argument("--first-date", type=date.fromisoformat, required=True)
    sub.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    add_command(
        "sync-selected",
        _sync_selected,
        "contacts query",
        _add_run_options,
        *common_options,
    )
    sub = add_command(
        "follow", _sync_stream, "contacts", *common_options, _add_trigger_option
    )
    sub.add_argument(
        "--run-id", default="follow", help="the folder under --runs for its state"
    )
    sub.add_argument(
        "--run-date", type=date.fromisoformat, help="by default, each batch's own day"
    )

    # Redrive rewrites the error table, which is atomic only for folder-backed tables.
    sub = add_command(
        "redrive", _redrive, "errors", _add_run_options, _add_sync_options
    )
    sub.add_argument(
        "--statuses", type=int, nargs="+", default=[], help="such as 401 403"
    )
    column_defaults = dict(
        zip(("id_column", "modified_column", "synced_column"), ColumnNames())
    )
    sub.set_defaults(catalog=False, jdbc_url_variable=None, **column_defaults)
    add_command("undo", _rollback_run, "history runs run-id", _add_errors_option)
    add_command("fetch", _fetch, "lookups api-url output run-id", _add_client_options)
    warehouse_options = "results failures history errors load-id jdbc-url-variable"
    add_command(
        "load-warehouse", _load_warehouse, warehouse_options, _add_database_options
    )

    folder_options = "contacts history errors answers output"
    add_command(
        "sync-files", _sync_files, folder_options, _add_run_options, _add_mapping_option
    )
    folder_options = "responses history errors checkpoint"
    sub = add_command(
        "load-stream",
        _load_stream,
        folder_options,
        _add_mapping_option,
        _add_trigger_option,
    )
    sub.add_argument(
        "--ledger", help="a folder for the ids loaded; by default inside --history"
    )
    sub = add_command("rebuild", _rebuild, "responses output", _add_mapping_option)
    sub.add_argument(
        "--days", type=date.fromisoformat, nargs=2, metavar=("FIRST", "LAST")
    )

    add_command("append", _append, "rows table load-id", _add_buckets_option)
    add_command("compact", _compact, "history quarantine")
    add_command("purge", _purge, "history errors answers")
    add_command("find-purged", _find_purged_contacts, "runs exports purged")
    add_command("rebucket", _rebucket, "table").add_argument(
        "--buckets", type=int, required=True
    )
    add_command("relabel", _relabel, "history", _add_mapping_option)
    sub = add_command("backfill", _backfill, "history responses column")
    sub.add_argument("--field-id", type=int, required=True)
    sub.add_argument("--raw", action="store_true", help="keep the value undecoded")

    sub = add_command("query", _query, "data output")
    sub.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    return parser


def _add_run_options(sub: Parser) -> None:
    sub.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    sub.add_argument(
        "--run-id", help="by default the day's unfinished run, or else a new one"
    )


def _add_cap_option(sub: Parser, default: int = MAX_CONTACTS_PER_RUN) -> None:
    sub.add_argument(
        "--cap", type=int, default=default, help="contacts per run; 0 for all"
    )


def _add_buckets_option(sub: Parser) -> None:
    sub.add_argument(
        "--buckets", type=int, help="the bucket count of tables that are created"
    )


def _add_trigger_option(sub: Parser) -> None:
    sub.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )


def _add_mapping_option(sub: Parser) -> None:
    sub.add_argument(
        "--mapping",
        type=lambda path: ProfileMapping.from_json(Path(path).read_text("utf-8")),
        default=STANDARD_MAPPING,
        help="a JSON file with your own fields, race_rules and gender_rules",
    )


def _add_sync_options(sub: Parser) -> None:
    sub.add_argument("--history", required=True)
    sub.add_argument(
        "--runs", required=True, help="the folder in which runs keep their progress"
    )
    sub.add_argument("--exports", help="a folder for CSV copies of each run's rows")
    source_group = sub.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--answers", help="a Parquet table of stored answers")
    source_group.add_argument("--api-url", help="the API's base URL")
    for add_options in (_add_buckets_option, _add_mapping_option, _add_client_options):
        add_options(sub)


def _add_errors_option(sub: Parser) -> None:
    sub.add_argument(
        "--errors", help="the error table; without one, failures exclude nobody"
    )


def _add_column_options(sub: Parser) -> None:
    for option, default_name in zip(("id", "modified", "synced"), ColumnNames()):
        sub.add_argument(
            f"--{option}-column", default=default_name, help="by default %(default)s"
        )


def _add_store_options(sub: Parser) -> None:
    store_group = sub.add_mutually_exclusive_group()
    store_group.add_argument(
        "--catalog", action="store_true", help="tables are in Spark's catalog"
    )
    store_group.add_argument(
        "--jdbc-url-variable",
        help="tables are in the database whose URL this variable holds",
    )
    _add_database_options(sub)


def _add_database_options(sub: Parser) -> None:
    sub.add_argument(
        "--jdbc-property", nargs=2, action="append", default=[], help="name and value"
    )
    sub.add_argument("--connections", type=int, default=Database.connections)
    sub.add_argument(
        "--distribution", default="", help="ends CREATE TABLE, as in 'DISTKEY({key})'"
    )
    sub.add_argument(
        "--widening", default=Database.widening, help="by default '%(default)s'"
    )


def _add_client_options(sub: Parser) -> None:
    sub.add_argument(
        "--credentials-variable", help="the executors' variable that holds user:key"
    )
    sub.add_argument("--simultaneous-calls", type=int, default=8)
    sub.add_argument(
        "--calls-per-second", type=float, help="the quota of the whole cluster"
    )
    sub.add_argument(
        "--max-calls", type=int, default=1, help="calls per contact, with retries"
    )
    sub.add_argument(
        "--wait-seconds", type=float, default=1.0, help="before the first retry"
    )
    sub.add_argument(
        "--requests-per-chunk", type=int, default=ClientApi.requests_per_chunk
    )
