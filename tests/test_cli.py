"""End-to-end tests that invoke the CLI as a scheduler would."""

import json

import pytest

from enrichflow.cli import main
from enrichflow.queries.changes_sql import DUE_CONTACTS
from enrichflow.queries.sync_sql import HISTORY_AFTER_UNCAPPED_RUN
from enrichflow.sources.tables import FolderTable
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        main([*args, *flags])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_load_and_maintenance_commands_end_to_end(
    command, small_tables, folder, tmp_path
):
    mapping_path = tmp_path / "mapping.json"
    mapping_path.write_text('{"race_rules": []}')
    history_path = folder / "history"
    answers_path = f"{small_tables}/person_api.parquet"
    table_paths = {
        "history": history_path,
        "errors": folder / "errors",
        "answers": answers_path,
    }
    common_options = {**table_paths, "runs": folder / "runs", "run_date": "2021-07-01"}
    contacts_path = f"{small_tables}/contacts.parquet"

    runs = command(
        "sync", contacts=contacts_path, cap=50, mapping=mapping_path, **common_options
    )
    assert runs[0]["run_id"] == "sync-2021-07-01"
    assert runs[0]["synced"] + runs[0]["http_errors"] + runs[0]["invalid"] == 50
    runs += command("drain", contacts=contacts_path, **common_options)
    runs += command("redrive", **common_options)
    history = FolderTable(history_path)
    assert history.read().count() == sum(run["synced"] for run in runs)

    assert not history.read().filter("race = 'Caucasian or White'").isEmpty()
    command("relabel", history=history_path)
    assert history.read().filter("race = 'Caucasian or White'").isEmpty()
    command("compact", history=history_path, quarantine=folder / "quarantine")
    assert command("purge", **table_paths) == [{"ids": 0, "rows": 0}]
    responses_path = f"{small_tables}/person_responses.parquet"
    command(
        "backfill",
        history=history_path,
        responses=responses_path,
        column="training",
        field_id=23,
    )
    assert not history.read().dropna(subset="training").isEmpty()


def test_sync_supports_catalog_tables(spark, command, small_tables, folder):
    spark.read.parquet(f"{small_tables}/contacts.parquet").createOrReplaceTempView(
        "export"
    )
    runs = command(
        "catch-up",
        "--catalog",
        contacts="export",
        history="synced",
        errors="failed",
        answers=f"{small_tables}/person_api.parquet",
        runs=folder,
        first_date="2021-06-30",
        run_date="2021-07-01",
    )
    assert runs[0]["synced"] > 10 * runs[1]["synced"]
    assert spark.table("synced").count() == sum(run["synced"] for run in runs)


def test_streaming_and_rebuild_commands_read_from_folders(
    spark, command, small_tables, folder
):
    for name in ("contacts", "person_responses"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(
            f"{folder}/{name}"
        )
    responses_path = folder / "person_responses"
    history = FolderTable(folder / "history")

    for name, table_path in (
        ("sync_history", history.location),
        ("sync_errors", folder / "errors"),
    ):
        command(
            "append",
            rows=f"{small_tables}/{name}.parquet",
            table=table_path,
            load_id="import",
        )
    command(
        "follow",
        contacts=folder / "contacts",
        history=history.location,
        errors=folder / "errors",
        answers=f"{small_tables}/person_api.parquet",
        runs=folder / "runs",
        run_date="2021-07-01",
    )
    assert_matches_sql(history.read(), HISTORY_AFTER_UNCAPPED_RUN, small_tables)

    table_paths = {"history": folder / "loaded", "errors": folder / "rejected"}
    command(
        "load-stream",
        responses=responses_path,
        checkpoint=folder / "checkpoint",
        **table_paths,
    )
    date_range_args = ("--days", "2021-03-01", "2021-03-09")
    command(
        "rebuild", *date_range_args, responses=responses_path, output=folder / "new"
    )
    loaded_df = (
        FolderTable(table_paths["history"])
        .read()
        .filter("date_updated LIKE '03/0_/2021'")
    )
    rebuilt_df = spark.read.parquet(f"{folder}/new/history")
    key_columns = ["vanid", "date_updated"]
    assert to_multiset(rebuilt_df.select(key_columns)) == to_multiset(
        loaded_df.select(key_columns).distinct()
    )


def test_query_command_runs_query_by_name(spark, command, small_tables, folder):
    command("query", "detect_changes", data=small_tables, output=folder / "due")
    assert_matches_sql(spark.read.parquet(f"{folder}/due"), DUE_CONTACTS, small_tables)


def test_only_sync_is_capped_and_each_invocation_processes_next_batch(
    spark, command, folder
):
    ids_df = spark.range(10_500).toDF("vanid")
    timestamp_sql = "TIMESTAMP_NTZ '2021-06-01 00:00:00'"
    contacts_df = ids_df.selectExpr(
        "vanid", f"{timestamp_sql} AS datemodified", f"{timestamp_sql} AS loaded_at"
    )
    contacts_df.write.parquet(f"{folder}/contacts")
    response_exprs = (
        "200 AS status",
        "to_json(named_struct('vanId', vanid)) AS payload",
        "'' AS error",
    )
    ids_df.selectExpr("vanid", *response_exprs).write.parquet(f"{folder}/answers")

    def run_and_get_counts(subcommand, output_dir, **options):
        output_paths = {
            name: folder / output_dir / name for name in ("history", "runs")
        }
        input_paths = {name: folder / name for name in ("contacts", "answers")}
        (run,) = command(
            subcommand, run_date="2021-07-01", **output_paths, **input_paths, **options
        )
        return run["run_id"], run["synced"], run["left_over"]

    assert run_and_get_counts("sync", "a") == ("sync-2021-07-01", 10_000, 500)
    assert run_and_get_counts("sync", "a") == ("sync-2021-07-01.2", 500, 0)
    with pytest.raises(ValueError, match="other settings: cap"):
        run_and_get_counts("sync", "a", run_id="sync-2021-07-01", cap=0)
    assert run_and_get_counts("catch-up", "b", first_date="2021-07-01") == (
        "2021-07-01",
        10_500,
        0,
    )

    command(
        "undo",
        history=folder / "a/history",
        runs=folder / "a/runs",
        run_id="sync-2021-07-01",
    )
    command("rebucket", table=folder / "a/history", buckets=5)
    assert FolderTable(folder / "a/history").read_by_key().count() == 500


def test_sync_selected_supports_custom_query_and_column_names(
    spark, command, small_tables, folder
):
    contacts_df = spark.read.parquet(f"{small_tables}/contacts.parquet")
    renamed_df = contacts_df.selectExpr("vanid AS member", "datemodified AS edited")
    renamed_df.write.parquet(f"{folder}/export")
    common_options = {
        **{name: folder / name for name in ("history", "errors", "runs")},
        **{
            "contacts": folder / "export",
            "answers": f"{small_tables}/person_api.parquet",
        },
        **{"id_column": "member", "modified_column": "edited", "synced_column": "seen"},
    }
    with pytest.raises(ValueError, match="must return the column member"):
        command("sync-selected", query="SELECT edited FROM contacts", **common_options)
    assert folder.names() == ["export"]

    query = "SELECT member FROM contacts WHERE member RLIKE '[02468]{1}$';"
    runs = command("sync-selected", query=query, **common_options) + command(
        "sync", **common_options
    )
    first_run_df, second_run_df = (
        spark.read.parquet(f"{folder}/runs/{run['run_id']}/outcomes") for run in runs
    )
    ids_df = contacts_df.select("vanid").dropna().distinct()
    assert to_multiset(first_run_df.select("requested_id")) == to_multiset(
        ids_df.filter("vanid % 2 = 0")
    )
    processed_ids_df = first_run_df.selectExpr("coalesce(vanid, requested_id)")
    assert to_multiset(second_run_df.select("requested_id")) == to_multiset(
        ids_df.subtract(processed_ids_df)
    )
    assert {"member", "seen"} <= set(FolderTable(folder / "history").read().columns)
    assert FolderTable(folder / "errors").read().columns == ["member", "error"]
