"""Queries that load tables from the response archive and report on API health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions import statuses
from enrichflow.functions.dates import sync_stamp
from enrichflow.operators.balance import repartition_scan
from enrichflow.operators.changes import due_contacts
from enrichflow.operators.documents import list_length_columns, count_options
from enrichflow.plans import archive
from enrichflow.queries.workspace import RUN_ID, Workspace
from enrichflow.reports import api_health
from enrichflow.sources.dataset import Dataset


def parse_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed documents and quarantined rows, and return each response's validation result."""
    workspace = Workspace(spark, data_dir)
    parsed = archive.parse_archive(
        _load_repartitioned_responses(workspace), workspace.folder, RUN_ID
    )
    valid_df = parsed.documents.select(
        "response_id",
        "requested_id",
        F.lit("valid").alias("verdict"),
        "vanid",
        "dateofbirth",
        *list_length_columns(),
        count_options().alias("option_count"),
    )
    return valid_df.unionByName(
        parsed.quarantine.drop("payload"), allowMissingColumns=True
    )


def split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route HTTP failures to a dead-letter table, forward the rest, and return the failures."""
    workspace = Workspace(spark, data_dir)
    return archive.split_failures(
        workspace["person_responses"],
        workspace.table("dead_letters"),
        workspace.folder / "passed",
        RUN_ID,
    )


def rebuild_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history table from the archive using the latest document per contact and day."""
    workspace = Workspace(spark, data_dir)
    return archive.rebuild_history(
        _load_repartitioned_responses(workspace), workspace.folder
    ).drop("day")


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and invalid fetches per day."""
    return api_health.count_daily_outcomes(
        _load_repartitioned_responses(Dataset(spark, data_dir))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields and their JSON types over time to detect API schema drift."""
    return api_health.profile_payload_fields(
        _load_repartitioned_responses(Dataset(spark, data_dir))
    )


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles by hour of day to help schedule fetches."""
    return api_health.estimate_latency_by_hour(
        Dataset(spark, data_dir)["person_responses"]
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error table by HTTP status, including how many due contacts each blocks."""
    dataset = Dataset(spark, data_dir)
    due_df = due_contacts(dataset["contacts"], dataset["sync_history"])
    return api_health.summarize_errors(dataset["sync_errors"], due_df)


def stamp_sync_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each archived response's fetch date as ``date_updated`` for joining to the history."""
    date_updated = sync_stamp(F.to_date("fetched_at")).alias("date_updated")
    responses = Dataset(spark, data_dir)["person_responses"]
    return responses.select("response_id", "vanid", date_updated).distinct()


def truncate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API's current failures with messages truncated to fit the error table."""
    failures = Dataset(spark, data_dir)["person_api"].filter(
        statuses.is_failure(F.col("status"))
    )
    return failures.select(
        "vanid", statuses.truncate_error(F.col("error")).alias("error")
    )


def _load_repartitioned_responses(data: Dataset) -> DataFrame:
    return repartition_scan(data["person_responses"], "response_id")
