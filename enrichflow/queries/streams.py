"""Queries that replay full tables through the streaming jobs in batches, stopping after each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.operators.outcomes import HTTP_ERROR, SYNCED
from enrichflow.queries.workspace import RUN_DATE, Workspace
from enrichflow.schemas import (
    CALLS_SCHEMA,
    EDITS_SCHEMA,
    HISTORY_SCHEMA,
    HISTORY_COLUMNS,
    ID_TYPE,
    RESPONSES_SCHEMA,
    STRING_TYPE,
    build_schema,
)
from enrichflow.session import run_concurrently
from enrichflow.streaming.edits import EditSessions, sync_edits
from enrichflow.streaming.matching import FetchMatches
from enrichflow.streaming.replay import ReplayFeed, replay
from enrichflow.streaming.responses import ErrorRates, LiveProfiles, load_responses


def stream_sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously fetch contacts as edits make them due, and return the outcomes."""
    workspace = Workspace(spark, data_dir)
    edits, pipeline = run_concurrently(
        spark,
        lambda: _create_feed(workspace, "contacts", EDITS_SCHEMA),
        workspace.installation,
    )
    job = sync_edits(
        edits.stream, pipeline, workspace.folder / "state", lambda: RUN_DATE
    )
    replay(job, workspace.folder / "checkpoint", edits)

    outcome_paths = [
        (pipeline.runs / run_id / "outcomes").path for run_id in pipeline.runs.names()
    ]
    schema = StructType(
        [
            *build_schema(requested_id=ID_TYPE, outcome=STRING_TYPE, error=STRING_TYPE),
            *HISTORY_SCHEMA,
        ]
    )
    return spark.read.schema(schema).parquet(*outcome_paths)


def stream_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses into the history and error tables exactly once, and return their union."""
    workspace = Workspace(spark, data_dir)
    responses = _create_feed(workspace, "person_responses", RESPONSES_SCHEMA)
    history = workspace.table("history")
    errors = workspace.table("errors")
    job = load_responses(responses.stream, history, errors, workspace.folder / "ledger")
    replay(job, workspace.folder / "checkpoint", responses)

    synced_df = history.read().withColumn("outcome", F.lit(SYNCED))
    failed_df = errors.read().withColumnRenamed("vanid", "requested_id")
    http_message = F.when(F.col("outcome") == HTTP_ERROR, F.col("error")).alias("error")
    return synced_df.unionByName(failed_df, allowMissingColumns=True).select(
        "response_id", "requested_id", "outcome", http_message, *HISTORY_COLUMNS
    )


def stream_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain current profiles from streamed responses, with updates, deletes and late data."""
    workspace = Workspace(spark, data_dir)
    responses = _create_feed(workspace, "person_responses", RESPONSES_SCHEMA)
    profiles = LiveProfiles(workspace.folder / "profiles")
    replay(
        profiles.follow(responses.stream), workspace.folder / "checkpoint", responses
    )
    return profiles.read()


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute API failure and throttling rates over a 24-hour window sliding every six hours."""
    workspace = Workspace(spark, data_dir)
    responses = _create_feed(workspace, "person_responses", CALLS_SCHEMA)
    rates = ErrorRates(workspace.folder / "rates")
    replay(rates.follow(responses.stream), workspace.folder / "checkpoint", responses)
    return rates.read()


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each contact's edits so that a single fetch could cover each session."""
    workspace = Workspace(spark, data_dir)
    edits = _create_feed(workspace, "contacts", EDITS_SCHEMA)
    sessions = EditSessions(workspace.folder / "bursts")
    replay(sessions.follow(edits.stream), workspace.folder / "checkpoint", edits)
    return sessions.read()


def stream_match_edits_to_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edit to the first successful fetch in the following 24 hours, if any."""
    workspace = Workspace(spark, data_dir)
    edits, responses = run_concurrently(
        spark,
        lambda: _create_feed(workspace, "contacts", EDITS_SCHEMA),
        lambda: _create_feed(workspace, "person_responses", CALLS_SCHEMA),
    )
    matches = FetchMatches(workspace.folder / "matches")
    job = matches.follow(edits.stream, responses.stream)
    replay(job, workspace.folder / "checkpoint", edits, responses)
    return matches.read()


def _create_feed(work: Workspace, name: str, schema: StructType) -> ReplayFeed:
    return ReplayFeed(work[name], schema, work.folder / "feeds" / name)
