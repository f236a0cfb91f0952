"""Queries that build API requests and fetch responses from a client or stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.functions.statuses import (
    classify_call_outcome,
    is_failure,
    truncate_error,
)
from enrichflow.operators.changes import get_distinct_ids
from enrichflow.operators.documents import list_length_columns, parse_requested_sections
from enrichflow.operators.lookups import (
    lookup_requests,
    select_requested_sections,
    build_sync_requests,
)
from enrichflow.operators.responses import get_archived_answers, collect_recorded_calls
from enrichflow.plans.enrichment import enrich_lookups
from enrichflow.plans.fetching import fetch_answers, fetch_requests
from enrichflow.queries.changes import backlog
from enrichflow.queries.workspace import RUN_DATE, RUN_ID, Workspace
from enrichflow.session import get_task_slots
from enrichflow.sources.api import ClientApi, ReplayedApi, StoredApi, StoredLookupApi
from enrichflow.sources.clients import ReplayClient, RetryPolicy
from enrichflow.sources.dataset import Dataset
from enrichflow.sources.folders import stage, stage_in_scratch

# Replayed calls do not consume API quota, so chunks can be large.
REPLAYS_PER_TASK = 100_000


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lookup's request path (by native or external id) and sections to expand."""
    return lookup_requests(Dataset(spark, data_dir)["lookup_requests"])


def select_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the requested sections of each lookup's stored document and return a summary."""
    workspace = Workspace(spark, data_dir)
    documents = select_requested_sections(
        workspace["lookup_requests"], workspace["person_documents"]
    )
    staged_df = stage(documents, workspace.folder / "delivered")
    return staged_df.select(
        "request_id", "vanid", "dateofbirth", *list_length_columns()
    )


def fetch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and store each contact's raw response using a client that replays ``person_api``."""
    workspace = Workspace(spark, data_dir)
    api = ReplayedApi(_build_replay_api(spark, ReplayClient), workspace.api())
    contact_ids = get_distinct_ids(workspace["contacts"])
    responses = fetch_answers(
        build_sync_requests(contact_ids), api, workspace.folder, RUN_ID
    )
    return responses.select("vanid", "path", "status", "payload", "error")


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each archived contact with up to three attempts, replaying its responses in order."""
    workspace = Workspace(spark, data_dir)
    retry_policy = RetryPolicy(max_calls=3, wait_seconds=0)
    recorded_calls = collect_recorded_calls(
        workspace["person_responses"], retry_policy.max_calls
    )
    api = _build_replay_api(spark, ReplayClient, retry_policy)
    responses = fetch_answers(
        build_sync_requests(recorded_calls, "recorded"),
        api,
        workspace.folder,
        RUN_ID,
        workspace.table("errors"),
    )
    status = F.col("status")
    return responses.select(
        "vanid",
        "calls",
        "response_id",
        "status",
        classify_call_outcome(status).alias("outcome"),
        F.when(is_failure(status), truncate_error(F.col("error"))).alias("error"),
    )


def fetch_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send all lookups through a client, by native or external id, and summarize each response."""
    workspace = Workspace(spark, data_dir)
    stored_api = StoredLookupApi(workspace["person_api"], workspace["external_ids"])
    api = ReplayedApi(_build_replay_api(spark, ReplayClient), stored_api)
    responses = fetch_requests(
        lookup_requests(workspace["lookup_requests"]), api, workspace.folder, RUN_ID
    )
    metadata_columns = ("request_id", "path", "expand", "status", "error", "verdict")
    parsed_df = parse_requested_sections(responses).select(
        *metadata_columns, "document.*"
    )
    return parsed_df.select(
        *metadata_columns, "vanid", "dateofbirth", *list_length_columns()
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each due contact to its stored response, defaulting to a 404 if there is none."""
    data = Dataset(spark, data_dir)
    due_ids = stage_in_scratch(backlog(data).select("vanid"), "due")
    return StoredApi(data["person_api"]).answer(due_ids)


def lookup_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each due contact to its latest archived response.

    The response is flagged ``outdated`` if the contact was edited after it was fetched.
    """
    data = Dataset(spark, data_dir)
    return get_archived_answers(backlog(data), data["person_responses"])


def enrich_by_any_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each native or external id lookup with its contact's demographic and custom fields."""
    workspace = Workspace(spark, data_dir)
    return enrich_lookups(
        workspace["lookup_requests"],
        workspace["external_ids"],
        workspace.api(),
        workspace.folder,
        RUN_ID,
        RUN_DATE,
    )


def _build_replay_api(
    spark: SparkSession,
    client: type[ReplayClient],
    retries: RetryPolicy = RetryPolicy(),
) -> ClientApi:
    num_tasks = get_task_slots(spark)
    return ClientApi(
        client, num_tasks, retries, requests_per_chunk=num_tasks * REPLAYS_PER_TASK
    )
