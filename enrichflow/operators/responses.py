"""Operators for the raw response archive, which may contain duplicate rows for the same call."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.statuses import fill_missing_as_not_found
from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.outcomes import to_outcomes
from enrichflow.operators.ranking import top_n_per_group, max_row_per_group
from enrichflow.sources.folders import stage_in_scratch

# Chronological sort key for calls. The id breaks ties between retries with the same timestamp.
CALL_ORDER = ("fetched_at", "response_id")


def get_response_outcomes(
    responses: DataFrame,
    mapping: ProfileMapping = STANDARD_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the outcome of each archived response, using its fetch date as the sync date."""
    return to_outcomes(
        responses, F.to_date("fetched_at"), mapping, [*CALL_ORDER, *keep]
    )


def get_latest_calls(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row of the latest call in each group."""
    return max_row_per_group(df, keys, CALL_ORDER)


def get_archived_answers(due_contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each due contact's latest archived response, or a 404 if there is none.

    ``outdated`` is true if the contact was modified after the fetch. Responses are selected using
    three narrow columns, and payloads are joined only for the selected ones.
    """
    latest_calls = get_latest_calls(responses.select("vanid", *CALL_ORDER), "vanid")
    selected_calls = stage_in_scratch(
        due_contacts.join(latest_calls, "vanid", "left"), "chosen"
    )
    payloads = responses.select("vanid", "response_id", "status", "payload", "error")
    selected_payloads = (
        payloads.join(selected_calls, "response_id", "left_semi")
        .drop("response_id")
        .distinct()
    )
    joined = selected_calls.join(selected_payloads.hint("merge"), "vanid", "left")
    joined = joined.withColumns(fill_missing_as_not_found())
    is_outdated = F.coalesce(F.col("last_modified") > F.col("fetched_at"), F.lit(False))
    response_cols = ("response_id", "fetched_at", "status", "payload", "error")
    return joined.select("vanid", *response_cols, is_outdated.alias("outdated"))


def collect_recorded_calls(responses: DataFrame, max_calls: int) -> DataFrame:
    """Collect the statuses and errors of each contact's first calls into a ``recorded`` array."""
    calls = responses.select("vanid", *CALL_ORDER, "status", "error").distinct()
    first_calls = top_n_per_group(calls, ["vanid"], CALL_ORDER, max_calls, "call_no")
    numbered_call = F.struct(
        "call_no", F.struct("response_id", "status", "error").alias("answer")
    )
    sorted_responses = F.array_sort(F.collect_list(numbered_call))["answer"]
    return first_calls.groupBy("vanid").agg(sorted_responses.alias("recorded"))
