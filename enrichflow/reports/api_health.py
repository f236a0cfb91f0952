"""API health reports: outcomes, latency, errors and payload structure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.evaluation import evaluate_once
from enrichflow.functions.statuses import is_failure, message_status
from enrichflow.functions.strict_json import member_types
from enrichflow.operators.outcomes import outcome_count_columns
from enrichflow.operators.responses import get_response_outcomes

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def count_daily_outcomes(responses: DataFrame) -> DataFrame:
    """Count each day's distinct responses by outcome, and the distinct contacts requested."""
    fetch_date = F.to_date("fetched_at").alias("fetch_date")
    return (
        get_response_outcomes(responses)
        .select("response_id", fetch_date, "requested_id", "outcome")
        .distinct()
        .groupBy("fetch_date")
        .agg(
            F.count("*").alias("responses"),
            *outcome_count_columns(),
            F.count_distinct("requested_id").alias("contacts"),
        )
    )


def estimate_latency_by_hour(responses: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 call latency for each hour of the day."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "elapsed_ms", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return (
        responses.filter(F.col("elapsed_ms").isNotNull())
        .select("response_id", F.hour("fetched_at").alias("hour_of_day"), "elapsed_ms")
        .distinct()
        .groupBy("hour_of_day")
        .agg(
            F.count("*").alias("calls"),
            *(
                quantiles[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(percents)
            ),
        )
    )


def summarize_errors(errors: DataFrame, pending: DataFrame) -> DataFrame:
    """Count error rows, affected contacts and blocked ``pending`` contacts by status."""
    status = message_status(F.col("error")).alias("status")
    per_contact = errors.groupBy(status, "vanid").agg(F.count("*").alias("rows"))
    return (
        per_contact.join(
            pending.select("vanid", F.lit(True).alias("waits")), "vanid", "left"
        )
        .groupBy("status")
        .agg(
            F.sum("rows").alias("error_rows"),
            F.count("vanid").alias("contacts"),
            F.count("waits").alias("blocked"),
        )
    )


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Count successful responses by top-level field and JSON type, with first and last seen."""
    # Extract field names and types before deduplicating to avoid shuffling full payloads.
    field_types = evaluate_once(member_types(F.col("payload"))).alias("members")
    return (
        responses.filter(~is_failure(F.col("status")))
        .select("response_id", "fetched_at", field_types)
        .distinct()
        .select("fetched_at", F.inline("members"))
        .groupBy("member", "json_type")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
