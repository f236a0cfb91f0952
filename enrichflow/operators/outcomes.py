"""Classify the outcome of each request and convert it to a history row or an error row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.statuses import is_failure, truncate_error
from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.documents import flatten_documents, parse_answers

SYNCED = "synced"
HTTP_ERROR = "http_error"
INVALID = "invalid"


def to_outcomes(
    responses: DataFrame,
    synced_on: Column,
    mapping: ProfileMapping = STANDARD_MAPPING,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate and flatten API responses, returning one row per response.

    Each row has the ``keep`` columns, ``requested_id``, ``outcome``, ``error`` (for HTTP failures),
    the payload's validation ``verdict`` and the mapped columns, which are null unless the outcome
    is synced. ``vanid`` comes from the document and differs from the requested id for a merged
    contact.
    """
    is_failed = is_failure(F.col("status"))
    outcome = F.when(is_failed, HTTP_ERROR).when(F.col("verdict") == "valid", SYNCED)
    classified = parse_answers(responses).select(
        *keep,
        F.col("vanid").alias("requested_id"),
        outcome.otherwise(INVALID).alias("outcome"),
        F.when(is_failed, truncate_error(F.col("error"))).alias("error"),
        "verdict",
        synced_on.alias("synced_on"),
        "document.*",
    )
    passthrough_cols = [*keep, "requested_id", "outcome", "error", "verdict"]
    flattened = flatten_documents(
        classified, F.col("synced_on"), mapping, passthrough_cols
    )
    non_null_cols = ("race", "gender", "date_updated")
    return flattened.withColumns(
        {name: F.when(is_synced(), F.col(name)) for name in non_null_cols}
    )


def is_synced() -> Column:
    """Return a predicate that matches synced outcomes, which produce history rows."""
    return F.col("outcome") == SYNCED


def to_history_rows(
    outcomes: DataFrame, mapping: ProfileMapping = STANDARD_MAPPING
) -> DataFrame:
    """Return the synced outcomes as history table rows."""
    return outcomes.filter(is_synced()).select(mapping.columns)


def to_error_rows(outcomes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return all unsynced outcomes as error table rows, keyed by the requested id."""
    message = F.coalesce("error", F.concat(F.lit("Invalid document: "), "verdict"))
    return outcomes.filter(~is_synced()).select(
        F.col("requested_id").alias("vanid"), message.alias("error"), *keep
    )


def outcome_count_columns() -> list[Column]:
    """Return aggregate expressions for the ``synced``, ``http_errors`` and ``invalid`` counts."""
    return [
        F.count_if(is_synced()).alias("synced"),
        F.count_if(F.col("outcome") == HTTP_ERROR).alias("http_errors"),
        F.count_if(F.col("outcome") == INVALID).alias("invalid"),
    ]
