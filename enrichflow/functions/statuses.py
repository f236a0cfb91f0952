"""Column expressions for HTTP status codes and error messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_FOUND = 404
NOT_FOUND_MESSAGE = "404 Not Found"
THROTTLED = 429

# Maximum length of the error table's message column, in characters.
MAX_ERROR_LENGTH = 999


def is_failure(status: Column) -> Column:
    """Check whether the status is a client or server error."""
    return status >= 400


def is_transient(status: Column) -> Column:
    """Check whether the status is retryable: throttling or a server error."""
    return (status == THROTTLED) | status.between(500, 599)


def classify_call_outcome(status: Column) -> Column:
    """Classify a request as fetched, gave_up or refused by the status of its last attempt."""
    failure_outcome = F.when(is_transient(status), "gave_up").otherwise("refused")
    return F.when(is_failure(status), failure_outcome).otherwise("fetched")


def fill_missing_as_not_found() -> dict[str, Column]:
    """Return ``status`` and ``error`` columns that mark unmatched rows as 404.

    Intended for use after an outer join with the API responses.
    """
    is_unmatched = F.col("status").isNull()
    return {
        "status": F.when(is_unmatched, NOT_FOUND).otherwise(F.col("status")),
        "error": F.when(is_unmatched, NOT_FOUND_MESSAGE).otherwise(F.col("error")),
    }


def truncate_error(message: Column) -> Column:
    """Truncate a message to fit the error table."""
    return F.substring(message, 1, MAX_ERROR_LENGTH)


def message_status(message: Column) -> Column:
    """Extract the leading status code, as in ``503 Service Unavailable``, or 0 if there is none."""
    return F.coalesce(
        F.regexp_extract(message, r"\A([0-9]{3}) ", 1).try_cast("int"), F.lit(0)
    )
