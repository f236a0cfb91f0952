"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from enrichflow.queries import (
    changes,
    demographics,
    documents,
    fetching,
    history,
    identity,
    planning,
    responses,
    streams,
    sync,
    tables,
)

_QUERY_MODULES = (
    sync,
    changes,
    fetching,
    documents,
    responses,
    tables,
    history,
    demographics,
    identity,
    streams,
    planning,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public ``(spark, data_dir)`` functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
