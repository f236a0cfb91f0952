"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expression so it is evaluated once. Use directly in ``select`` or ``withColumn``.

    Predicate pushdown inlines a plain projection into every downstream filter. Spark cannot push a
    filter below the generator that produces its column, and this generator emits exactly one row
    per input row.
    """
    return F.explode_outer(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)
