"""Reports on the volume and skew of contact edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.dates import sync_date
from enrichflow.functions.nulls import all_not_null
from enrichflow.operators.ranking import top_n_per_group

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def estimate_rolling_contact_counts(
    contacts: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct edited contacts over trailing N-day windows, for each day with edits.

    Each day is reduced to one HyperLogLog sketch, so shuffle size does not grow with contact count.
    """
    sketches = (
        _edits(contacts)
        .groupBy(F.to_date("datemodified").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("vanid", SKETCH_PRECISION).alias("ids"),
        )
    )
    day_offset = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < window_size, F.col("ids")))
        ).alias(f"contacts_{window_size}d")
        for window_size in window_sizes
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_sizes) - 1)))
        )
        .groupBy(F.date_add("day", day_offset).alias("edit_date"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("rows"))).alias("edit_rows"), *estimates
        )
        .filter(all_not_null("edit_rows"))
    )


def find_most_edited_contacts(contacts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` contacts by edit count, along with the monthly total.

    Counts and ranks are both reduced map-side before the shuffle, so the result is exact at little
    more than the cost of a sketch.
    """
    month = F.trunc(F.to_date("datemodified"), "month").alias("month_start")
    counts = (
        _edits(contacts).groupBy(month, "vanid").agg(F.count("*").alias("edit_rows"))
    )
    totals = counts.groupBy("month_start").agg(F.sum("edit_rows").alias("month_rows"))
    top_contacts = top_n_per_group(
        counts, ["month_start"], [F.desc("edit_rows"), "vanid"], top_n, "place"
    )
    return top_contacts.join(totals, "month_start").select(
        "month_start", "place", "vanid", "edit_rows", "month_rows"
    )


def count_rows_per_contact(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Return each contact's row counts in both tables, join fan-out, last edit and last sync.

    ``joined_rows`` is the product of the counts; the row-level join is never materialized.
    """
    contact_stats = (
        contacts.filter(all_not_null("vanid"))
        .groupBy("vanid")
        .agg(
            F.count("*").alias("contact_rows"),
            F.max("datemodified").alias("last_modified"),
        )
    )
    history_stats = history.groupBy("vanid").agg(
        F.count("*").alias("history_rows"),
        F.max(sync_date(F.col("date_updated"))).alias("last_sync"),
    )
    return contact_stats.join(history_stats, "vanid", "left").select(
        "vanid",
        "contact_rows",
        F.coalesce("history_rows", F.lit(0)).alias("history_rows"),
        (F.col("contact_rows") * F.coalesce("history_rows", F.lit(1))).alias(
            "joined_rows"
        ),
        "last_modified",
        "last_sync",
    )


def _edits(contacts: DataFrame) -> DataFrame:
    return contacts.filter(all_not_null("vanid", "datemodified"))
