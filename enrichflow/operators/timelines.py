"""As-of joins and sessionization of edits into bursts, per contact.

A window over all of a contact's rows would send a hot contact to a single task. To avoid this skew,
windows partitioned by contact only see one row per day or time bucket, so the time span bounds
their size. The original rows are then matched to the result by contact *and* day or bucket.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.dates import time_bucket
from enrichflow.functions.nulls import all_not_null
from enrichflow.operators.balance import repartition_by_row_count, salted_join

MATCH_BUCKET_SECONDS = 60


def with_value_as_of(df: DataFrame, values: DataFrame) -> DataFrame:
    """Add the contact's latest ``value`` on or before each row's ``day``.

    ``values`` has ``vanid``, ``day`` and a non-null ``value``, at most once per contact and day.
    """
    running_window = (
        Window.partitionBy("vanid")
        .orderBy("day", F.col("value").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_value = F.last("value", ignorenulls=True).over(running_window)
    as_of_values = (
        df.filter(all_not_null("vanid", "day"))
        .select("vanid", "day")
        .distinct()
        .unionByName(values, allowMissingColumns=True)
        .select(
            "vanid",
            "day",
            F.col("value").isNull().alias("asked"),
            latest_value.alias("value"),
        )
        .filter(F.col("asked") & all_not_null("value"))
        .drop("asked")
    )
    return salted_join(df, as_of_values, ["vanid", "day"])


def with_nearest_days(df: DataFrame, reference_days: DataFrame) -> DataFrame:
    """Add the contact's nearest reference days around each row's ``day``.

    ``day_before`` is the latest one strictly before it; ``day_from`` is the earliest on or after it.
    """
    timeline = (
        reference_days.select("vanid", "day", F.col("day").alias("mark"))
        .unionByName(df.select("vanid", "day"), allowMissingColumns=True)
        .groupBy("vanid", "day")
        .agg(
            F.max("mark").alias("mark"),
            F.bool_or(F.col("mark").isNull()).alias("asked"),
        )
    )
    contact_window = Window.partitionBy("vanid")
    before_window = contact_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    on_or_after_window = contact_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    nearest_days = timeline.withColumns(
        {
            "day_before": F.max("mark").over(before_window),
            "day_from": F.min("mark").over(on_or_after_window),
        }
    )
    return salted_join(
        df, nearest_days.filter("asked").drop("mark", "asked"), ["vanid", "day"]
    )


def match_next_event(
    starts: DataFrame, events: DataFrame, tolerance: timedelta, row_count: int = 0
) -> DataFrame:
    """Match each start to its contact's first event at or after it, up to ``tolerance`` later.

    Both inputs have ``vanid`` and a non-null ``time``, and heavily duplicated rows must already be
    deduplicated. Returns the starts with the event time in ``matched``, or null if there is none.
    If known, the ``row_count`` of both inputs is used to size the partitions.
    """
    timeline = (
        events.select("vanid", "time", F.col("time").alias("event"))
        .unionByName(
            starts.withColumn("is_start", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("slot", time_bucket(F.col("time"), MATCH_BUCKET_SECONDS))
    )

    next_event = F.min("event").over(
        Window.partitionBy("vanid", "slot").orderBy(F.desc("time"))
    )
    is_within_tolerance = F.col("next_event") - F.col("time") <= _to_interval(tolerance)
    later_events = _find_next_event_per_bucket(timeline, tolerance, row_count)
    return (
        repartition_by_row_count(
            timeline.unionByName(later_events, allowMissingColumns=True),
            ["vanid", "slot"],
            row_count,
        )
        .withColumn("next_event", next_event)
        .filter("is_start")
        .select(
            *starts.columns,
            F.when(is_within_tolerance, F.col("next_event")).alias("matched")
        )
    )


def _find_next_event_per_bucket(
    timeline: DataFrame, tolerance: timedelta, row_count: int
) -> DataFrame:
    """For each bucket with a start, find the first event in a later bucket that could still match.

    Time is split into periods of at least ``tolerance``, so each bucket only needs to search its
    own period and the next.
    """
    buckets = (
        repartition_by_row_count(timeline, ["vanid", "slot"], row_count)
        .groupBy("vanid", "slot")
        .agg(F.min("event").alias("event"), F.bool_or("is_start").alias("has_start"))
    )
    period = F.floor(
        F.col("slot") / (int(tolerance.total_seconds()) // MATCH_BUCKET_SECONDS + 1)
    )
    target_periods = F.when(
        all_not_null("event"), F.array(period, period - 1)
    ).otherwise(F.array(period))
    later_buckets_window = (
        Window.partitionBy("vanid", "period")
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repartition_by_row_count(
            buckets.withColumn("period", F.explode(target_periods)),
            ["vanid", "period"],
            row_count,
        )
        .withColumn("event", F.min("event").over(later_buckets_window))
        .filter(
            F.col("has_start") & (F.col("period") == period) & all_not_null("event")
        )
        .select("vanid", "slot", "event", F.col("event").alias("time"))
    )


def partial_bursts(edits: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate edits per contact and time bucket of length ``gap``.

    Edits in the same bucket are at most ``gap`` apart, so they always belong to the same burst.
    """
    bucket = time_bucket(F.col("datemodified"), int(gap.total_seconds())).alias("slot")
    return (
        edits.filter(all_not_null("vanid", "datemodified"))
        .groupBy("vanid", bucket)
        .agg(
            F.min("datemodified").alias("first_edit"),
            F.max("datemodified").alias("last_edit"),
            F.count("*").alias("edit_rows"),
        )
        .drop("slot")
    )


def join_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a contact's bursts that overlap or are at most ``gap`` apart."""
    contact_window = Window.partitionBy("vanid").orderBy("first_edit", "last_edit")
    previous_end = F.max("last_edit").over(
        contact_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "after_gap", F.col("first_edit") - previous_end > _to_interval(gap)
        )
        .withColumn("burst", F.count_if("after_gap").over(contact_window))
        .groupBy("vanid", "burst")
        .agg(
            F.min("first_edit").alias("first_edit"),
            F.max("last_edit").alias("last_edit"),
            F.sum("edit_rows").alias("edit_rows"),
        )
        .drop("burst")
    )


def _to_interval(duration: timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(int(duration.total_seconds())))
