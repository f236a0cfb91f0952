"""Reports on current and historical data freshness in the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.dates import start_of_day
from enrichflow.functions.nulls import all_not_null
from enrichflow.mapping import STANDARD_MAPPING, ProfileMapping
from enrichflow.operators.changes import exclude_failed, is_due, last_modified
from enrichflow.operators.history import get_dated_rows, explode_attribute_diffs
from enrichflow.operators.outcomes import to_outcomes
from enrichflow.operators.timelines import with_nearest_days


def join_contact_profiles(
    contacts: DataFrame, profiles: DataFrame, errors: DataFrame
) -> DataFrame:
    """Join contacts to profiles and add ``sync_state``: excluded, never_synced, stale or fresh."""
    contact_dates = (
        contacts.filter(all_not_null("vanid"))
        .groupBy("vanid")
        .agg(
            F.min("datecreated").alias("created"),
            F.max("datemodified").alias("last_modified"),
        )
    )
    excluded = errors.select("vanid").distinct().withColumn("excluded", F.lit(True))
    state = (
        F.when(F.col("excluded"), "excluded")
        .when(F.col("last_sync").isNull(), "never_synced")
        .when(is_due(), "stale")
        .otherwise("fresh")
    )
    attributes = profiles.drop("vanid", "date_updated", "last_sync").columns
    joined = contact_dates.join(profiles, "vanid", "left").join(
        excluded, "vanid", "left"
    )
    return joined.select(
        *contact_dates.columns, "last_sync", state.alias("sync_state"), *attributes
    )


def compute_edit_sync_lag(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Return the previous sync, next sync and lag in days for each distinct edit."""
    edit_date = F.to_date("datemodified")
    # A sync is treated as running at 00:00, so an edit after midnight is only guaranteed to be
    # captured by a sync on a later date.
    is_after_midnight = F.col("datemodified") > start_of_day(edit_date)
    edits = (
        contacts.filter(all_not_null("vanid", "datemodified"))
        .select("vanid", "datemodified")
        .distinct()
        .withColumn("day", F.date_add(edit_date, is_after_midnight.cast("int")))
    )
    return with_nearest_days(edits, get_dated_rows(history)).select(
        "vanid",
        "datemodified",
        F.col("day_before").alias("previous_sync"),
        F.col("day_from").alias("next_sync"),
        F.datediff("day_from", edit_date).alias("lag_days"),
    )


def compute_daily_backlog(
    contacts: DataFrame,
    history: DataFrame,
    errors: DataFrame | None,
    start: date,
    end: date,
) -> DataFrame:
    """Count the contacts that were ``never_synced`` or ``stale`` at the start of each day.

    A contact's state can change only on the day after an edit or a sync. A running sum of those
    daily deltas avoids a cross join of contacts and days.
    """
    edits = contacts.filter(all_not_null("vanid", "datemodified")).select(
        "vanid", "datemodified", F.to_date("datemodified").alias("day")
    )
    syncs = get_dated_rows(history).select(
        "vanid", "day", F.col("day").alias("synced_on")
    )
    effective_date = F.greatest(F.date_add("day", 1), F.lit(start)).alias(
        "backlog_date"
    )
    daily_events = (
        edits.unionByName(syncs, allowMissingColumns=True)
        .filter(F.col("day") < end)
        .groupBy("vanid", effective_date)
        .agg(F.max("datemodified").alias("edited"), F.max("synced_on").alias("synced"))
    )

    contact_window = Window.partitionBy("vanid").orderBy("backlog_date")
    states = exclude_failed(daily_events, errors).withColumns(
        {
            "last_modified": F.max("edited").over(contact_window),
            "last_sync": F.max("synced").over(contact_window),
        }
    )
    backlog_flags = {
        "never_synced": F.col("last_sync").isNull().cast("int"),
        "stale": (F.col("last_sync").isNotNull() & is_due()).cast("int"),
    }
    deltas = states.select(
        "backlog_date",
        *(
            (flag - F.lag(flag, 1, 0).over(contact_window)).alias(name)
            for name, flag in backlog_flags.items()
        ),
    )

    date_spine = contacts.sparkSession.range(
        0, (end - start).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("backlog_date"),
        *(F.lit(0).alias(name) for name in backlog_flags),
    )
    per_day = deltas.unionByName(date_spine).groupBy("backlog_date")
    # An unpartitioned window is safe here because its input has only one row per report day.
    date_window = Window.orderBy("backlog_date")
    return per_day.agg(
        *(F.sum(F.sum(name)).over(date_window).alias(name) for name in backlog_flags)
    )


def differences_from_source(
    profiles: DataFrame,
    responses: DataFrame,
    contacts: DataFrame,
    mapping: ProfileMapping = STANDARD_MAPPING,
) -> DataFrame:
    """Return the attributes that differ between a profile and the API document with the same id.

    A difference is ``unnoticed`` if no edit makes the contact due, so no sync would correct it.
    """
    attributes = [
        name for name in mapping.columns if name not in ("vanid", "date_updated")
    ]
    outcomes = to_outcomes(responses, F.current_date(), mapping)
    source = outcomes.filter(F.col("vanid") == F.col("requested_id")).select(
        F.col("requested_id").alias("vanid"), F.struct(*attributes).alias("source")
    )
    stored = profiles.select(
        "vanid", "last_sync", F.struct(*attributes).alias("stored")
    )
    return (
        stored.join(source, "vanid")
        .join(last_modified(contacts), "vanid", "left")
        .select(
            "*", explode_attribute_diffs(F.col("stored"), F.col("source"), attributes)
        )
        .select(
            "vanid",
            "attribute",
            F.col("old_value").alias("stored_value"),
            F.col("new_value").alias("source_value"),
            (~is_due()).alias("unnoticed"),
        )
    )
