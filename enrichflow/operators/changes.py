"""Change detection for contacts that are new or modified since their last sync.

Each table is aggregated to one row per contact before any join. A contact with many edits or syncs
therefore costs one partial aggregate per task, and joining edits to syncs never fans out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.dates import start_of_day, sync_date
from enrichflow.functions.nulls import all_not_null
from enrichflow.operators.balance import salted_join
from enrichflow.operators.history import get_dated_rows
from enrichflow.operators.ranking import with_global_row_number

# Maximum number of contacts requested per scheduled run.
MAX_CONTACTS_PER_RUN = 10_000

# Largest cap handled with a top-k query, which passes its result through a single task.
MAX_TOP_K = 50_000

# Never synced first (nulls sort first), then oldest sync, so repeated runs cannot starve a contact.
PRIORITY_ORDER = ("last_sync", "vanid")


def get_distinct_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null ``vanid`` values."""
    return rows.filter(all_not_null("vanid")).select("vanid").distinct()


def last_modified(contacts: DataFrame) -> DataFrame:
    """Return each contact's latest ``datemodified`` as ``last_modified``."""
    latest = F.max("datemodified").alias("last_modified")
    return contacts.filter(all_not_null("vanid")).groupBy("vanid").agg(latest)


def get_last_sync_dates(history: DataFrame) -> DataFrame:
    """Return each contact's latest parseable sync date as ``last_sync``."""
    latest = F.max(sync_date(F.col("date_updated"))).alias("last_sync")
    return history.filter(all_not_null("vanid")).groupBy("vanid").agg(latest)


def sync_state(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per contact with ``last_modified`` and ``last_sync``, each null if missing."""
    return last_modified(contacts).join(get_last_sync_dates(history), "vanid", "left")


def is_due(synced_on: Column | None = None) -> Column:
    """Check whether a contact was never synced or was edited after its last sync day began.

    Sync dates have no time component, so a same-day edit counts: it may have followed the sync.
    """
    synced_on = F.col("last_sync") if synced_on is None else synced_on
    modified_since_sync = F.col("last_modified") > start_of_day(synced_on)
    return synced_on.isNull() | F.coalesce(modified_since_sync, F.lit(False))


def exclude_failed(
    ids: DataFrame, errors: DataFrame | None, null_aware: bool = False
) -> DataFrame:
    """Anti-join contacts against the error table, if one is given.

    By default, a null ID in the error table excludes no rows. With ``null_aware`` it excludes all
    rows, matching SQL ``NOT IN`` semantics without the broadcast Spark would use for that.
    """
    if errors is None:
        return ids
    if null_aware:
        has_no_nulls = (
            F.col("vanid").isNotNull()
            & ~errors.filter(F.col("vanid").isNull()).exists()
        )
        ids = ids.filter(has_no_nulls | ~errors.exists())
    return ids.join(errors.select("vanid").distinct(), "vanid", "left_anti")


def due_contacts(
    contacts: DataFrame, history: DataFrame, errors: DataFrame | None = None
) -> DataFrame:
    """Return the backlog: ``vanid``, ``last_modified`` and ``last_sync`` of every due contact."""
    return exclude_failed(sync_state(contacts, history).filter(is_due()), errors)


def still_due(due: DataFrame, requested: DataFrame, results: DataFrame) -> DataFrame:
    """Return the backlog remaining after a run, whose results can also clear unrequested IDs."""
    new_syncs_df = get_last_sync_dates(results).withColumnRenamed(
        "last_sync", "just_synced"
    )
    unrequested_df = due.join(requested, "vanid", "left_anti").join(
        new_syncs_df, "vanid", "left"
    )
    updated_df = unrequested_df.withColumn(
        "last_sync", F.greatest("last_sync", "just_synced")
    )
    return updated_df.filter(is_due()).select(due.columns)


def find_due_by_string_comparison(
    contacts: DataFrame, history: DataFrame, errors: DataFrame | None = None
) -> DataFrame:
    """Return the backlog that results from comparing sync dates as strings.

    In string order, December sorts after the following January. ``needless`` flags the false
    positives: contacts that would not be due under a date comparison.
    """
    last_sync_df = (
        get_dated_rows(history)
        .groupBy("vanid")
        .agg(F.max("date_updated").alias("text_sync"), F.max("day").alias("last_sync"))
    )
    state_df = last_modified(contacts).join(last_sync_df, "vanid", "left")
    due = exclude_failed(state_df.filter(is_due(sync_date(F.col("text_sync")))), errors)
    return due.select("vanid", "text_sync", "last_sync", (~is_due()).alias("needless"))


def filter_due_after_merges(
    due: DataFrame, history: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return the contacts still due once merged IDs inherit the sync date of their merge target.

    A merged ID's history row is stored under its ``points_to`` ID. Without inheriting that sync
    date, it would never appear synced and every run would request it again.
    """
    target_syncs_df = get_last_sync_dates(history).toDF("points_to", "filed_on")
    inherited_syncs_df = salted_join(redirects, target_syncs_df, ["points_to"])
    updated_df = due.join(inherited_syncs_df, "vanid", "left").withColumn(
        "last_sync", F.greatest("last_sync", "filed_on")
    )
    return updated_df.filter(is_due()).select(*due.columns, "points_to")


def plan_batches(due: DataFrame, batch_size: int = MAX_CONTACTS_PER_RUN) -> DataFrame:
    """Assign each due contact a ``queue_position`` and ``batch_no`` in priority order."""
    queue_df = with_global_row_number(
        due.select("vanid", "last_sync"), PRIORITY_ORDER, "queue_position"
    )
    return queue_df.withColumn("batch_no", F.ceil(F.col("queue_position") / batch_size))


def select_highest_priority(due: DataFrame, cap: int | None) -> DataFrame:
    """Return ``vanid`` and ``last_sync`` of the top ``cap`` due contacts, or of all if uncapped."""
    due = due.select("vanid", "last_sync")
    if cap is None:
        return due
    if cap <= MAX_TOP_K:
        return due.orderBy(*PRIORITY_ORDER).limit(cap)
    return plan_batches(due, cap).filter(F.col("batch_no") == 1).select(due.columns)
