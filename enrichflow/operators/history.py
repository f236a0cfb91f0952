"""Views of the append-only history table: current profiles, versions and attribute changes.

Rows without an ID or a parseable date are ignored. Multiple rows for the same contact and date are
deduplicated by keeping the maximum row, so results do not depend on row order. This also limits
the window functions below to one row per contact and calendar day, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from enrichflow.functions.dates import sync_date
from enrichflow.functions.evaluation import evaluate_once
from enrichflow.functions.nulls import all_not_null
from enrichflow.operators.ranking import max_row_per_group


def get_attribute_columns(history: DataFrame) -> list[str]:
    """Return the names of the contact attribute columns, in table order."""
    return [name for name in history.columns if name not in ("vanid", "date_updated")]


def is_valid_history_row() -> Column:
    """Check whether a history row has an ID and a parseable date."""
    return F.col("vanid").isNotNull() & sync_date(F.col("date_updated")).isNotNull()


def active_flag_equals(flag: bool) -> Column:
    """Check whether the ``active`` string matches ``flag``, ignoring case. Null never matches."""
    return F.coalesce(F.col("active").rlike(rf"(?i)\A{flag}\z"), F.lit(False))


def get_dated_rows(history: DataFrame) -> DataFrame:
    """Return the valid history rows, with the parsed sync date as ``day``."""
    dated_df = history.withColumn(
        "day", evaluate_once(sync_date(F.col("date_updated")))
    )
    return dated_df.filter(all_not_null("vanid", "day"))


def deduplicate_by_day(history: DataFrame) -> DataFrame:
    """Keep one row per contact and ``day``."""
    return max_row_per_group(
        get_dated_rows(history), ["vanid", "day"], get_attribute_columns(history)
    )


def get_current_profiles(history: DataFrame) -> DataFrame:
    """Return the latest row for each contact, with its date as ``last_sync``."""
    latest_df = max_row_per_group(
        get_dated_rows(history), ["vanid"], ["day", *get_attribute_columns(history)]
    )
    return latest_df.withColumnRenamed("day", "last_sync")


def drop_unchanged_rows(history: DataFrame) -> DataFrame:
    """Keep each contact's first row, last row and every row that differs from the previous one."""
    flagged_df = _with_change_flags(history).withColumn(
        "_is_last", F.lead("day").over(_contact_window_by_day()).isNull()
    )
    return flagged_df.filter(F.col("_changed") | F.col("_is_last")).select(
        history.columns
    )


def build_profile_versions(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per period of unchanged attributes. ``valid_to`` is exclusive."""
    attributes = get_attribute_columns(history)
    versions_df = (
        _with_change_flags(history)
        .withColumn(
            "version_no",
            F.count_if("_changed").over(_contact_window_by_day()).cast("int"),
        )
        .groupBy("vanid", "version_no", *attributes)
        .agg(F.min("day").alias("valid_from"), F.count("*").alias("sync_days"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("vanid").orderBy("version_no")
    )
    return versions_df.select(
        "vanid",
        "version_no",
        "valid_from",
        valid_to.alias("valid_to"),
        "sync_days",
        *attributes,
    )


def get_attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per attribute that changed between two consecutive syncs of a contact."""
    flagged_df = _with_change_flags(history).withColumn(
        "previous_sync", F.lag("day").over(_contact_window_by_day())
    )
    changes_df = flagged_df.filter(
        F.col("_changed") & F.col("previous_sync").isNotNull()
    ).select(
        "vanid",
        F.col("day").alias("changed_on"),
        "previous_sync",
        explode_attribute_diffs(
            F.col("_previous"), F.col("_current"), get_attribute_columns(history)
        ),
    )
    return changes_df.select(
        "vanid", "changed_on", "attribute", "previous_sync", "old_value", "new_value"
    )


def explode_attribute_diffs(
    old: Column, new: Column, attributes: Sequence[str]
) -> Column:
    """Emit a row of ``attribute``, ``old_value`` and ``new_value`` per differing struct field."""
    pairs = [
        F.struct(
            F.lit(name).alias("attribute"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in attributes
    ]
    return F.inline(
        F.filter(
            F.array(*pairs),
            lambda pair: ~pair["old_value"].eqNullSafe(pair["new_value"]),
        )
    )


def _contact_window_by_day() -> WindowSpec:
    return Window.partitionBy("vanid").orderBy("day")


def _with_change_flags(history: DataFrame) -> DataFrame:
    """Deduplicate by day and add ``_current`` and ``_previous`` structs and a ``_changed`` flag."""
    return (
        deduplicate_by_day(history)
        .withColumn("_current", F.struct(*get_attribute_columns(history)))
        .withColumn("_previous", F.lag("_current").over(_contact_window_by_day()))
        .withColumn("_changed", ~F.col("_current").eqNullSafe(F.col("_previous")))
    )
