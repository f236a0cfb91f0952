"""Contact demographics by hub and role. Profiles without a hub are grouped under ``""``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.dates import age_in_years, iso_date
from enrichflow.functions.labels import get_distinct_terms
from enrichflow.functions.nulls import all_not_null
from enrichflow.operators.history import (
    active_flag_equals,
    get_attribute_columns,
    deduplicate_by_day,
    get_dated_rows,
)
from enrichflow.operators.ranking import top_n_per_group, max_row_per_group
from enrichflow.operators.timelines import with_value_as_of
from enrichflow.sources.folders import stage_in_scratch

ROLE_COLUMNS = ("hub_role", "secondary_hub_role", "other_hub_role")
UNKNOWN_AGE_BAND = -1


def compute_hub_demographics(profiles: DataFrame) -> DataFrame:
    """Compute profile counts and shares by race, gender and class term, per hub and overall."""
    hub_key = F.struct(F.lit(False).alias("all_hubs"), _hub_column())
    rollup_key = F.struct(F.lit(True).alias("all_hubs"), F.lit("").alias("hub"))
    members = profiles.select(
        F.inline(F.array(hub_key, rollup_key)), "race", "gender", "class"
    )
    terms = {**_self_reported_terms(), "class": F.array(F.coalesce("class", F.lit("")))}

    group_keys = ["all_hubs", "hub"]
    group_sizes = members.groupBy(group_keys).agg(F.count("*").alias("size"))
    counts = (
        _explode_terms(members, terms)
        .groupBy(*group_keys, "attribute", "term")
        .agg(F.count("*").alias("contacts"))
    )
    share = (F.col("contacts") / F.col("size")).alias("share")
    return counts.join(group_sizes, group_keys).select(*counts.columns, share)


def compute_role_representation(profiles: DataFrame) -> DataFrame:
    """Compare each race and gender term's share within a role with its overall share."""
    roles = F.array_remove(
        F.array_distinct(F.array_compact(F.array(*ROLE_COLUMNS))), ""
    )
    role_holders = profiles.select(
        F.explode(roles).alias("role_name"), "race", "gender"
    )
    terms = _self_reported_terms()

    def count_by(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return df.groupBy(keys).agg(F.count("*").alias(alias))

    term_keys = ["attribute", "term"]
    total_profiles = count_by(profiles, [], "everyone").scalar()
    return (
        count_by(
            _explode_terms(role_holders, terms), ["role_name", *term_keys], "holders"
        )
        .join(count_by(role_holders, ["role_name"], "with_role"), "role_name")
        .join(
            count_by(_explode_terms(profiles, terms), term_keys, "with_term"), term_keys
        )
        .select(
            "role_name",
            *term_keys,
            "holders",
            (F.col("holders") / F.col("with_role")).alias("role_share"),
            (F.col("with_term") / total_profiles).alias("overall_share"),
        )
    )


def count_by_age_band(
    profiles: DataFrame, as_of: date, band_years: int = 5
) -> DataFrame:
    """Count total and active profiles by hub and age band.

    Missing, invalid or future birth dates get the band -1.
    """
    dob = iso_date(F.col("dob"))
    band = F.when(
        dob <= as_of, F.floor(age_in_years(dob, F.lit(as_of)) / band_years) * band_years
    )
    band = band.otherwise(UNKNOWN_AGE_BAND).cast("int").alias("age_band")
    return profiles.groupBy(_hub_column(), band).agg(
        F.count("*").alias("contacts"),
        F.count_if(active_flag_equals(True)).alias("active_contacts"),
    )


def compute_monthly_membership(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count each hub's active ``members`` at month end, and how many it ``gained`` and ``lost``.

    Membership is the running sum of hub transitions, which avoids generating a row per contact for
    months with no change.
    """
    start = F.lit(first_month.replace(day=1))
    end = F.lit(last_month.replace(day=1))
    month = F.greatest(F.trunc("day", "month"), F.add_months(start, -1))
    dated_df = (
        get_dated_rows(history)
        .withColumn("month_start", month)
        .filter(F.col("month_start") <= end)
    )
    month_ends = max_row_per_group(
        dated_df, ["vanid", "month_start"], ["day", *get_attribute_columns(history)]
    )

    active_hub = F.when(active_flag_equals(True), F.col("hub"))
    previous_hub = F.lag(active_hub).over(
        Window.partitionBy("vanid").orderBy("month_start")
    )
    transitions = (
        month_ends.select(
            "month_start", active_hub.alias("gained"), previous_hub.alias("lost")
        )
        .filter(~F.col("gained").eqNullSafe(F.col("lost")))
        .unpivot("month_start", ["gained", "lost"], "move", "hub")
        .filter(all_not_null("hub"))
        .groupBy("month_start", "hub")
        .agg(
            *(
                F.count_if(F.col("move") == move).alias(move)
                for move in ("gained", "lost")
            )
        )
    )

    # A transition affects the member count of its own month and every later one.
    affected_month = F.explode(
        F.sequence(F.greatest("moved_in", start), end, F.expr("INTERVAL 1 MONTH"))
    )
    is_transition_month = (F.col("moved_in") == F.col("month_start")).cast("int")
    return (
        transitions.withColumnRenamed("month_start", "moved_in")
        .withColumn("month_start", affected_month)
        .groupBy("month_start", "hub")
        .agg(
            F.sum(F.col("gained") - F.col("lost")).alias("members"),
            F.sum(F.col("gained") * is_transition_month).alias("gained"),
            F.sum(F.col("lost") * is_transition_month).alias("lost"),
        )
        .filter((F.col("members") > 0) | (F.col("lost") > 0))
    )


def compute_hub_activity(contacts: DataFrame, history: DataFrame) -> DataFrame:
    """Count each month's distinct edits and edited contacts by channel and point-in-time hub.

    An as-of join attributes each edit to the hub in the contact's latest sync on or before the edit
    date. Using current profiles would reassign all past activity when a contact changes hubs.
    """
    daily_edits = (
        contacts.filter(all_not_null("vanid", "datemodified"))
        .groupBy("vanid", F.to_date("datemodified").alias("day"), "channel")
        .agg(F.count_distinct("datemodified").alias("edits"))
    )
    hub_history = deduplicate_by_day(history).select(
        "vanid", "day", _hub_column().alias("value")
    )
    return (
        with_value_as_of(stage_in_scratch(daily_edits, "edit-days"), hub_history)
        .withColumnRenamed("value", "hub")
        .groupBy(F.trunc("day", "month").alias("month_start"), _hub_column(), "channel")
        .agg(F.sum("edits").alias("edits"), F.count_distinct("vanid").alias("contacts"))
    )


def sample_profiles_by_hub(
    profiles: DataFrame, per_hub: int = 20, seed: int = 0
) -> DataFrame:
    """Sample each hub's profiles uniformly. The result depends only on the ids and the seed."""
    candidates = profiles.select(_hub_column(), "vanid", "dob", "race", "gender")
    sort_key = F.xxhash64(F.lit(seed), "vanid")
    sampled = top_n_per_group(
        candidates, ["hub"], [sort_key, "vanid"], per_hub, "draw_no"
    )
    hub_sizes = candidates.groupBy("hub").agg(F.count("*").alias("hub_contacts"))
    return sampled.join(hub_sizes, "hub").select(
        "hub", "draw_no", "vanid", "dob", "race", "gender", "hub_contacts"
    )


def _hub_column() -> Column:
    return F.coalesce("hub", F.lit("")).alias("hub")


def _self_reported_terms() -> dict[str, Column]:
    return {name: get_distinct_terms(F.col(name)) for name in ("race", "gender")}


def _explode_terms(df: DataFrame, terms: dict[str, Column]) -> DataFrame:
    terms_by_attribute = F.map_from_arrays(F.lit(list(terms)), F.array(*terms.values()))
    attributes = df.select(
        "*", F.explode(terms_by_attribute).alias("attribute", "terms")
    )
    return attributes.withColumn("term", F.explode("terms"))
