"""Churn model predicting which active members will become inactive, so their hubs can reach out."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.models.classifier import fit_probability
from enrichflow.operators.history import active_flag_equals, deduplicate_by_day
from enrichflow.sources.folders import stage_in_scratch

# Engagement features. Birth date, race, gender and class are deliberately excluded.
ROLE_COLUMNS = ("hub_role", "secondary_hub_role", "other_hub_role")


def predict_lapse(
    history: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Score the lapse risk of members who were active at the cutoff and have been synced since.

    The model is trained on members who were active one horizon earlier, labelled with their status
    at the cutoff, so no later data leaks into the scores. ``lapsed`` is the ground truth for
    evaluation: whether the member's latest row is inactive.
    """
    training_cutoff = cutoff - timedelta(horizon_days)
    as_of = F.col("as_of")
    past_sync_date = F.when(F.col("day") < as_of, F.col("day"))
    features = _build_features(past_sync_date)
    snapshots_df = stage_in_scratch(
        deduplicate_by_day(history)
        .withColumn("as_of", F.explode(F.lit([training_cutoff, cutoff])))
        .filter((as_of == cutoff) | (F.col("day") < cutoff))
        .groupBy("vanid", "as_of")
        .agg(
            F.max_by(active_flag_equals(True), past_sync_date).alias("was_active"),
            F.bool_or(F.col("day") >= as_of).alias("seen_since"),
            F.max_by(active_flag_equals(False), "day").alias("lapsed"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
        .filter(F.col("was_active") & F.col("seen_since")),
        "member-features",
    )
    score = fit_probability(
        snapshots_df.filter(as_of == training_cutoff), list(features), "lapsed"
    )
    return snapshots_df.filter(as_of == cutoff).select(
        "vanid", "lapsed", score.alias("score")
    )


def _build_features(past_sync_date: Column) -> dict[str, Column]:
    """Build aggregates for a member's latest role flags and sync frequency, recency and tenure."""
    role_flags = {
        f"has_{role}": F.coalesce(role, F.lit("")) != "" for role in ROLE_COLUMNS
    }
    return {
        **{
            name: F.max_by(has_role, past_sync_date)
            for name, has_role in role_flags.items()
        },
        "syncs": F.log1p(F.count(past_sync_date)),
        "recency": F.log1p(F.datediff("as_of", F.max(past_sync_date))),
        "tenure": F.log1p(F.datediff("as_of", F.min(past_sync_date))),
    }
