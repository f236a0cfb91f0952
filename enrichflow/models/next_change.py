"""Model predicting which contacts will be edited soon, to prioritise them under a limited quota."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.nulls import all_not_null
from enrichflow.models.classifier import fit_probability
from enrichflow.sources.folders import stage_in_scratch

# Lookback windows for the frequency features, which count days with at least one edit.
LOOKBACK_WINDOW_DAYS = (30, 90, 180, 365)


def predict_next_change(
    contacts: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Score each contact edited before the cutoff by its probability of an edit within the horizon.

    The model is trained on a snapshot one horizon earlier, so its labels use no data from after the
    cutoff. ``changed`` is the ground truth for evaluation.
    """
    training_cutoff = cutoff - timedelta(horizon_days)
    edits_df = contacts.filter(all_not_null("vanid", "datemodified"))
    edit_days_df = edits_df.select(
        "vanid", F.to_date("datemodified").alias("day")
    ).distinct()
    features = _build_features()
    age = F.col("age")
    snapshots_df = stage_in_scratch(
        edit_days_df.withColumn("as_of", F.explode(F.lit([training_cutoff, cutoff])))
        .withColumn("age", F.datediff("as_of", "day"))
        .groupBy("vanid", "as_of")
        .agg(
            F.bool_or(age > 0).alias("known"),
            F.bool_or((age <= 0) & (age > -horizon_days)).alias("changed"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter("known"),
        "edit-features",
    )
    train_df = snapshots_df.filter(F.col("as_of") == training_cutoff)
    score = fit_probability(train_df, list(features), "changed").alias("score")
    return snapshots_df.filter(F.col("as_of") == cutoff).select(
        "vanid", "changed", score
    )


def _build_features() -> dict[str, Column]:
    """Build recency, tenure and frequency aggregates from the ``age`` in days of each edit date."""
    past_age = F.when(F.col("age") > 0, F.col("age"))
    return {
        "recency": F.log1p(F.min(past_age)),
        "tenure": F.log1p(F.max(past_age)),
        "edit_days": F.log1p(F.count(past_age)),
        **{
            f"edit_days_{days}": F.log1p(F.count_if(past_age <= days))
            for days in LOOKBACK_WINDOW_DAYS
        },
    }
