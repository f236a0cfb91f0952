"""Forecast of daily contact changes, used to check that the run cap and quota are sufficient."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.dates import start_of_day


def compute_daily_load(contacts: DataFrame, start_date: date, days: int) -> DataFrame:
    """Count the distinct contacts modified on each ``day`` from ``start_date``, as ``load``."""
    modified_at = F.col("datemodified")
    start = start_of_day(F.lit(start_date))
    end = start_of_day(F.lit(start_date + timedelta(days)))
    edits_df = contacts.filter((modified_at >= start) & (modified_at < end))
    calendar_df = contacts.sparkSession.range(0, days, numPartitions=1).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )
    return (
        edits_df.select(F.to_date(modified_at).alias("day"), "vanid")
        .unionByName(calendar_df, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.count_distinct("vanid").alias("load"))
    )


def forecast_load(
    contacts: DataFrame,
    start_date: date,
    days: int = 28,
    seasonality_weeks: int = 26,
    level_weeks: int = 6,
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` load for each day from ``start_date``.

    The forecast is the recent level times a day-of-week seasonal index. Both are medians over
    earlier weeks, so a spike after a campaign does not distort it. Weekly seasonality is stable and
    is estimated over ``seasonality_weeks``; the level drifts, so it uses ``level_weeks``.
    """
    lookback_days = 7 * seasonality_weeks
    daily_load_df = compute_daily_load(
        contacts, start_date - timedelta(lookback_days), lookback_days + days
    )
    week_offset = F.floor(F.datediff("day", F.lit(start_date)) / 7)
    past_load = F.when(week_offset < 0, F.col("load"))

    # These windows process one row per day, regardless of the number of edits.
    with_mean_df = daily_load_df.withColumn(
        "week_mean", F.avg(past_load).over(Window.partitionBy(week_offset))
    )
    recent_mean = F.when(week_offset >= -level_weeks, F.col("week_mean"))
    level = F.median(recent_mean).over(Window.partitionBy())
    seasonal_index = F.median(F.try_divide(past_load, "week_mean")).over(
        Window.partitionBy(F.weekday("day"))
    )
    return with_mean_df.select(
        F.col("day").alias("forecast_date"),
        F.col("load").alias("actual"),
        (level * F.coalesce(seasonal_index, F.lit(1.0))).alias("forecast"),
    ).filter(F.col("forecast_date") >= start_date)
