"""Estimation and prediction queries for capacity planning and analysis of sync results."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from enrichflow.models import error_templates, forecast, lapse, next_change
from enrichflow.queries.workspace import RUN_DATE
from enrichflow.reports import workload
from enrichflow.sources.dataset import Dataset

# The training cutoffs leave enough later data to evaluate predictions against actual outcomes.
CHANGE_CUTOFF = date(2021, 4, 1)
LAPSE_CUTOFF = date(2021, 1, 1)
FORECAST_DAYS = 28


def approx_changed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct contacts a daily, weekly or monthly sync would fetch."""
    return workload.estimate_rolling_contact_counts(
        Dataset(spark, data_dir)["contacts"]
    )


def approx_busiest_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most edited contacts per month, e.g. to detect integration loops."""
    return workload.find_most_edited_contacts(Dataset(spark, data_dir)["contacts"])


def predict_next_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact's probability of an edit within 90 days and the actual outcome."""
    return next_change.predict_next_change(
        Dataset(spark, data_dir)["contacts"], CHANGE_CUTOFF
    )


def predict_member_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active member's probability of becoming inactive and the actual outcome."""
    return lapse.predict_lapse(Dataset(spark, data_dir)["sync_history"], LAPSE_CUTOFF)


def forecast_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily counts of changed contacts over four weeks."""
    start_date = RUN_DATE - timedelta(FORECAST_DAYS)
    return forecast.forecast_load(
        Dataset(spark, data_dir)["contacts"], start_date, FORECAST_DAYS
    )


def group_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates from the error table and the archived failed responses."""
    dataset = Dataset(spark, data_dir)
    messages = error_templates.collect_error_messages(
        dataset["sync_errors"], dataset["person_responses"]
    )
    return error_templates.learn_templates(messages)
