"""Demographic reports on the synced profiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from enrichflow.operators.history import get_current_profiles
from enrichflow.queries.workspace import FIRST_DAY, RUN_DATE
from enrichflow.reports import demographics
from enrichflow.sources.dataset import Dataset


def hub_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current contacts by race, gender and class, per hub and overall."""
    return demographics.compute_hub_demographics(_load_profiles(spark, data_dir))


def age_bands_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current contacts by hub and five-year age band.

    Contacts with a missing or invalid birth date are counted in a separate band.
    """
    return demographics.count_by_age_band(_load_profiles(spark, data_dir), RUN_DATE)


def role_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the race and gender distribution of each role with that of all contacts."""
    return demographics.compute_role_representation(_load_profiles(spark, data_dir))


def monthly_hub_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hub's active, gained and lost members for every completed month."""
    history = Dataset(spark, data_dir)["sync_history"]
    previous_month_end = RUN_DATE.replace(day=1) - timedelta(1)
    return demographics.compute_monthly_membership(
        history, FIRST_DAY, previous_month_end
    )


def monthly_hub_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits by month, channel and the contact's hub at the time of the edit."""
    data = Dataset(spark, data_dir)
    return demographics.compute_hub_activity(data["contacts"], data["sync_history"])


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 profiles per hub for manual CRM audits."""
    return demographics.sample_profiles_by_hub(_load_profiles(spark, data_dir))


def _load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_profiles(Dataset(spark, data_dir)["sync_history"])
