"""Sync history queries: current profiles, changes over time, freshness and data quality."""

from pyspark.sql import DataFrame, SparkSession

from enrichflow.operators import history
from enrichflow.operators.balance import repartition_scan
from enrichflow.queries.workspace import FIRST_DAY, RUN_DATE
from enrichflow.reports import freshness, quality
from enrichflow.sources.dataset import Dataset


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only history to the latest row per contact."""
    return history.get_current_profiles(Dataset(spark, data_dir)["sync_history"]).drop(
        "last_sync"
    )


def profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 profile versions with validity intervals, for point-in-time joins."""
    return history.build_profile_versions(Dataset(spark, data_dir)["sync_history"])


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per attribute change between consecutive syncs of a contact."""
    return history.get_attribute_changes(Dataset(spark, data_dir)["sync_history"])


def enriched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the contact export with current demographics and their freshness status."""
    data = Dataset(spark, data_dir)
    profiles = history.get_current_profiles(data["sync_history"])
    return freshness.join_contact_profiles(
        data["contacts"], profiles, data["sync_errors"]
    )


def edit_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the previous and next sync for each edit, to measure how long the warehouse is stale."""
    data = Dataset(spark, data_dir)
    return freshness.compute_edit_sync_lag(data["contacts"], data["sync_history"])


def daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts due for a sync at the start of each day."""
    data = Dataset(spark, data_dir)
    return freshness.compute_daily_backlog(
        data["contacts"], data["sync_history"], data["sync_errors"], FIRST_DAY, RUN_DATE
    )


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff current profiles against API documents, flagging mismatches a sync would not detect."""
    data = Dataset(spark, data_dir)
    profiles = history.get_current_profiles(data["sync_history"])
    responses = repartition_scan(data["person_api"], "vanid")
    return freshness.differences_from_source(profiles, responses, data["contacts"])


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile history columns' completeness, cardinality and max length for warehouse sizing."""
    return quality.profile_text_columns(Dataset(spark, data_dir)["sync_history"])


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ids that are no longer in the contact export."""
    data = Dataset(spark, data_dir)
    return quality.find_orphan_keys(
        data["contacts"],
        data["sync_history"],
        data["sync_errors"],
        data["person_documents"],
    )
