"""End-to-end and per-step change detection, for tracing why a contact is or is not requested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.operators import changes
from enrichflow.sources.dataset import Dataset


def backlog(data: Dataset) -> DataFrame:
    """Return the dataset's contacts that are due for a sync."""
    return changes.due_contacts(
        data["contacts"], data["sync_history"], data["sync_errors"]
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new or changed contacts that have never failed, with the reason each is due."""
    reason = F.when(F.col("last_sync").isNull(), "never_synced").otherwise("stale")
    return backlog(Dataset(spark, data_dir)).withColumn("reason", reason)


def detect_changes_text_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find due contacts by comparing sync dates as strings, and flag the unnecessary fetches."""
    data = Dataset(spark, data_dir)
    return changes.find_due_by_string_comparison(
        data["contacts"], data["sync_history"], data["sync_errors"]
    )


def plan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the backlog into deterministic batches of 10,000, in priority order."""
    return changes.plan_batches(backlog(Dataset(spark, data_dir)))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edits used by change detection, with predicate pushdown and column pruning."""
    return Dataset(spark, data_dir).sql(
        "SELECT vanid, datemodified FROM {contacts} WHERE vanid IS NOT NULL"
    )


def max_dates_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest edit time and sync date for each id in the contacts or history table."""
    data = Dataset(spark, data_dir)
    latest_edits = changes.last_modified(data["contacts"])
    return latest_edits.join(
        changes.get_last_sync_dates(data["sync_history"]), "vanid", "full"
    )


def join_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each exported contact to its sync state, which is null if it was never synced."""
    data = Dataset(spark, data_dir)
    return changes.sync_state(data["contacts"], data["sync_history"])


def filter_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new or changed contacts, including those with a recorded failure."""
    return join_sync_state(spark, data_dir).filter(changes.is_due())


def exclude_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts with no recorded failure, whether or not they have changed."""
    data = Dataset(spark, data_dir)
    return changes.exclude_failed(
        changes.last_modified(data["contacts"]), data["sync_errors"]
    )


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the ids of due contacts, for callers that do their own fetching."""
    return backlog(Dataset(spark, data_dir)).select("vanid")


def limit_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10,000 contacts that the next scheduled run would request."""
    return changes.select_highest_priority(
        backlog(Dataset(spark, data_dir)), changes.MAX_CONTACTS_PER_RUN
    )
