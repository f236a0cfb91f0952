"""Identity resolution queries that find ids referring to the same person."""

from pyspark.sql import DataFrame, SparkSession

from enrichflow.operators.balance import repartition_scan
from enrichflow.operators.changes import filter_due_after_merges
from enrichflow.operators.identity import (
    find_duplicate_groups,
    resolve_merge_chains,
    extract_merge_pointers,
)
from enrichflow.queries.changes import backlog
from enrichflow.sources.dataset import Dataset
from enrichflow.sources.folders import stage_in_scratch


def resolve_merged_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merged id to its surviving contact. Unresolved merged ids never appear as synced."""
    return resolve_merge_chains(_load_merge_pointers(Dataset(spark, data_dir)))


def detect_changes_after_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog, excluding merged ids whose changes were synced under another id."""
    data = Dataset(spark, data_dir)
    merge_pointers = stage_in_scratch(_load_merge_pointers(data), "pointers")
    return filter_due_after_merges(backlog(data), data["sync_history"], merge_pointers)


def link_duplicate_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contacts that share external ids. Lookups by a shared id are ambiguous."""
    return find_duplicate_groups(Dataset(spark, data_dir)["external_ids"])


def _load_merge_pointers(data: Dataset) -> DataFrame:
    return extract_merge_pointers(repartition_scan(data["person_api"], "vanid"))
