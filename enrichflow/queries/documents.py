"""Queries that flatten and inspect stored documents, in full or one attribute at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.mapping import (
    DEFAULT_RACE_LABEL_RULES,
    STANDARD_FIELDS,
    STANDARD_MAPPING,
    CustomField,
)
from enrichflow.operators import documents
from enrichflow.operators.balance import repartition_scan
from enrichflow.operators.history import get_current_profiles
from enrichflow.queries.workspace import RUN_DATE
from enrichflow.reports import quality, vocabulary
from enrichflow.sources.dataset import Dataset

_CODED_FIELDS = [field for field in STANDARD_FIELDS if field.decoded]


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document into a history row, decoding fields and normalizing race labels."""
    return documents.flatten_documents(
        _load_repartitioned_documents(spark, data_dir), F.lit(RUN_DATE)
    )


def decode_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and custom field, with the raw value and decoded label."""
    return documents.unpivot_fields(_load_repartitioned_documents(spark, data_dir))


def pivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the custom fields used by organizers into named columns."""
    fields = [
        CustomField("hub", 12),
        CustomField("contact_preference", 21),
        CustomField("training", 23),
        CustomField("active", 6, decoded=False),
        CustomField("notes", 25, decoded=False),
        CustomField("shifts", 27, decoded=False),
    ]
    return documents.pivot_fields(
        _load_repartitioned_documents(spark, data_dir), fields
    )


def relabel_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each self-reported race name with its normalized label."""
    return documents.explode_race_terms(
        _load_documents(spark, data_dir), DEFAULT_RACE_LABEL_RULES
    )


def apply_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comma-separated race and gender labels, normalized using the ``label_rules`` table."""
    mapping = STANDARD_MAPPING.with_rule_table(Dataset(spark, data_dir)["label_rules"])
    flattened_df = documents.flatten_documents(
        _load_documents(spark, data_dir), F.lit(RUN_DATE), mapping
    )
    return flattened_df.select("vanid", "race", "gender")


def explain_decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why coded history fields fail to decode, so that staff can fix the source data."""
    field_ids = [field.field_id for field in _CODED_FIELDS]
    return quality.find_decode_failures(
        _load_repartitioned_documents(spark, data_dir), field_ids
    )


def custom_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of all custom field options, with usage counts and name conflicts."""
    return quality.build_option_catalog(_load_repartitioned_documents(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of race and gender names that need a label rule."""
    return vocabulary.find_spelling_variants(_load_documents(spark, data_dir))


def renamed_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current profiles that still use the old name of a renamed hub, role or class."""
    data = Dataset(spark, data_dir)
    return vocabulary.find_renamed_options(
        earlier=_load_repartitioned_documents(spark, data_dir),
        current=documents.get_valid_documents(
            repartition_scan(data["person_api"], "vanid")
        ),
        profiles=get_current_profiles(data["sync_history"]),
        fields=_CODED_FIELDS,
    )


def date_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's birth date without reading the other sensitive columns."""
    return _select_attribute(spark, data_dir, "dob")


def join_relabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's normalized race labels as a comma-separated string."""
    return _select_attribute(spark, data_dir, "race")


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's gender labels as a comma-separated string."""
    return _select_attribute(spark, data_dir, "gender")


def decode_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hub, decoded using that document's option list."""
    return _select_attribute(spark, data_dir, "hub")


def first_raw_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw value of each document's first entry for the ``active`` field."""
    return _select_attribute(spark, data_dir, "active")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["person_documents"]


def _load_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(_load_documents(spark, data_dir), "vanid")


def _select_attribute(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    flattened_df = documents.flatten_documents(
        _load_documents(spark, data_dir), F.lit(RUN_DATE)
    )
    return flattened_df.select("vanid", name)
