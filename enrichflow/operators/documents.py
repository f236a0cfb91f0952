"""Parse raw API responses into typed documents and flatten them into history rows."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from enrichflow.functions.custom_fields import (
    decode_value,
    group_entries_by_field,
    extract_field_value,
    get_entry_options,
    get_raw_value,
)
from enrichflow.functions.dates import date_prefix, sync_stamp
from enrichflow.functions.evaluation import evaluate_once, let
from enrichflow.functions.labels import join_labels, replace_terms
from enrichflow.functions.requests import SYNC_SECTIONS, build_expand_parameter
from enrichflow.functions.statuses import is_failure
from enrichflow.functions.strict_json import parse_object
from enrichflow.mapping import STANDARD_MAPPING, CustomField, LabelRules, ProfileMapping
from enrichflow.schemas import DOCUMENTS_SCHEMA, PERSON_SCHEMA


def parse_answers(responses: DataFrame) -> DataFrame:
    """Add ``verdict`` and a typed ``document`` to responses with a ``status`` and a ``payload``.

    The verdict is ``valid``, ``malformed`` or ``no_id``, and only valid responses have a document.
    Rows with an HTTP failure or a null status are not parsed, and both columns are null.
    """
    return _with_verdict(responses, _parse_payload(responses.sparkSession.sparkContext))


def parse_requested_sections(responses: DataFrame) -> DataFrame:
    """Like ``parse_answers``, but parse only the sections listed in each row's ``expand``.

    Other sections are null and never read, so type mismatches in them do not make it malformed.
    """
    return _with_verdict(
        responses, _parse_requested_payload(responses.sparkSession.sparkContext)
    )


def _with_verdict(responses: DataFrame, document: Column) -> DataFrame:
    parsed = F.col("_parsed")
    verdict = (
        F.when(F.isnull("status") | is_failure(F.col("status")), F.lit(None))
        .when(parsed.isNull(), "malformed")
        .when(parsed["vanid"].isNull(), "no_id")
        .otherwise("valid")
    )
    return responses.select("*", evaluate_once(document).alias("_parsed")).select(
        *responses.columns,
        verdict.alias("verdict"),
        F.when(parsed["vanid"].isNotNull(), parsed).alias("document"),
    )


def get_valid_documents(responses: DataFrame) -> DataFrame:
    """Return the typed document of each valid response."""
    return (
        parse_answers(responses)
        .filter(F.col("verdict") == "valid")
        .select("document.*")
    )


def flatten_documents(
    documents: DataFrame,
    synced_on: Column,
    mapping: ProfileMapping = STANDARD_MAPPING,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Flatten each document into a history row dated ``synced_on``, ``passthrough_cols`` first.

    This is a single projection, with no shuffle and no Python UDFs.
    """
    columns = {
        **_build_attribute_columns(documents.sparkSession.sparkContext, mapping),
        "date_updated": sync_stamp(synced_on),
    }
    return documents.select(
        *passthrough_cols, *(columns[name].alias(name) for name in mapping.columns)
    )


def pivot_fields(documents: DataFrame, fields: Sequence[CustomField]) -> DataFrame:
    """Return one row per document, with a column for each of the given custom fields."""
    return documents.select(
        "vanid", *(extract_field_value(F.col("customfields"), f) for f in fields)
    )


def unpivot_fields(documents: DataFrame) -> DataFrame:
    """Return one row per document and custom field, with the raw value and the decoded label."""

    def build_field_struct(entries: Column) -> Column:
        return F.struct(
            entries[0]["customfieldid"].alias("field_id"),
            F.array_size(entries).alias("entries"),
            get_raw_value(entries).alias("raw_value"),
            decode_value(entries).alias("label"),
        )

    fields = F.transform(
        group_entries_by_field(F.col("customfields")), build_field_struct
    )
    return documents.select("vanid", F.inline(fields))


def explode_race_terms(documents: DataFrame, rules: LabelRules) -> DataFrame:
    """Return one row per reported race name, with its 1-based position and relabelled value."""
    race_names = F.posexplode("selfreportedraces.reportedracename").alias(
        "index", "reported"
    )
    return (
        documents.select("vanid", race_names)
        .filter(F.col("reported").isNotNull())
        .select(
            "vanid",
            (F.col("index") + 1).alias("ordinal"),
            "reported",
            replace_terms(F.col("reported"), rules).alias("relabelled"),
        )
    )


def list_length_columns() -> list[Column]:
    """Return the sizes of the race, gender and custom field arrays; null for a missing array."""
    return [
        F.array_size("selfreportedraces").alias("race_count"),
        F.array_size("selfreportedgenders").alias("gender_count"),
        F.array_size("customfields").alias("field_count"),
    ]


def count_options() -> Column:
    """Count the options across all of a document's custom field entries."""
    option_counts = F.transform(
        "customfields", lambda entry: F.array_size(get_entry_options(entry))
    )
    total = F.aggregate(
        F.array_compact(option_counts), F.lit(0), lambda acc, size: acc + size
    )
    return F.coalesce(total, F.lit(0))


# Cache these large expressions because every run or micro-batch reuses them. They are bound to the
# JVM that built them, so the SparkContext is part of the cache key.
@lru_cache(maxsize=4)
def _parse_payload(context: SparkContext) -> Column:
    document = parse_object(F.col("payload"), PERSON_SCHEMA).cast(DOCUMENTS_SCHEMA)
    return F.when(~is_failure(F.col("status")), document)


@lru_cache(maxsize=4)
def _parse_requested_payload(context: SparkContext) -> Column:
    def parse_excluding(excluded_fields: Sequence[str]) -> Column:
        read_schema = StructType(
            [
                field
                for field in PERSON_SCHEMA
                if field.name.lower() not in excluded_fields
            ]
        )

        def pad_with_nulls(parsed: Column) -> Column:
            values = [
                parsed[name] if name in read_schema.names else F.lit(None)
                for name in PERSON_SCHEMA.names
            ]
            return F.when(parsed.isNotNull(), F.struct(*values).cast(DOCUMENTS_SCHEMA))

        return let(parse_object(F.col("payload"), read_schema), pad_with_nulls)

    def build_parser(sections: Sequence[str], excluded_fields: Sequence[str]) -> Column:
        if not sections:
            return parse_excluding(excluded_fields)
        section, *remaining = sections
        expand_value = build_expand_parameter(F.array(F.lit(section)), F.lit(None))
        is_requested = F.array_contains(F.split("expand", ","), expand_value)
        without_section = build_parser(
            remaining, [*excluded_fields, *SYNC_SECTIONS[section]]
        )
        return F.when(is_requested, build_parser(remaining, excluded_fields)).otherwise(
            without_section
        )

    return F.when(~is_failure(F.col("status")), build_parser(list(SYNC_SECTIONS), []))


@lru_cache(maxsize=16)
def _build_attribute_columns(
    context: SparkContext, mapping: ProfileMapping
) -> dict[str, Column]:
    races = F.col("selfreportedraces.reportedracename")
    genders = F.col("selfreportedgenders.reportedgendername")
    return {
        "vanid": F.col("vanid"),
        "dob": date_prefix(F.col("dateofbirth")),
        "race": join_labels(races, mapping.race_rules),
        "gender": join_labels(genders, mapping.gender_rules),
        **{
            field.column: extract_field_value(F.col("customfields"), field)
            for field in mapping.fields
        },
    }
