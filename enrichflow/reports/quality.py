"""Data quality reports on the stored documents and tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.custom_fields import (
    parse_entry_code,
    get_decode_failure_reason,
    group_entries_by_field,
    get_field_entries,
    get_entry_options,
)
from enrichflow.functions.evaluation import let


def find_decode_failures(documents: DataFrame, field_ids: Sequence[int]) -> DataFrame:
    """Return one row per document and coded field that fails to decode, with the ``reason``."""

    def check_field(field_id: Column) -> Column:
        return let(
            get_field_entries(F.col("customfields"), field_id),
            lambda entries: F.struct(
                field_id.alias("field_id"),
                get_decode_failure_reason(entries).alias("reason"),
                F.coalesce(F.array_size(entries), F.lit(0)).alias("entries"),
            ),
        )

    field_checks = F.transform(
        F.lit(list(field_ids)).cast("array<bigint>"), check_field
    )
    return documents.select("vanid", F.inline(field_checks)).filter(
        F.col("reason").isNotNull()
    )


def build_option_catalog(documents: DataFrame) -> DataFrame:
    """List every field option, counting the documents where it is ``offered`` and ``chosen``.

    ``names`` above 1 means the option id appears under several names. Most documents share the same
    option lists, so identical fields are aggregated before their options are exploded.
    """

    def to_choice(entry: Column) -> Column:
        return F.struct(
            parse_entry_code(entry).alias("code"),
            get_entry_options(entry).alias("options"),
        )

    coded_entries = F.filter(
        "customfields", lambda entry: get_entry_options(entry).isNotNull()
    )
    field_counts = (
        documents.select(
            F.explode(group_entries_by_field(coded_entries)).alias("entries")
        )
        .select(
            F.col("entries")[0]["customfieldid"].alias("field_id"),
            F.transform("entries", to_choice).alias("choices"),
        )
        .groupBy("field_id", "choices")
        .agg(F.count("*").alias("documents"))
    )

    option = F.col("option")
    is_chosen = F.exists(
        "choices",
        lambda choice: (choice.code == option["id"])
        & F.array_contains(choice.options, option),
    )
    catalog = (
        field_counts.withColumn(
            "option", F.explode(F.array_distinct(F.flatten("choices.options")))
        )
        .filter(option["id"].isNotNull() & option["name"].isNotNull())
        .groupBy(
            "field_id",
            option["id"].alias("option_id"),
            option["name"].alias("option_name"),
        )
        .agg(
            F.sum("documents").alias("offered"),
            F.sum(F.when(is_chosen, F.col("documents")).otherwise(0)).alias("chosen"),
        )
    )
    option_window = Window.partitionBy("field_id", "option_id")
    return catalog.withColumn("names", F.count("*").over(option_window))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and the max length of each string column."""
    text_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    grouped = df.unpivot([], text_columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    zero_counts = df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(text_columns)).alias("column_name"), F.lit(0).alias("count")
    )
    value = F.col("value")
    return (
        grouped.count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(F.when(value == "", F.col("count")).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_chars"),
            F.max(F.octet_length(value)).alias("max_bytes"),
        )
    )


def find_orphan_keys(
    contacts: DataFrame, history: DataFrame, errors: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find ids that appear in history, errors or documents but not in the contact export."""
    tables = {
        "contacts": contacts,
        "history": history,
        "errors": errors,
        "documents": documents,
    }
    tagged_ids = reduce(
        DataFrame.unionByName,
        (df.select("vanid", F.lit(name).alias("table")) for name, df in tables.items()),
    )
    counts = [F.count_if(F.col("table") == name).alias(name) for name in tables]
    return (
        tagged_ids.filter(F.col("vanid").isNotNull())
        .groupBy("vanid")
        .agg(*counts)
        .filter(F.col("contacts") == 0)
        .select(
            "vanid",
            F.col("history").alias("history_rows"),
            F.col("errors").alias("error_rows"),
            (F.col("documents") > 0).alias("has_document"),
        )
    )
