"""Find inconsistent labels that split a reporting category, along with their canonical names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.mapping import CustomField
from enrichflow.operators.balance import salted_join
from enrichflow.operators.ranking import max_row_per_group
from enrichflow.reports.quality import build_option_catalog
from enrichflow.sources.folders import stage_in_scratch


def find_spelling_variants(documents: DataFrame) -> DataFrame:
    """Find race and gender names that differ from the most common spelling only in case or spaces.

    Label rules match literally, so a rule written for the ``usual`` spelling misses these variants.
    """
    names_by_attribute = F.create_map(
        *(F.lit("race"), F.col("selfreportedraces.reportedracename")),
        *(F.lit("gender"), F.col("selfreportedgenders.reportedgendername")),
    )
    normalized_name = F.lower(F.trim(F.regexp_replace("name", " +", " ")))
    spellings = stage_in_scratch(
        documents.select(F.explode(names_by_attribute).alias("attribute", "names"))
        .select("attribute", F.explode("names").alias("name"))
        .groupBy("attribute", "name")
        .agg(F.count("*").alias("mentions"))
        .withColumn("folded", normalized_name),
        "spellings",
    )
    name_keys = ["attribute", "folded"]
    canonical = max_row_per_group(spellings, name_keys, ["mentions", "name"]).select(
        *name_keys,
        F.col("name").alias("usual"),
        F.col("mentions").alias("usual_mentions"),
    )
    return (
        salted_join(spellings, canonical, name_keys, "inner")
        .filter(F.col("name") != F.col("usual"))
        .drop("folded")
    )


def find_renamed_options(
    earlier: DataFrame,
    current: DataFrame,
    profiles: DataFrame,
    fields: Sequence[CustomField],
) -> DataFrame:
    """Find options renamed since the ``earlier`` documents whose old names remain in ``profiles``.

    The history stores names rather than codes, and renaming an option does not modify any contact.
    A profile therefore keeps the old name until another change triggers a sync.
    """
    option_keys = ["field_id", "option_id"]
    current_names = max_row_per_group(
        build_option_catalog(current), option_keys, ["offered", "option_name"]
    ).select(*option_keys, F.col("option_name").alias("current_name"))
    columns = [field.column for field in fields]
    column_by_field_id = F.map_from_arrays(
        F.lit([field.field_id for field in fields]), F.lit(columns)
    )
    old_names = build_option_catalog(earlier).select(
        *option_keys,
        F.try_element_at(column_by_field_id, "field_id").alias("attribute"),
        F.col("option_name").alias("old_name"),
    )
    name_keys = ["attribute", "old_name"]
    profile_counts = (
        profiles.unpivot([], columns, *name_keys)
        .groupBy(name_keys)
        .agg(F.count("*").alias("profiles"))
    )
    return (
        old_names.join(current_names, option_keys)
        .filter(
            F.col("attribute").isNotNull()
            & (F.col("old_name") != F.col("current_name"))
        )
        .join(profile_counts, name_keys)
        .select("attribute", "option_id", "old_name", "current_name", "profiles")
    )
