"""Build API requests from contacts and lookups, and serve lookups from stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.requests import (
    NATIVE_ID_TYPE,
    PEOPLE_PATH,
    SYNC_EXPAND,
    SYNC_SECTIONS,
    build_expand_parameter,
    is_native_id_type,
    parse_native_id,
    build_person_path,
)
from enrichflow.operators.balance import salted_join


def build_sync_requests(ids: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build a request for each ``vanid``, expanding only the sections that the sync flattens."""
    return ids.select(
        "vanid",
        build_person_path(F.col("vanid"), F.lit(NATIVE_ID_TYPE)).alias("path"),
        F.lit(SYNC_EXPAND).alias("expand"),
        *passthrough_cols,
    )


def lookup_requests(lookups: DataFrame) -> DataFrame:
    """Build the request ``path`` and ``expand`` parameter for each lookup."""
    return lookups.select(
        "request_id",
        build_person_path(F.col("id"), F.col("id_type")).alias("path"),
        build_expand_parameter(F.col("expand_fields"), F.col("db_code")).alias(
            "expand"
        ),
    )


def select_requested_sections(lookups: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the stored document for each native-id lookup, with unrequested sections set to null."""
    native_lookups = lookups.filter(is_native_id_type(F.col("id_type"))).select(
        "request_id", parse_native_id(F.col("id")).alias("vanid"), "expand_fields"
    )
    section_cols = [
        F.when(
            F.col("expand_fields").isNull()
            | F.array_contains("expand_fields", section),
            F.col(name),
        ).alias(name)
        for section, names in SYNC_SECTIONS.items()
        for name in names
    ]
    # Documents are far larger in memory than on disk, so force a sort-merge join, not a broadcast.
    matched = salted_join(native_lookups, documents, ["vanid"], "inner", hint="merge")
    return matched.select("request_id", "vanid", "dateofbirth", *section_cols)


def resolve_ids(lookups: DataFrame, external_ids: DataFrame) -> DataFrame:
    """Return each lookup's ``resolved_id``, or a ``problem`` of ``unknown`` or ``ambiguous``."""
    vanid_bounds = _aggregate_by_external_id(external_ids)
    lookups = lookups.select("request_id", "id_type", "id")
    is_native = is_native_id_type(F.col("id_type"))
    native_id = parse_native_id(F.col("id"))
    candidates = (
        lookups.filter(is_native)
        .withColumns({"lowest": native_id, "highest": native_id})
        .unionByName(
            salted_join(lookups.filter(~is_native), vanid_bounds, ["id_type", "id"])
        )
    )
    is_unique = F.col("lowest") == F.col("highest")
    return candidates.select(
        "request_id",
        F.when(is_unique, F.col("lowest")).alias("resolved_id"),
        F.when(is_unique.isNull(), "unknown")
        .when(~is_unique, "ambiguous")
        .alias("problem"),
    )


def resolve_paths(requests: DataFrame, external_ids: DataFrame) -> DataFrame:
    """Add each request's ``resolved_id``; null unless its ``path`` identifies exactly one contact."""
    person_id = F.substr("path", F.lit(len(PEOPLE_PATH) + 1))
    parts = F.split(person_id, ":", 2)
    is_external = F.coalesce(person_id.contains(":"), F.lit(False))
    external_requests = requests.filter(is_external).withColumns(
        {"_type": parts[0], "_id": F.get(parts, 1)}
    )
    unambiguous_ids = (
        _aggregate_by_external_id(external_ids)
        .filter("lowest = highest")
        .drop("highest")
    )
    resolved_external = salted_join(
        external_requests,
        unambiguous_ids.toDF("_type", "_id", "resolved_id"),
        ["_type", "_id"],
    )
    resolved_native = requests.filter(~is_external).withColumn(
        "resolved_id", parse_native_id(person_id)
    )
    return resolved_native.unionByName(resolved_external.drop("_type", "_id"))


def _aggregate_by_external_id(external_ids: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` ``vanid`` for each ``id_type`` and ``id``."""
    return external_ids.groupBy("id_type", F.col("external_id").alias("id")).agg(
        F.min("vanid").alias("lowest"), F.max("vanid").alias("highest")
    )
