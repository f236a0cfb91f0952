"""Identity resolution: find ids of the same person through merges and shared external ids.

Both algorithms halve the remaining distance in each iteration, so a chain of n ids takes about
log2(n) iterations. Every iteration is staged in the shared scratch folder, which truncates the
lineage and lets the job survive executor loss.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.nulls import all_not_null
from enrichflow.operators.balance import salted_join
from enrichflow.operators.changes import get_distinct_ids
from enrichflow.operators.documents import parse_answers
from enrichflow.operators.graphs import find_component_roots
from enrichflow.sources.folders import create_scratch_folder, stage, stage_and_count

# Sentinel value that other systems store when they have no id for a contact.
PLACEHOLDER_ID = "0"


def extract_merge_pointers(responses: DataFrame) -> DataFrame:
    """Return the requested ids for which the API returned a different id, given in ``points_to``."""
    id_pairs = parse_answers(responses).select(
        "vanid", F.col("document.vanid").alias("points_to")
    )
    return id_pairs.filter(F.col("points_to") != F.col("vanid"))


def resolve_merge_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each pointer to its ``survivor_id`` and ``hops``, or flag it as ``endless``.

    Uses pointer jumping: each iteration extends an unresolved path by the whole path of the id it
    has reached. If an iteration resolves nothing, all remaining paths lead into cycles.
    """
    folder = create_scratch_folder(pointers.sparkSession, "pointers")
    initial_cols = {
        "reached": F.col("points_to"),
        "hops": F.lit(1).cast("bigint"),
        "done": F.lit(False),
    }
    paths, path_count = stage_and_count(
        pointers.withColumns(initial_cols), folder / "pass-0"
    )
    unresolved_count = path_count
    for iteration in itertools.count(1):
        next_paths = paths.select(
            F.col("vanid").alias("reached"),
            F.struct("reached", "hops", "done").alias("next"),
        )
        extended = salted_join(
            paths.filter(~F.col("done")), next_paths, ["reached"], row_count=path_count
        )
        extended = extended.select(
            "vanid",
            "points_to",
            F.coalesce("next.reached", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("next.hops", F.lit(0))).alias("hops"),
            F.coalesce("next.done", F.lit(True)).alias("done"),
        )
        paths = stage(
            extended.unionByName(paths.filter("done")).hint("rebalance"),
            folder / f"pass-{iteration}",
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("done")).count()
        if unresolved_count in (0, previous_count):
            break
    return paths.select(
        "vanid",
        "points_to",
        F.when(F.col("done"), F.col("reached")).alias("survivor_id"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
        (~F.col("done")).alias("endless"),
    )


def build_shared_id_edges(external_ids: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) between contacts that share an external id.

    Each contact is linked only to the lowest ``vanid``, so n contacts yield n - 1 edges rather
    than all pairs.
    """
    join_keys = ["id_type", "external_id"]
    is_valid_id = (F.trim("external_id") != "") & (
        F.col("external_id") != PLACEHOLDER_ID
    )
    valid_ids = (
        external_ids.filter(all_not_null("vanid", *join_keys) & is_valid_id)
        .select("vanid", *join_keys)
        .distinct()
    )
    shared_ids = (
        valid_ids.groupBy(*join_keys)
        .agg(F.min("vanid").alias("a"), F.max("vanid").alias("highest"))
        .filter(F.col("a") < F.col("highest"))
    )
    linked_contacts = salted_join(
        valid_ids, shared_ids.select(*join_keys, "a"), join_keys, "inner"
    )
    return linked_contacts.select("a", F.col("vanid").alias("b"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vanid`` in the graph with the lowest id and the size of its component."""
    labels = find_component_roots(edges).withColumnRenamed("node", "vanid")
    components = labels.groupBy("root").agg(
        F.min("vanid").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(labels, components, ["root"]).drop("root")


def find_duplicate_groups(external_ids: DataFrame) -> DataFrame:
    """Group contacts that share external ids, directly or transitively."""
    groups = find_connected_components(build_shared_id_edges(external_ids))
    return (
        get_distinct_ids(external_ids)
        .join(groups, "vanid", "left")
        .select(
            "vanid",
            F.coalesce("group_id", "vanid").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
