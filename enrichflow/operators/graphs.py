"""Connected components via distributed union-find, for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.operators.balance import ROWS_PER_SALT, salted_join
from enrichflow.sources.folders import create_scratch_folder, stage, stage_and_count


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its connected component.

    Union: each iteration ranks the nodes pseudo-randomly, maps every node to the lowest-ranked of
    itself and its neighbours, and contracts the edges accordingly. A component contracted to one
    node drops out, so a path of n nodes takes about log2(n) iterations. Find: the mappings are
    composed in reverse order. Each iteration is staged to storage to survive executor loss.

    The choice of root within a component is arbitrary. Self-loops and edges with a null endpoint
    are ignored.
    """
    scratch_dir = create_scratch_folder(edges.sparkSession, "components")
    edges, edge_count = stage_and_count(
        _normalize_edges(edges), scratch_dir / "links-0"
    )
    root_mappings = []
    while edge_count or not root_mappings:
        iteration = len(root_mappings) + 1
        edges = _resize_partitions(edges, edge_count)
        roots = _select_neighbour_roots(edges, seed=iteration)
        root_mappings.append((roots, 2 * edge_count))
        for endpoint in ("a", "b"):
            edges = _replace_nodes(edges, endpoint, roots, edge_count)
        edges, edge_count = stage_and_count(
            _resize_partitions(_normalize_edges(edges), edge_count),
            scratch_dir / f"links-{iteration}",
        )

    labels, max_nodes = root_mappings.pop()
    for roots, max_nodes in reversed(root_mappings):
        labels = _replace_nodes(roots, "root", labels, max_nodes)
    return stage(_resize_partitions(labels, max_nodes), scratch_dir / "roots")


def _resize_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce by row count to avoid tiny tasks and small files in later iterations."""
    return df.coalesce(1 + row_count // ROWS_PER_SALT)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter(F.col("a") < F.col("b")).distinct()


def _select_neighbour_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Select each ``node``'s ``root``: the lowest-ranked of itself and its neighbours."""
    ranked_a, ranked_b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"), F.col(endpoint).alias("id")
        )
        for endpoint in "ab"
    )
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(ranked_a, ranked_b).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["id"].alias("root"))


def _replace_nodes(
    df: DataFrame, column: str, roots: DataFrame, row_count: int
) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup_df = roots.select(
        F.col("node").alias(column), F.col("root").alias("_replacement")
    )
    joined_df = salted_join(df, lookup_df, [column], row_count=row_count)
    return joined_df.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )
