"""Similarity join for lines that share a pivot but are not connected through it.

Each line assigned to a pivot (a *follower*) is represented by its ``changes``: the symmetric
difference of its shingles and the pivot's. Two followers differ only in the changes they do not
share, so they match if their shared changes offset their combined ``excess``. A *stray* is a
follower that does not match the pivot. The join avoids an all-pairs comparison as follows:

1. Each line's changes are sorted by ascending frequency. Matching lines must share a change in both
   prefixes, since the suffixes alone cannot offset the excess (the prefix and positional filters of
   Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
2. Lines that are already connected form a cluster (``family``). For each prefix change, a stray
   gets one candidate pair per other cluster, regardless of that cluster's size.
3. For each pair of clusters, the best candidate is verified first, and the rest only if it fails.

The result is exact: it has the same connected components as comparing all pairs of followers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.llm.steps import run_step

_STRAYS_PER_TILE = 1000

_LINE_COLUMNS = ("line", "family", "excess", "reach")
# In each pair, the line with the greater excess is the probe side; the other is the ``mate_`` side.
_CANDIDATE_CONDITION = "family != mate_family AND mate_excess <= least(excess, reach) AND excess <= mate_reach"


def link_unmatched_lines(comparisons: DataFrame, change_cost: int) -> DataFrame:
    """Return edges ``a``-``b`` between the clusters of followers that match each other.

    ``comparisons`` has one row per ``digest`` and ``pivot``, with the line's ``changes``,
    ``excess``, ``full_reach`` and ``matches`` flag, and the pivot's ``followers`` count and
    ``allowance``. Each change adds ``change_cost`` to the excess.
    """
    lines = _select_linkable_lines(comparisons)
    prefixes = _build_prefixes(lines, change_cost)
    prefix_index = prefixes.filter("reach >= greatest(excess, allowance)").select(
        "change",
        "tiles",
        *(F.col(name).alias(f"mate_{name}") for name in _LINE_COLUMNS),
    )
    candidates = _generate_candidate_pairs(prefixes.filter("NOT matches"), prefix_index)

    margin = F.expr("least(reach - mate_excess, mate_reach - excess)")
    pair = F.array("line", "mate_line")
    best_pairs = candidates.groupBy("a", "b").agg(F.max_by(pair, margin).alias("pair"))
    edges = run_step(
        _verify_pairs(best_pairs.select("pair"), lines, change_cost), "links"
    )

    fallback_pairs = (
        candidates.select("a", "b", "change", "mate_family", *_LINE_COLUMNS)
        .join(edges.as_lookup(), ["a", "b"], "left_anti")
        .join(prefix_index.hint("merge"), ["change", "mate_family"])
        .filter(_CANDIDATE_CONDITION)
        .select(pair.alias("pair"))
    )
    return edges.rows.union(
        _verify_pairs(fallback_pairs.distinct(), lines, change_cost)
    )


def _select_linkable_lines(comparisons: DataFrame) -> DataFrame:
    """Select the followers that could match a stray, adding ``line`` and ``family`` ids.

    A line's ``family`` is its matching pivot with the most followers, or its own digest if none.
    """
    top_pivot = F.max(F.struct("followers", "pivot"))["pivot"].alias("family")
    clusters = comparisons.filter("matches").groupBy("digest").agg(top_pivot)
    pivots = (
        comparisons.filter("followers > 1")
        .groupBy("pivot")
        .agg(
            F.count_if(~F.col("matches")).alias("strays"),
            F.min(F.when(~F.col("matches"), F.col("excess"))).alias("least_excess"),
            F.max(F.when(F.col("matches"), F.col("full_reach"))).alias("best_reach"),
        )
        .filter("strays > 1 OR best_reach >= least_excess")
        .select("pivot", "least_excess")
    )
    lines = (
        comparisons.join(run_step(pivots, "strays").as_lookup(), "pivot")
        .filter("full_reach >= least_excess")
        .drop("full_reach", "least_excess")
        .join(run_step(clusters, "families").as_lookup(), "digest", "left")
        .withColumn("family", F.coalesce("family", "digest"))
        .withColumn("line", F.xxhash64("pivot", "digest"))
    )
    return run_step(lines.drop("digest", "followers"), "followers").rows


def _build_prefixes(lines: DataFrame, change_cost: int) -> DataFrame:
    """Return each line's prefix: every ``change`` that could be the rarest it shares with a match.

    ``reach`` is the maximum excess that such a match can have. Changes that occur in no stray, or
    in only one cluster, cannot produce an edge and are ignored.
    """
    changes = lines.withColumn("shingle", F.explode("changes")).select(
        "line", "family", "matches", F.xxhash64("pivot", "shingle").alias("change")
    )
    change_stats = changes.groupBy("change").agg(
        F.count("*").alias("holders"),
        F.ceil(F.count_if(~F.col("matches")) / _STRAYS_PER_TILE).alias("tiles"),
        (F.min("family") < F.max("family")).alias("is_shared"),
    )
    shared_changes = run_step(
        change_stats.filter("is_shared AND tiles > 0").drop("is_shared"), "changes"
    ).rows

    suffix_length = F.row_number().over(
        Window.partitionBy("line").orderBy(F.desc("holders"), "change")
    )
    prefixes = (
        changes.select("line", "change")
        .join(shared_changes.hint("merge"), "change")
        .select(
            "line", "change", "tiles", suffix_length.cast("bigint").alias("remaining")
        )
        .join(lines.drop("pivot", "changes").hint("merge"), "line")
        .withColumn("reach", 2 * change_cost * F.col("remaining") - F.col("excess"))
        # The pivot's own excess, -allowance, is a lower bound for every line.
        .filter("reach >= -allowance")
    )
    pruned_prefixes = prefixes.filter("NOT matches OR reach > allowance")
    return run_step(pruned_prefixes.drop("remaining"), "prefixes").rows


def _generate_candidate_pairs(strays: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Pair each stray with the best candidate from every other cluster, per shared change.

    The join is salted by ``tile`` to spread the strays of a frequent change across tasks.
    """
    cluster_candidates = (
        prefix_index.groupBy("change", "tiles", "mate_family")
        .agg(
            F.min("mate_excess").alias("mate_excess"),
            F.max("mate_reach").alias("mate_reach"),
            F.max_by("mate_line", "mate_reach").alias("mate_line"),
        )
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    candidates = (
        strays.select("change", F.pmod("line", "tiles").alias("tile"), *_LINE_COLUMNS)
        .join(cluster_candidates.drop("tiles").hint("merge"), ["change", "tile"])
        .filter(_CANDIDATE_CONDITION)
        .withColumn("a", F.least("family", "mate_family"))
        .withColumn("b", F.greatest("family", "mate_family"))
    )
    return run_step(candidates.drop("tile"), "meetings").rows


def _verify_pairs(pairs: DataFrame, lines: DataFrame, change_cost: int) -> DataFrame:
    """Verify each distinct ``pair`` of lines and return the clusters ``a`` and ``b`` of each match."""
    endpoints = run_step(pairs.withColumn("line", F.explode("pair")), "ends")
    paired_lines = (
        lines.join(endpoints.as_lookup(), "line")
        .groupBy("pair")
        .agg(
            F.min("family").alias("a"),
            F.max("family").alias("b"),
            F.sum("excess").alias("excess"),
            F.collect_list("changes").alias("changes"),
        )
    )
    num_shared = F.size(
        F.array_intersect(F.col("changes")[0], F.col("changes")[1])
    ).cast("bigint")
    return paired_lines.filter(2 * change_cost * num_shared >= F.col("excess")).select(
        "a", "b"
    )
