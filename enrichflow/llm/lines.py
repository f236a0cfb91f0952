"""Exact and near-duplicate line removal across a corpus, using only Spark built-in functions.

1. Deduplicate identical lines by a 64-bit digest, in the aggregation that computes their MinHash
   signature.
2. Assign lines that agree on a full band of the signature to the same LSH bucket.
3. Compare each line in a bucket with the bucket's most central line, the pivot, by exact Jaccard
   similarity. This resolves a near-duplicate cluster of any size in linear time.
4. A line that fails this check may still match another line with the same pivot. ``stray_lines``
   finds these pairs through the rare shingles where both differ from the pivot, so no edge is lost.
5. Compute connected components with a distributed union-find and keep the first line of each.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.evaluation import let
from enrichflow.llm.steps import (
    Checkpoint,
    document_key_columns,
    pack_columns,
    run_step,
    repartition_if_small,
    unpack_with_new_text,
)
from enrichflow.llm.stray_lines import link_unmatched_lines
from enrichflow.operators.graphs import find_component_roots
from enrichflow.session import get_task_slots

# Lines are shingled in fixed-width UTF-32, so characters can be indexed by offset without a scan.
_CHAR_BYTES = 4
_SHINGLES_PER_ROW = 24
_PAIRS_PER_TASK = 20_000

# About this many of a line's shingles, plus this fraction of them, hash below the line's ceiling.
_SHINGLES_BELOW_CEILING = 12
_SHARE_BELOW_CEILING = 0.005
_MAX_CEILING = 2**63 - 1

_WHITE_SPACE = " \t\v\f\r"


@dataclass(frozen=True)
class LineDedupConfig:
    """Shingling, similarity and LSH settings for line deduplication.

    Two lines match if their sets of ``shingle_chars``-character shingles reach the Jaccard
    ``similarity`` threshold. Leading and trailing whitespace is ignored, and a line shorter than a
    shingle counts as one shingle. The default bands give about 99% recall at a similarity of 0.8,
    and nearly 100% above 0.9.
    """

    shingle_chars: int = 8
    similarity: float = 0.8
    bands: int = 10
    hashes_per_band: int = 4

    def __post_init__(self) -> None:
        if min(self.shingle_chars, self.bands, self.hashes_per_band) < 1:
            raise ValueError(
                "A shingle needs a character, and a signature a band with a hash"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be in (0, 1]")

    @property
    def prices(self) -> tuple[int, int]:
        """The similarity threshold as integer weights: cost per difference, allowance per shingle.

        Two lines match if the cost of their symmetric difference is within their total allowance.
        """
        numerator, denominator = (
            Fraction(self.similarity).limit_denominator().as_integer_ratio()
        )
        return denominator + numerator, denominator - numerator


def find_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return the lines to drop as ``doc_id``, ``text_hash`` and zero-based ``line_numbers``.

    Lines are split on ``\\n``. Each connected component keeps its first line by id and line number,
    so duplicates within a document are also dropped. Blank lines and rows with a null id are
    ignored. Rows that share an id are not deduplicated against each other, and identical rows get
    the same result.
    """
    docs = repartition_if_small(docs.select("doc_id", "text"))
    distinct_lines = _bucket_distinct_lines(docs, config)
    candidates = _find_candidates(distinct_lines)
    occurrences = _find_candidate_occurrences(
        _explode_lines(docs), distinct_lines, candidates
    )
    roots = _find_components(occurrences, candidates, config)

    duplicates = (
        distinct_lines.drop("buckets")
        .join(roots.as_lookup(), "digest", "left")
        .filter((F.col("copies") > 1) | F.col("root").isNotNull())
        .select("digest", "doc_id", F.coalesce("root", "digest").alias("root"))
    )
    duplicates = run_step(duplicates, "repeated").rows
    canonical_docs = run_step(
        duplicates.groupBy("root").agg(F.min("doc_id").alias("keeper_id")), "keepers"
    )
    canonical_by_digest = run_step(
        duplicates.drop("doc_id").join(canonical_docs.as_lookup(), "root"), "fates"
    )

    doc_component_window = Window.partitionBy("doc_id", "text_hash", "root").orderBy(
        "line_no"
    )
    return (
        occurrences.drop("line")
        .join(canonical_by_digest.as_lookup(), "digest")
        .repartition("doc_id", "text_hash")
        .withColumn("place", F.rank().over(doc_component_window))
        .filter("doc_id > keeper_id OR place > 1")
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set("line_no")).alias("line_numbers"))
    )


def build_line_dedup_report(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` per input row.

    A null text stays null and has zero lines. A text with all its lines removed becomes empty.
    """
    return _apply_line_removals(docs, config, ["doc_id", "text"]).select(
        "row.doc_id",
        F.zeroifnull(F.array_size(F.split("row.text", "\n")))
        .cast("bigint")
        .alias("n_lines"),
        F.zeroifnull(F.array_size("line_numbers")).cast("bigint").alias("n_removed"),
        "text",
    )


def remove_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows and columns, with ``text`` deduplicated as in ``build_line_dedup_report``."""
    return unpack_with_new_text(_apply_line_removals(docs, config, docs.columns))


def _apply_line_removals(
    docs: DataFrame, config: LineDedupConfig, keep: Sequence[str]
) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "line_numbers"
        )
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    deduped_text = F.when(
        F.col("line_numbers").isNotNull(),
        let(F.split("row.text", "\n"), join_remaining_lines),
    )
    return (
        docs.select(pack_columns(keep), *document_key_columns())
        # Build a hash table on the small line-number arrays to avoid sorting the texts.
        .join(
            find_duplicate_lines(docs, config).hint("shuffle_hash"),
            ["doc_id", "text_hash"],
            "left",
        ).select(
            "row",
            "line_numbers",
            deduped_text.otherwise(F.col("row.text")).alias("text"),
        )
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, trimmed, with its position and ``digest``."""
    # Trimming scans the whole line, so only trim lines that start or end with whitespace.
    whitespace_checks = (
        check("line", F.lit(char))
        for char in _WHITE_SPACE
        for check in (F.startswith, F.endswith)
    )
    line = F.when(
        reduce(or_, whitespace_checks), F.btrim("line", F.lit(_WHITE_SPACE))
    ).otherwise(F.col("line"))
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(*document_key_columns(), "text")
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .withColumn("line", line)
        .filter(F.col("line") != "")
        .withColumn("digest", F.xxhash64("line"))
    )


def _hash_shingle(characters: Column, start: Column, config: LineDedupConfig) -> Column:
    return F.xxhash64(
        F.substring(characters, start, _CHAR_BYTES * config.shingle_chars)
    )


def _last_shingle_start(characters: Column, config: LineDedupConfig) -> Column:
    return F.greatest(
        F.length(characters) - _CHAR_BYTES * config.shingle_chars + 1, F.lit(1)
    )


def _bucket_distinct_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each distinct ``digest`` with its first ``doc_id``, ``copies`` and LSH ``buckets``.

    A running minimum is most expensive when it is updated, so each is capped at a ceiling that few
    shingles fall below. If a line's ceiling turns out to be too low, its signature is recomputed
    without one from its first document. Signatures therefore never depend on the ceiling.
    """
    signatures = run_step(
        _compute_signatures(_explode_lines(docs), _estimate_ceiling(config), config),
        "signatures",
    ).rows
    incomplete = run_step(
        signatures.filter("NOT is_whole").drop("buckets", "is_whole"), "unsigned"
    )
    signatures = signatures.filter("is_whole").drop("is_whole")
    if not incomplete.size:
        return signatures

    docs = docs.select(*document_key_columns(), "text")
    retry_docs = docs.join(incomplete.as_lookup(), "doc_id", "left_semi")
    lines = _explode_lines(retry_docs).join(
        incomplete.as_lookup(), ["doc_id", "digest"], "left_semi"
    )
    recomputed = _compute_signatures(lines, F.lit(_MAX_CEILING), config).select(
        "digest", "buckets"
    )
    recomputed = recomputed.join(incomplete.as_lookup(), "digest")
    return signatures.unionByName(run_step(recomputed, "signatures").rows)


def _estimate_ceiling(config: LineDedupConfig) -> Column:
    """Estimate an upper bound on the min-hashes of a ``line`` from its ``last`` shingle offset.

    A line whose prefix repeats may have few distinct shingles for its length, so it gets no bound.
    """
    fraction = (
        _CHAR_BYTES * _SHINGLES_BELOW_CEILING / F.col("last") + _SHARE_BELOW_CEILING
    )
    upper_bound = F.when(fraction < 0.5, ((fraction - 0.5) * 2.0**64).cast("bigint"))
    prefix = F.substring("line", 1, 2 * config.shingle_chars)
    prefix_repeats = F.substr("line", F.lit(2)).contains(prefix)
    return F.coalesce(F.when(~prefix_repeats, upper_bound), F.lit(_MAX_CEILING))


def _compute_signatures(
    lines: DataFrame, ceiling: Column, config: LineDedupConfig
) -> DataFrame:
    """Return the columns of ``_bucket_distinct_lines``, plus ``is_whole`` if no minimum was capped.

    Spark interprets array lambdas but uses codegen for generators and aggregates. Shingles are
    therefore exploded into rows, a few per row, and partial aggregation shuffles only one row per
    line and task.
    """
    characters = F.col("characters")
    start = F.col("start")
    last = F.col("last")
    stride = _CHAR_BYTES * _SHINGLES_PER_ROW
    # The last chunk overlaps the previous one, which does not affect the minimums.
    chunk_start = F.greatest(F.least(start, last - (stride - _CHAR_BYTES)), F.lit(1))
    chunk = F.substring(
        characters, chunk_start, stride + _CHAR_BYTES * (config.shingle_chars - 1)
    )
    hashes = {
        f"hash_{n}": _hash_shingle(
            F.col("piece"), F.least(F.lit(1 + _CHAR_BYTES * n), last), config
        )
        for n in range(_SHINGLES_PER_ROW)
    }
    bands = [
        {f"min_{band}_{row}": (band, row) for row in range(config.hashes_per_band)}
        for band in range(config.bands)
    ]
    positions = reduce(or_, bands)
    is_complete = (F.col("ceiling") == _MAX_CEILING) | ~F.col("ceiling").isin(
        *map(F.col, positions)
    )
    buckets = F.array(*(F.xxhash64(*band) for band in bands))
    return (
        lines.withColumn("characters", F.encode("line", "UTF-32"))
        .withColumn("last", _last_shingle_start(characters, config))
        .withColumn("ceiling", ceiling)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last, F.lit(stride))))
        .withColumn("piece", chunk)
        .withColumns(hashes)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count_if(start == 1).alias("copies"),
            F.min("ceiling").alias("ceiling"),
            *(
                _min_hash(hashes, *position, config).alias(name)
                for name, position in positions.items()
            ),
        )
        .select(
            "digest",
            "doc_id",
            "copies",
            buckets.alias("buckets"),
            is_complete.alias("is_whole"),
        )
    )


def _min_hash(
    hash_columns: Iterable[str], band: int, row: int, config: LineDedupConfig
) -> Column:
    """Build the min-hash aggregate for one signature position, capped at ``ceiling``.

    Each shingle is hashed only once. The rows of a band rank the hashes by different bits, and the
    bands rank them by XOR distance to evenly spaced points, as in one-permutation hashing.
    """
    shift = 48 * row // config.hashes_per_band
    xor_mask = 2**64 * band // config.bands - 2**63 + 1
    ranks = ", ".join(
        f"shiftleft({name}, {shift}) ^ {xor_mask}L" for name in hash_columns
    )
    return F.expr(f"min(least(ceiling, {ranks}))")


def _find_candidate_occurrences(
    lines: DataFrame, distinct_lines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return every occurrence of the lines that have exact duplicates or share a bucket.

    Later steps read this subset instead of all lines. The ``line`` text is populated only for a
    candidate's first document.
    """
    exact_duplicates = distinct_lines.filter("copies > 1").select("digest")
    combined = candidates.select("digest", "doc_id").unionByName(
        exact_duplicates, allowMissingColumns=True
    )
    target_digests = run_step(
        combined.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "wanted"
    )
    line = F.when(F.col("doc_id") == F.col("first_id"), F.col("line"))
    occurrences = lines.join(target_digests.as_lookup(), "digest").withColumn(
        "line", line
    )
    return run_step(occurrences.drop("first_id"), "suspects").rows


def _find_components(
    occurrences: DataFrame, candidates: DataFrame, config: LineDedupConfig
) -> Checkpoint:
    """Return the connected component ``root`` of each ``digest`` that has a near duplicate."""
    texts = (
        occurrences.filter(F.col("line").isNotNull())
        .select("digest", "line")
        .distinct()
    )
    compared = _compare_with_pivots(
        _assign_pivots(candidates), run_step(texts, "lines").rows, config
    )

    change_cost, _ = config.prices
    matches = compared.filter("matches").select("pivot", "digest")
    edges = link_unmatched_lines(compared, change_cost).union(matches)
    roots = find_component_roots(edges).withColumnRenamed("node", "digest")
    return Checkpoint(roots, roots.count())


def _find_candidates(distinct_lines: DataFrame) -> DataFrame:
    """Return the lines that share ``buckets``, with their total collision count as ``mates``."""
    banded = distinct_lines.select(
        "digest", "doc_id", "copies", F.explode("buckets").alias("bucket")
    )
    shared_buckets = run_step(
        banded.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    candidates = (
        banded.join(shared_buckets.as_lookup(), "bucket")
        .groupBy("digest", "doc_id", "copies")
        .agg(
            F.sum(F.col("count") - 1).alias("mates"),
            F.collect_list("bucket").alias("buckets"),
        )
    )
    return run_step(candidates, "candidates").rows


def _assign_pivots(candidates: DataFrame) -> Checkpoint:
    """Pair each ``digest`` with each of its buckets' ``pivot``, the line with most collisions."""
    members = candidates.withColumn("bucket", F.explode("buckets"))
    most_central = F.max(F.struct("mates", "copies", "digest"))["digest"].alias("pivot")
    pivots = run_step(members.groupBy("bucket").agg(most_central), "pivots")
    pairs = members.join(pivots.as_lookup(), "bucket").filter("digest != pivot")
    return run_step(pairs.select("pivot", "digest").distinct(), "pairs")


def _compare_with_pivots(
    pairs: Checkpoint, texts: DataFrame, config: LineDedupConfig
) -> DataFrame:
    """Check whether each line ``matches`` its pivot by exact Jaccard similarity.

    ``followers`` counts the lines paired with the pivot. If there are several, ``changes`` holds
    the symmetric difference of the line's and the pivot's shingles. ``excess`` is the cost of that
    difference minus the line's own allowance, and the line matches if this is within the pivot's
    ``allowance``. ``full_reach`` is the largest excess another line could have and still match this
    one, assuming it shared all of this line's changes.
    """

    def hash_shingles(characters: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(characters, config), F.lit(_CHAR_BYTES)
        )
        return F.transform(
            starts, lambda start: _hash_shingle(characters, start, config)
        )

    pivot_counts = pairs.rows.groupBy("pivot").agg(F.count("*").alias("followers"))
    text_column_by_key = {"digest": "own", "pivot": "other"}
    joined = pairs.rows.join(run_step(pivot_counts, "followers").as_lookup(), "pivot")
    for join_key, name in text_column_by_key.items():
        joined = joined.join(texts.toDF(join_key, name), join_key)
    # Spark sizes tasks by bytes, which greatly underestimates the cost of these comparisons.
    num_partitions = max(
        get_task_slots(texts.sparkSession), pairs.size // _PAIRS_PER_TASK
    )
    size = F.col("size")
    added = F.size("added")
    removed = F.size("removed")
    change_cost, shingle_allowance = (
        F.lit(weight).cast("bigint") for weight in config.prices
    )
    compared = (
        joined.repartition(num_partitions)
        .withColumns(
            {
                name: let(F.encode(name, "UTF-32"), hash_shingles)
                for name in text_column_by_key.values()
            }
        )
        .select(
            *text_column_by_key,
            "followers",
            F.size(F.array_distinct("own")).alias("size"),
            F.array_except("own", "other").alias("added"),
            F.array_except("other", "own").alias("removed"),
        )
        .withColumn(
            "excess", change_cost * (added + removed) - shingle_allowance * size
        )
        .withColumn("allowance", shingle_allowance * (size - added + removed))
        .withColumn(
            "full_reach", change_cost * (added + removed) + shingle_allowance * size
        )
        .withColumn("matches", F.col("excess") <= F.col("allowance"))
        .withColumn(
            "changes", F.when(F.col("followers") > 1, F.concat("added", "removed"))
        )
    )
    return run_step(compared.drop("size", "added", "removed"), "compared").rows
