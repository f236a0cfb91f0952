"""Mix data sources to target weights using systematic sampling.

Each source's documents are sorted by size and assigned consecutive intervals whose length is their
expected number of copies. The intervals are shifted by one random offset, and a document is sampled
once per integer its interval crosses. Each document therefore gets its expected count rounded up or
down, sampling is not biased by size, and a source misses its target by less than the size of its
longest document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.steps import select_with_doc_key, run_step, join_decisions
from enrichflow.llm.texts import WHITESPACE_TABLE, WordBatch, map_texts
from enrichflow.operators.ranking import with_global_row_number

_OFFSET_STEPS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a source mix.

    The mix contains ``budget`` times the corpus word count and repeats a source at most
    ``max_epochs`` times. It is deterministic for a ``seed``, regardless of input order or
    partitioning.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up weights by source name. The ``None`` key applies to documents with a null source."""
    map_args = [
        F.lit(part) for item in weights.items() if item[0] is not None for part in item
    ]
    named_weight = F.create_map(*map_args).cast("map<string, double>")[F.col("source")]
    null_source_weight = F.when(F.col("source").isNull(), F.lit(weights.get(None)))
    return F.coalesce(named_weight, null_source_weight, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, ordered by code point with nulls last."""
    index = (F.col("source_no") - 1) % len(weights)
    return F.get(F.lit([float(weight) for weight in weights]), index.cast("int"))


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weight`` is an expression over ``source``, ``source_size`` and the one-based ``source_no``;
    null or negative weights count as zero. Returns ``doc_key``, ``doc_id``, ``source``, ``size`` in
    whitespace-delimited words, the source's ``source_size`` and ``target``, and ``copies``.

    Null sources and ids are treated as ordinary values. Texts with no words are never sampled.
    Rows with the same id, source and text are deduplicated into one document.
    """
    doc_sizes = map_texts(
        select_with_doc_key(docs, ["doc_id", "source", "text"]),
        lambda texts: {"size": WordBatch(texts, WHITESPACE_TABLE).counts},
        "size bigint",
        keep=["doc_key", "doc_id", "source"],
    )
    doc_sizes = run_step(doc_sizes.select("row.*", "size").distinct(), "sizes").rows
    # Row numbering is range-partitioned, so a skewed source is spread across many tasks.
    sort_keys = ["source", "size", F.xxhash64(F.lit(config.seed), "doc_key"), "doc_key"]
    ranked = with_global_row_number(doc_sizes, sort_keys, "place")

    sources = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    sources = with_global_row_number(sources, [F.asc_nulls_last("source")], "source_no")
    targets = _allocate_budget(sources, weight, config).withColumnRenamed(
        "source", "of_source"
    )
    planned = ranked.join(targets, F.col("source").eqNullSafe(F.col("of_source")))

    # Expected copies are constant within a source, so the prefix sum reduces to a product.
    expected = F.try_divide("target", "source_size")
    position = F.col("place") - F.col("first_place")
    offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "source"), F.lit(_OFFSET_STEPS))
        / _OFFSET_STEPS
    )
    sample_count = F.floor(offset + expected * (position + 1)) - F.floor(
        offset + expected * position
    )
    copies = F.when(
        F.col("size") > 0, F.least(sample_count, F.lit(math.ceil(config.max_epochs)))
    )
    copies = copies.otherwise(0).alias("copies")
    return planned.select(*doc_sizes.columns, "source_size", "target", copies)


def mix_sources(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate documents according to ``plan_mix``, with all columns and a one-based ``copy_no``.

    An existing ``copy_no`` column is overwritten.
    """
    copy_counts = (
        plan_mix(docs, weight, config).filter("copies > 0").select("doc_key", "copies")
    )
    sampled = join_decisions(docs, ["doc_id", "source", "text"], copy_counts)
    replicated = sampled.select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
    )
    numbered_row = F.col("row").withField("copy_no", F.col("copy_no"))
    return replicated.select(numbered_row.alias("row")).select("row.*")


def _allocate_budget(
    sources: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing overflow until no source exceeds its cap.

    Each iteration is a single aggregation over the sources, so it scales to any number of them.
    """
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    max_words = F.col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(max_words, weight * words_per_weight)
            )
        words_per_weight = remaining_words / remaining_weight
