"""Exact similarity join of *residual* passages (``stray`` in column names) with earlier passages.

1. Excerpts are split into *blocks* of consecutive passages, and identical blocks are deduplicated.
   A subset of a block's passages is encoded as a bitmask.
2. Each passage's shingles are sorted from rare to common. Similar passages must share a shingle in
   both prefixes, since the suffixes alone cannot reach the threshold (prefix and position filters).
3. Blocks that share a prefix shingle are compared, passage by passage, using Jaccard similarity.
4. A residual passage probes a shingle's posting list in rounds of growing size, until it matches or
   the list is exhausted. Large near-duplicate clusters thus need few comparisons per member.

The search avoids an all-pairs comparison but has no false negatives: a residual passage is found if
any passage of an earlier excerpt meets the similarity threshold.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.steps import run_step
from enrichflow.llm.texts import (
    WHITESPACE_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_batches,
    lengths_to_offsets,
    split_batch,
    concat_ranges,
    splitmix64,
    hash_windows,
)

if TYPE_CHECKING:
    from enrichflow.llm.passages import PassageRule

ALPHABET = WHITESPACE_TABLE.lower()

_PASSAGES_PER_BLOCK = 64
_PASSAGE_BITMASKS = np.uint64(1) << np.arange(_PASSAGES_PER_BLOCK, dtype=np.uint64)
_ROWS_PER_BATCH = 256
_ROUND_GROWTH_FACTOR = 16

_BLOCKS_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, text binary, strays bigint"
)
_SHINGLES_SCHEMA = (
    "shingle bigint, block bigint, doc_id bigint, in_stray boolean, smallest int"
)
_PREFIXES_SCHEMA = (
    "shingle bigint, block bigint, doc_id bigint, is_stray boolean, passages bigint, "
    "size int, reach int, holders bigint, is_first boolean"
)
_MATCHES_SCHEMA = "block bigint, passages bigint, start int, end int, source_id bigint"


def find_residual_spans(excerpts: DataFrame, rule: "PassageRule") -> DataFrame:
    """Return the spans of residual passages that duplicate text in an earlier document.

    Each input ``text`` begins at byte offset ``start`` of its document. Its passages between the
    offsets ``stray_start`` and ``stray_end`` are residual, and any of its passages can be a source.
    The output columns are ``doc_id``, ``text_hash``, ``start``, ``end`` and ``source_id``.
    """
    occurrences = _map_in_chunks(
        excerpts, _split_into_blocks, rule, _BLOCKS_SCHEMA
    ).withColumn("block", F.xxhash64("text"))
    occurrences = run_step(occurrences, "places").rows
    blocks = occurrences.groupBy("block").agg(
        F.min("doc_id").alias("doc_id"),
        F.any_value("text").alias("text"),
        F.bit_or("strays").alias("strays"),
    )
    blocks = run_step(blocks, "blocks").rows

    exact_matches = blocks.selectExpr(
        "block", "0 AS start", "length(text) AS end", "doc_id AS source_id"
    )
    matches = reduce(
        DataFrame.unionByName, _find_matches_by_round(blocks, rule), exact_matches
    )
    return (
        occurrences.select(
            "block", "doc_id", "text_hash", F.col("start").alias("shift")
        )
        .join(matches, "block")
        .filter("source_id < doc_id")
        .withColumns({name: F.col(name) + F.col("shift") for name in ("start", "end")})
        .drop("block", "shift")
    )


def _find_matches_by_round(
    blocks: DataFrame, rule: "PassageRule"
) -> Iterator[DataFrame]:
    """Yield, for each round, the spans within blocks that match an earlier document."""
    prefixes = _build_prefixes(blocks, rule)
    residuals = prefixes.filter("is_stray")
    # A shingle's earliest block heads its posting list. The rest are placed by hash to avoid a sort.
    hashed_position = F.pmod("block", F.lit(2**32)) / 2**32 * F.col("holders")
    candidates = prefixes.filter("NOT is_stray").select(
        "shingle",
        F.when(F.col("is_first"), 0).otherwise(hashed_position).alias("position"),
        *(
            F.col(name).alias(f"mate_{name}")
            for name in ("block", "doc_id", "size", "reach")
        ),
    )
    texts = blocks.select("block", "text")
    sources = blocks.selectExpr(
        "block AS mate_block", "doc_id AS source_id", "text AS source"
    )

    round_start = 0
    while not residuals.filter(F.col("holders") > round_start).isEmpty():
        round_end = max(1, round_start * _ROUND_GROWTH_FACTOR)
        round_candidates = candidates.filter(
            (F.col("position") >= round_start) & (F.col("position") < round_end)
        )
        pairs = (
            residuals.join(round_candidates.hint("merge"), "shingle")
            .filter(
                "mate_doc_id < doc_id AND mate_size <= reach AND size <= mate_reach"
            )
            .groupBy("block", "mate_block")
            .agg(F.bit_or("passages").alias("strays"))
            .join(sources.hint("merge"), "mate_block")
            .join(texts.hint("merge"), "block")
        )
        matches = run_step(
            _map_in_chunks(pairs, _compare_blocks, rule, _MATCHES_SCHEMA), "matches"
        ).rows
        yield matches.drop("passages")

        round_start = round_end
        matched_masks = matches.groupBy("block").agg(
            F.bit_or("passages").alias("matched")
        )
        pending = (
            residuals.filter(F.col("holders") > round_start)
            .join(matched_masks, "block", "left")
            .withColumn("passages", F.expr("passages & ~coalesce(matched, 0)"))
        )
        residuals = run_step(
            pending.filter("passages != 0").drop("matched"), "waiting"
        ).rows


def _build_prefixes(blocks: DataFrame, rule: "PassageRule") -> DataFrame:
    """Return each ``shingle`` that could be the rarest one its ``passages`` share with a match.

    Those passages have ``size`` distinct shingles, and such a match has at most ``reach``.
    """
    shingles = _map_in_chunks(blocks, _list_shingles, rule, _SHINGLES_SCHEMA)
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first_id"),
        F.max(F.when(F.col("in_stray"), F.col("doc_id"))).alias("last_id"),
        F.min("smallest").alias("smallest"),
    )
    shared_shingles = run_step(
        shingle_stats.filter("first_id < last_id"), "shingles"
    ).rows
    shingle_struct = F.struct(
        "shingle",
        "holders",
        "smallest",
        (F.col("first_id") < F.col("doc_id")).alias("seen_earlier"),
        (F.col("doc_id") < F.col("last_id")).alias("sought_later"),
    )
    blocks_with_shingles = (
        shingles.select("shingle", "block", "doc_id")
        .join(shared_shingles.hint("merge"), "shingle")
        .groupBy("block")
        .agg(F.collect_list(shingle_struct).alias("shared"))
        .join(blocks.hint("merge"), "block")
    )
    return run_step(
        _map_in_chunks(blocks_with_shingles, _list_prefixes, rule, _PREFIXES_SCHEMA),
        "prefixes",
    ).rows


def _map_in_chunks(
    df: DataFrame, func: Callable, rule: "PassageRule", schema: str
) -> DataFrame:
    """Apply ``func(chunk, rule)`` to small chunks of ``df`` and return everything it yields."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, batch["text"])
        ):
            for start in range(0, len(chunk), _ROWS_PER_BATCH):
                yield from func(chunk.slice(start, _ROWS_PER_BATCH), rule)

    return map_batches(df, process_batches, schema)


class _Passages:
    """The passages in a batch of blocks. Passages and shingles are indexed by their first word."""

    def __init__(self, texts: pa.Array, rule: "PassageRule") -> None:
        self.rule, self.texts = rule, TextBatch(texts)
        self.words = WordBatch(self.texts, ALPHABET)
        self.rows = self.words.owners
        self.numbers = np.arange(len(self.words)) - self.words.firsts[self.rows]
        self.starts = self.words.window_starts(rule.words)
        self.shingles = hash_windows(self.words.hashes, rule.shingle_words)
        self.keys = _hash_shingles_by_row(self.shingles, self.rows)

    @cached_property
    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingle positions sorted by key, each with the passage range ``lows:highs`` that counts it.

        A passage counts only the first occurrence of a shingle, so each distinct one counts once.
        """
        positions = self.words.window_starts(self.rule.shingle_words)
        positions = positions[np.argsort(self.keys[positions], kind="stable")]
        lows = np.maximum(
            positions - self.rule.shingles + 1, positions - self.numbers[positions]
        )
        duplicates = (
            np.flatnonzero(self.keys[positions[1:]] == self.keys[positions[:-1]]) + 1
        )
        lows[duplicates] = np.maximum(lows[duplicates], positions[duplicates - 1] + 1)
        highs = (
            np.minimum(
                positions, self.words.firsts[self.rows[positions] + 1] - self.rule.words
            )
            + 1
        )
        return positions[lows < highs], lows[lows < highs], highs[lows < highs]

    def count(self, shingle_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the distinct shingles in each passage, optionally only those in ``shingle_mask``."""
        positions, lows, highs = self.counted
        if shingle_mask is not None:
            lows = lows[shingle_mask[positions]]
            highs = highs[shingle_mask[positions]]
        length = len(self.words) + 1
        return np.cumsum(
            np.bincount(lows, minlength=length) - np.bincount(highs, minlength=length)
        )

    def named_by(self, bitmasks: pa.Array) -> np.ndarray:
        """Return the passages whose bits are set in their block's bitmask."""
        bitmasks = bitmasks.to_numpy().view(np.uint64)[self.rows[self.starts]]
        return self.starts[bitmasks & _PASSAGE_BITMASKS[self.numbers[self.starts]] != 0]


def _hash_shingles_by_row(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a composite hash key for each (shingle, row) pair."""
    return shingles ^ splitmix64(rows.astype(np.uint64), 0)


def _split_into_blocks(
    excerpts: pa.RecordBatch, rule: "PassageRule"
) -> Iterator[Columns]:
    texts = TextBatch(excerpts["text"])
    words = WordBatch(texts, ALPHABET)
    passages = words.window_starts(rule.words)
    rows = words.owners[passages]
    starts = words.starts[passages]
    ends = words.ends[passages + rule.words - 1]
    doc_offsets = (excerpts["start"].to_numpy() - texts.offsets[:-1])[rows]
    residual_start, residual_end = (
        excerpts[name].fill_null(0).to_numpy() for name in ("stray_start", "stray_end")
    )
    is_residual = (starts + doc_offsets >= residual_start[rows]) & (
        ends + doc_offsets <= residual_end[rows]
    )

    bit_indices = (passages - words.firsts[rows]) % _PASSAGES_PER_BLOCK
    block_starts = np.flatnonzero(bit_indices == 0)
    byte_ranges = zip(
        starts[block_starts].tolist(), np.maximum.reduceat(ends, block_starts).tolist()
    )
    yield {
        **{
            name: excerpts[name].take(rows[block_starts])
            for name in ("doc_id", "text_hash")
        },
        "start": (starts + doc_offsets)[block_starts],
        "text": [texts.data[start:end] for start, end in byte_ranges],
        "strays": np.bitwise_or.reduceat(
            _PASSAGE_BITMASKS[bit_indices] * is_residual, block_starts
        ).view(np.int64),
    }


def _list_shingles(blocks: pa.RecordBatch, rule: "PassageRule") -> Iterator[Columns]:
    """Yield each block's distinct shingles, with the size of its ``smallest`` passage."""
    passages = _Passages(blocks["text"], rule)
    positions, lows, highs = passages.counted
    residuals = passages.named_by(blocks["strays"])
    residuals_before = lengths_to_offsets(
        np.bincount(residuals, minlength=len(passages.words))
    )
    key_starts = np.flatnonzero(
        np.append(True, passages.keys[positions[1:]] != passages.keys[positions[:-1]])
    )
    block_starts = np.flatnonzero(passages.numbers[passages.starts] == 0)
    rows = passages.rows[positions[key_starts]]
    yield {
        **{name: blocks[name].take(rows) for name in ("block", "doc_id")},
        "shingle": passages.shingles[positions[key_starts]].view(np.int64),
        "in_stray": np.logical_or.reduceat(
            residuals_before[highs] > residuals_before[lows], key_starts
        ),
        "smallest": np.minimum.reduceat(
            passages.count()[passages.starts], block_starts
        )[rows],
    }


def _list_prefixes(blocks: pa.RecordBatch, rule: "PassageRule") -> Iterator[Columns]:
    """Yield the prefixes of the residual passages, then those of all passages as sources.

    A residual passage can only match on shingles that occur in an earlier document, and a source
    only on shingles that occur in a later document's residual passages.
    """
    passages = _Passages(blocks["text"], rule)
    shared_shingles = blocks["shared"]
    stats = pa.RecordBatch.from_struct_array(shared_shingles.flatten())
    rows = np.repeat(np.arange(len(blocks)), shared_shingles.value_lengths().to_numpy())
    stats = stats.append_column("row", pa.array(rows))
    stats = stats.sort_by([("holders", "descending"), ("shingle", "ascending")])
    stats = {
        name: stats[name].to_numpy(zero_copy_only=False) for name in stats.schema.names
    }
    keys = pa.array(
        _hash_shingles_by_row(stats["shingle"].view(np.uint64), stats["row"])
    )
    ranks = pc.index_in(passages.keys, keys).fill_null(-1).to_numpy()
    sizes = passages.count()

    for is_residual, starts, is_eligible in (
        (True, passages.named_by(blocks["strays"]), stats["seen_earlier"]),
        (False, passages.starts, stats["sought_later"]),
    ):
        is_eligible = np.append(is_eligible, False)[ranks]
        starts = starts[
            passages.count(is_eligible)[starts] / sizes[starts] >= rule.similarity
        ]
        sorted_ranks = np.sort(
            np.where(is_eligible, ranks, -1)[starts[:, None] + np.arange(rule.shingles)]
        )
        is_distinct = np.diff(sorted_ranks, prepend=-1) > 0
        max_overlap = np.cumsum(is_distinct, axis=1) * is_distinct
        in_prefix = np.nonzero(max_overlap / sizes[starts, None] >= rule.similarity)
        positions, rank, max_overlap = (
            starts[in_prefix[0]],
            sorted_ranks[in_prefix],
            max_overlap[in_prefix],
        )

        # The epsilon prevents floating-point error from lowering the bound when it is truncated.
        max_match_size = (
            max_overlap / rule.similarity + max_overlap - sizes[positions] + 1e-6
        )
        max_match_size = np.minimum(max_match_size, rule.shingles).astype(np.int64)
        entries = {
            "rank": rank,
            "size": sizes[positions],
            "reach": max_match_size,
            "bit": _PASSAGE_BITMASKS[passages.numbers[positions]],
        }
        entries = pa.table(entries).filter(max_match_size >= stats["smallest"][rank])
        groups = entries.group_by(["rank", "size", "reach"], use_threads=False)
        groups = groups.aggregate([("bit", "sum")])
        rank = groups["rank"].to_numpy()
        yield {
            **{
                name: blocks[name].take(stats["row"][rank])
                for name in ("block", "doc_id")
            },
            **{name: stats[name][rank] for name in ("shingle", "holders")},
            **{name: groups[name].to_numpy() for name in ("size", "reach")},
            "passages": groups["bit_sum"].to_numpy().view(np.int64),
            "is_stray": np.full(len(rank), is_residual),
            "is_first": ~stats["seen_earlier"][rank],
        }


def _compare_blocks(pairs: pa.RecordBatch, rule: "PassageRule") -> Iterator[Columns]:
    """Yield the spans of residual passages that have a match in ``source``.

    Each passage is trimmed to the first and last shingle it shares with its best match.
    """
    query = _Passages(pairs["text"], rule)
    source = _Passages(pairs["source"], rule)
    positions = query.named_by(pairs["strays"])
    overlap = _count_common_shingles(query, source)[
        query.rows[positions], query.numbers[positions]
    ]
    source_sizes = np.zeros((len(pairs), _PASSAGES_PER_BLOCK), np.int64)
    source_sizes[source.rows[source.starts], source.numbers[source.starts]] = (
        source.count()[source.starts]
    )
    similarity = overlap / (
        query.count()[positions, None] + source_sizes[query.rows[positions]] - overlap
    )
    has_match = similarity.max(axis=1) >= rule.similarity
    if not has_match.any():
        return
    positions, rows = positions[has_match], query.rows[positions[has_match]]
    best_matches = source.words.firsts[rows] + similarity[has_match].argmax(axis=1)

    shingle_offsets = np.arange(rule.shingles)
    match_ids = np.arange(len(positions))[:, None]
    query_keys = _hash_shingles_by_row(
        query.shingles[positions[:, None] + shingle_offsets], match_ids
    )
    source_keys = _hash_shingles_by_row(
        source.shingles[best_matches[:, None] + shingle_offsets], match_ids
    )
    is_common = pc.is_in(query_keys.ravel(), pa.array(source_keys.ravel()))
    is_common = is_common.to_numpy(zero_copy_only=False).reshape(query_keys.shape)
    starts = query.words.starts[positions + is_common.argmax(axis=1)]
    ends = query.words.ends[
        positions + rule.words - 1 - is_common[:, ::-1].argmax(axis=1)
    ]

    is_disjoint = (starts[1:] > ends[:-1]) | (ends[1:] < starts[:-1])
    group_starts = np.flatnonzero(np.append(True, is_disjoint))
    text_offsets = query.texts.offsets[rows[group_starts]]
    yield {
        **{
            name: pairs[name].take(rows[group_starts])
            for name in ("block", "source_id")
        },
        "passages": np.bitwise_or.reduceat(
            _PASSAGE_BITMASKS[query.numbers[positions]], group_starts
        ).view(np.int64),
        "start": np.minimum.reduceat(starts, group_starts) - text_offsets,
        "end": np.maximum.reduceat(ends, group_starts) - text_offsets,
    }


def _count_common_shingles(query: _Passages, source: _Passages) -> np.ndarray:
    """Count, for each row, the shingles shared by every pair of query and source passages.

    Two equal shingles contribute to a rectangle of passage pairs. Its corners are recorded in a 2D
    difference array, and prefix sums then give the counts.
    """
    source_keys = source.keys[source.counted[0]]
    query_keys = query.keys[query.counted[0]]
    match_starts = np.searchsorted(source_keys, query_keys)
    match_counts = np.searchsorted(source_keys, query_keys, "right") - match_starts
    query_indices = np.repeat(np.arange(len(query_keys)), match_counts)
    source_indices = concat_ranges(match_starts, match_counts)

    def get_signed_bounds(
        passages: _Passages, indices: np.ndarray
    ) -> list[tuple[np.ndarray, int]]:
        positions, lows, highs = (values[indices] for values in passages.counted)
        block_starts = positions - passages.numbers[positions]
        return [(lows - block_starts, 1), (highs - block_starts, -1)]

    rows = query.rows[query.counted[0][query_indices]]
    grid_size = _PASSAGES_PER_BLOCK + 1
    deltas = np.zeros(len(query.texts) * grid_size * grid_size, np.int32)
    for query_bounds, query_sign in get_signed_bounds(query, query_indices):
        for source_bounds, source_sign in get_signed_bounds(source, source_indices):
            cells = (rows * grid_size + query_bounds) * grid_size + source_bounds
            np.add.at(deltas, cells, np.int32(query_sign * source_sign))
    deltas = deltas.reshape(-1, grid_size, grid_size)[:, :-1, :-1]
    return deltas.cumsum(axis=1, dtype=np.int32).cumsum(axis=2, dtype=np.int32)
