"""Detect benchmark items in a corpus, so that a model is not trained on its evaluation data.

The benchmark is compiled into Wu-Manber tables that are sent to every task, and the corpus is
scanned in place. A benchmark above the size limit is split into shards, with one scan per shard.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichflow.llm.steps import run_step, repartition_if_small
from enrichflow.llm.texts import (
    ALPHANUMERIC_TABLE,
    Columns,
    TextBatch,
    WordBatch,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from enrichflow.llm.wu_manber import PatternSet

_OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for n-gram overlap detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Words are runs of letters and digits, with A-Z lowercased. Each scan searches for at most
    ``bytes_per_scan`` of benchmark text, or for a single item; its tables take about 15 times that.
    """

    window_words: int = 10
    bytes_per_scan: int = 16_000_000


class WindowIndex:
    """A searchable index of the word windows (n-grams) in a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = WordBatch(TextBatch(items["text"].combine_chunks()), ALPHANUMERIC_TABLE)
        codes = words.coded.indices.to_numpy()
        self.codes = {
            word: code for code, word in enumerate(words.coded.dictionary.to_pylist())
        }
        self.item_ids = items["item_id"].combine_chunks()

        # Per window length: the distinct patterns, item indices grouped by pattern, and group offsets.
        self.by_length = []
        lengths = np.minimum(words.counts, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            has_length = lengths == length
            starts = concat_ranges(
                words.firsts[:-1][has_length], words.counts[has_length] - length + 1
            )
            windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = words.owners[starts][np.argsort(pattern_ids)]
            self.by_length.append(
                (
                    PatternSet(patterns),
                    postings,
                    lengths_to_offsets(np.bincount(pattern_ids)),
                )
            )

    def search(self, texts: TextBatch) -> Columns:
        """Return each text's ``n_words``, matched positions (``hit_words``) and matched ``item_ids``."""
        words = WordBatch(texts, ALPHANUMERIC_TABLE)
        vocabulary = words.coded.dictionary.to_numpy(zero_copy_only=False)
        vocabulary_codes = np.array(
            [self.codes.get(word, -1) for word in vocabulary], np.int32
        )
        codes = vocabulary_codes[words.coded.indices.to_numpy()]

        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for patterns, postings, offsets in self.by_length:
            for starts, pattern_ids in patterns.search(codes):
                text_indices = np.searchsorted(words.firsts, starts, "right") - 1
                is_within_text = (
                    starts + patterns.length <= words.firsts[text_indices + 1]
                )
                is_hit[starts[is_within_text, None] + np.arange(patterns.length)] = True
                text_indices, pattern_ids = np.unique(
                    np.stack([text_indices, pattern_ids])[:, is_within_text], axis=1
                )
                counts = offsets[pattern_ids + 1] - offsets[pattern_ids]
                item_indices = postings[concat_ranges(offsets[pattern_ids], counts)]
                text_item_pairs.append(
                    np.column_stack([np.repeat(text_indices, counts), item_indices])
                )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.firsts)
        positions = hits - np.repeat(words.firsts[:-1], np.diff(hit_offsets))
        text_indices, item_indices = np.unique(
            np.concatenate(text_item_pairs), axis=0
        ).T
        item_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {
            "n_words": words.counts,
            "hit_words": pa.ListArray.from_arrays(
                hit_offsets, positions.astype(np.int32)
            ),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, pc.take(self.item_ids, item_indices)
            ),
        }


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``benchmark`` has ``item_id`` and ``text``. ``hit_words`` holds the zero-based positions of the
    words in any matched window. ``item_ids`` holds the distinct items containing those windows,
    sorted as strings. Null texts have no words, and an item with a null id matches but is not listed.
    Document ids are passed through unchanged, so null and duplicate ids are allowed.
    """
    item_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return _search_overlaps(docs, benchmark, config, ["doc_id"]).select(
        "row.doc_id",
        "n_words",
        F.sort_array("hit_words").alias("hit_words"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that overlap the benchmark (see ``find_overlaps``), preserving all columns."""
    overlaps_df = _search_overlaps(docs, benchmark, config, docs.columns)
    return overlaps_df.filter(F.size("hit_words") == 0).select("row.*")


def _search_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    items = benchmark.select(
        *(F.col(name).cast("string") for name in ("item_id", "text"))
    )
    first_shard, *remaining_shards = _split_by_size(
        items.distinct(), config.bytes_per_scan
    )

    def scan(df: DataFrame, shard: DataFrame, columns: Sequence[str]) -> DataFrame:
        index = WindowIndex(shard.toArrow(), config.window_words)
        return map_texts(df, index.search, _OVERLAP_SCHEMA, columns)

    required_cols = (
        list(dict.fromkeys([*passthrough_cols, "text"]))
        if remaining_shards
        else passthrough_cols
    )
    overlaps_df = scan(repartition_if_small(docs), first_shard, required_cols)
    for shard in remaining_shards:
        previous_df = run_step(overlaps_df, "overlaps").rows.withColumn(
            "text", F.col("row.text")
        )
        overlaps_df = scan(previous_df, shard, ["row", "hit_words", "item_ids"]).select(
            "row.row",
            "n_words",
            *(
                F.array_union(name, f"row.{name}").alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )
    return overlaps_df


def _split_by_size(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively split distinct items by hash until each shard fits ``max_bytes`` or has one item."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total_bytes, count = items.agg(F.sum(item_bytes), F.count("*")).first()
    if count <= 1 or total_bytes <= max_bytes:
        yield from [items] if count or not depth else []
        return
    has_even_hash = (
        F.xxhash64(F.lit(depth), F.isnull("text"), "item_id", "text") % 2 == 0
    )
    for condition in (has_even_hash, ~has_even_hash):
        yield from _split_by_size(items.filter(condition), max_bytes, depth + 1)
