"""Substring deduplication: find and remove passages that appear in an earlier document.

1. Group each document's passages by min-hash using compact windows, then by signature using
   interval joins across the hashes of a band.
2. Pair each interval with the first document that has its signature. A passage found in a million
   documents thus produces a million pairs rather than a quadratic number.
3. Compare the paired excerpts, passage by passage, by exact Jaccard similarity.
4. The first document with a signature may share only part of a passage, so check candidates that
   fail against it for exact matches with each other.
5. For intervals that are still not fully covered, run an exact search against every occurrence of
   their signatures in earlier documents (``stray_passages``).

This finds every exact duplicate, and every near duplicate that shares a signature with its source.
With the default bands, a passage with a similarity of exactly 0.8 shares one 95% of the time, and a
longer duplicate contains many such passages.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrichflow.functions.evaluation import let
from enrichflow.llm.compact_windows import (
    intersect_intervals,
    compute_min_hash_intervals,
)
from enrichflow.llm.steps import (
    document_key_columns,
    pack_columns,
    run_step,
    repartition_if_small,
    unpack_with_new_text,
)
from enrichflow.llm.stray_passages import ALPHABET, find_residual_spans
from enrichflow.llm.texts import (
    Columns,
    TextBatch,
    WordBatch,
    map_batches,
    split_batch,
    splitmix64,
    hash_windows,
)

_INTERVALS_SCHEMA = (
    "signature bigint, doc_id bigint, start int, end int, text_hash bigint"
)
_PASSAGES_PER_BATCH = 4096


@dataclass(frozen=True)
class PassageRule:
    """Shingling, similarity and LSH settings for passage deduplication.

    A passage is ``words`` consecutive words, split on whitespace and with A-Z lowercased. Two
    passages are duplicates if their sets of ``shingle_words``-word shingles reach the Jaccard
    ``similarity`` threshold. Candidates agree on all ``hashes_per_band`` min-hashes in at least one
    of the ``bands``.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.shingle_words <= self.words or not 0 < self.similarity <= 1:
            raise ValueError(
                "A passage needs a whole shingle, and a similarity in (0, 1]"
            )

    @property
    def shingles(self) -> int:
        """The number of shingles per passage."""
        return self.words - self.shingle_words + 1


def find_duplicate_spans(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find the text spans that duplicate passages from a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, ``start`` and ``end`` (UTF-8 byte offsets, end exclusive,
    non-overlapping) and the smallest ``source_id`` found. Duplicates within the same id are
    ignored, so identical rows share one result. Rows with a null id and texts shorter than a
    passage have no spans.
    """
    valid_docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )
    intervals = run_step(
        _compute_interval_signatures(repartition_if_small(valid_docs), rule),
        "intervals",
    ).rows
    shared_intervals = run_step(_with_source_id(intervals), "shared-intervals").rows
    candidates = run_step(_find_candidate_ranges(shared_intervals), "candidates").rows
    classified = run_step(
        _classify_passages(_with_excerpts(candidates, valid_docs), rule), "passages"
    ).rows

    unmatched = classified.filter(F.col("source_id").isNull()).drop("source_id")
    exact_matches = _with_source_id(unmatched).filter(
        F.col("source_id") < F.col("doc_id")
    )
    matches = classified.filter(F.col("source_id").isNotNull()).unionByName(
        exact_matches
    )
    spans = _merge_into_spans(matches)
    return _merge_into_spans(
        spans.unionByName(
            find_residual_spans(
                _extract_unmatched_excerpts(shared_intervals, spans, valid_docs), rule
            )
        )
    )


def build_passage_dedup_report(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, removal statistics and the deduplicated ``text`` per input row.

    Removes the spans from ``find_duplicate_spans``. Rows with a null text or id are unchanged.
    """
    return _remove_spans(docs, rule, ["doc_id"]).select(
        "row.doc_id",
        F.col("spans").isNotNull().alias("has_repeats"),
        F.zeroifnull(F.array_size("spans")).cast("bigint").alias("n_spans"),
        F.zeroifnull(F.col("chars") - F.length("text"))
        .cast("bigint")
        .alias("removed_chars"),
        F.array_min("spans.source_id").alias("source_doc_id"),
        "text",
    )


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return all rows and columns, with text deduplicated as in ``build_passage_dedup_report``."""
    return unpack_with_new_text(_remove_spans(docs, rule, docs.columns))


def _remove_spans(docs: DataFrame, rule: PassageRule, keep: Sequence[str]) -> DataFrame:
    """Return ``row``, its ``spans``, its original length as ``chars`` and the remaining ``text``."""
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "source_id"))
    ).alias("spans")
    spans = (
        find_duplicate_spans(docs, rule)
        .groupBy("doc_id", "text_hash")
        .agg(sorted_spans)
    )
    original_text = F.col("row.text")

    def join_remaining_text(text_bytes: Column) -> Column:
        starts = F.array_prepend("spans.end", 0)
        ends = F.array_append("spans.start", F.length(text_bytes))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        return F.array_join(parts.cast("array<string>"), "")

    deduped_text = F.when(F.isnull("spans"), original_text).otherwise(
        let(original_text.cast("binary"), join_remaining_text)
    )
    return (
        docs.select(
            pack_columns(list(dict.fromkeys([*keep, "text"]))), *document_key_columns()
        )
        .join(spans, ["doc_id", "text_hash"], "left")
        .select(
            "row",
            "spans",
            F.length(original_text).alias("chars"),
            deduped_text.alias("text"),
        )
    )


def _compute_interval_signatures(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return, per document and band, the byte ranges whose passages share a ``signature``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            chunk for batch in batches for chunk in split_batch(batch, batch["text"])
        ):
            texts = TextBatch(chunk["text"])
            words = WordBatch(texts, ALPHABET)
            shingle_hashes = hash_windows(words.hashes, rule.shingle_words)
            bounds = np.column_stack(
                [words.firsts[:-1], words.firsts[1:] - rule.shingle_words + 1]
            )
            for band in range(rule.bands):
                seeds = range(
                    band * rule.hashes_per_band, (band + 1) * rule.hashes_per_band
                )
                first_starts, last_starts, signatures = intersect_intervals(
                    [
                        compute_min_hash_intervals(
                            shingle_hashes, bounds, rule.shingles, seed
                        )
                        for seed in seeds
                    ]
                )
                row_indices = words.owners[first_starts]
                yield {
                    "signature": signatures.view(np.int64),
                    **{
                        name: chunk[name].take(row_indices)
                        for name in ("doc_id", "text_hash")
                    },
                    "start": words.starts[first_starts] - texts.offsets[row_indices],
                    "end": words.ends[last_starts + rule.words - 1]
                    - texts.offsets[row_indices],
                }

    return map_batches(
        docs.select(*document_key_columns(), "text"), process_batches, _INTERVALS_SCHEMA
    )


def _with_source_id(df: DataFrame) -> DataFrame:
    """Keep rows whose signature is in multiple documents, adding the lowest id as ``source_id``."""
    id_ranges = df.groupBy("signature").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared_signatures = run_step(
        id_ranges.filter("source_id < last_id").drop("last_id"), "shared"
    )
    return df.join(shared_signatures.rows, "signature")


def _find_candidate_ranges(shared_intervals: DataFrame) -> DataFrame:
    """Pair each document range with the range in its source that has the same signatures."""
    source_ranges = (
        shared_intervals.filter("doc_id = source_id")
        .groupBy("signature")
        .agg(F.min("start").alias("source_start"), F.min("end").alias("source_end"))
    )
    return _merge_overlaps(
        shared_intervals.join(run_step(source_ranges, "origins").rows, "signature"),
        ["doc_id", "source_id"],
        F.min("source_start").alias("source_start"),
        F.max("source_end").alias("source_end"),
    )


def _extract_unmatched_excerpts(
    shared_intervals: DataFrame, spans: DataFrame, docs: DataFrame
) -> DataFrame:
    """Extract the ``text`` of intervals no span covers, and of earlier ones with their signature."""
    join_keys = ["doc_id", "text_hash"]
    is_covered = F.expr(
        "own.doc_id = cut.doc_id AND own.text_hash = cut.text_hash"
        " AND cut.start <= own.start AND own.end <= cut.end"
    )
    later_intervals = (
        shared_intervals.filter("source_id < doc_id").drop("source_id").alias("own")
    )
    unmatched = run_step(
        later_intervals.join(spans.alias("cut"), is_covered, "left_anti"), "strays"
    ).rows
    unmatched_signatures = run_step(
        unmatched.groupBy("signature").agg(F.max("doc_id").alias("last_id")), "sought"
    )
    earlier_intervals = (
        shared_intervals.join(unmatched_signatures.rows, "signature")
        .filter("doc_id < last_id")
        .select(unmatched.columns)
    )
    marked = unmatched.withColumns(
        {"stray_start": F.col("start"), "stray_end": F.col("end")}
    )
    excerpt_ranges = _merge_overlaps(
        marked.unionByName(earlier_intervals, allowMissingColumns=True),
        join_keys,
        F.min("stray_start").alias("stray_start"),
        F.max("stray_end").alias("stray_end"),
    )
    texts = docs.select(
        *document_key_columns(), F.col("text").cast("binary").alias("text")
    )
    excerpts = texts.join(run_step(excerpt_ranges, "wanted").as_lookup(), join_keys)
    return excerpts.withColumn(
        "text", F.expr("substring(text, start + 1, end - start)")
    )


def _merge_into_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping ranges, keeping the smallest ``source_id``."""
    spans = _merge_overlaps(
        matches, ["doc_id", "text_hash"], F.min("source_id").alias("source_id")
    )
    return run_step(spans, "spans").rows


def _merge_overlaps(
    spans: DataFrame, keys: list[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping ``start:end`` ranges. A key is within one document, so windows are small."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *aggregations)
    )


def _with_excerpts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each candidate's ``excerpt`` and ``source`` text (null for the source document itself)."""

    def extract_excerpt(start_col: str, end_col: str) -> Column:
        text_bytes = F.col("text").cast("binary")
        return F.substring(
            text_bytes, F.col(start_col) + 1, F.col(end_col) - F.col(start_col)
        )

    # The hint stops Spark from broadcasting the texts, whose size it estimates from compressed files.
    texts = docs.hint("merge")
    excerpts = candidates.join(texts, "doc_id").select(
        *candidates.columns,
        F.xxhash64("text").alias("text_hash"),
        extract_excerpt("start", "end").alias("excerpt"),
    )
    source = F.when(
        F.col("source_id") < F.col("own.doc_id"),
        extract_excerpt("source_start", "source_end"),
    )
    # Avoid renaming columns of the texts so that both joins reuse the same shuffle exchange.
    joined = excerpts.alias("own").join(
        texts.alias("other"), F.col("source_id") == F.col("other.doc_id")
    )
    return joined.select(
        "own.doc_id",
        "text_hash",
        "source_id",
        "start",
        "excerpt",
        source.alias("source"),
    )


def _classify_passages(pairs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return verified ranges with their ``source_id``, and unmatched passages with a content hash."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in split_batch(batch, batch["excerpt"], batch["source"]):
                yield from _classify_batch(chunk, rule)

    return map_batches(pairs, process_batches, f"{_INTERVALS_SCHEMA}, source_id bigint")


def _classify_batch(pairs: pa.RecordBatch, rule: PassageRule) -> Iterator[Columns]:
    texts = TextBatch(pairs["excerpt"])
    excerpt = WordBatch(texts, ALPHABET)
    source = WordBatch(TextBatch(pairs["source"]), ALPHABET)
    starts = excerpt.window_starts(rule.words)
    is_duplicate, first_words, last_words = _verify_passages(
        excerpt, source, starts, rule
    )
    offset_shifts = pairs["start"].to_numpy() - texts.offsets[:-1]

    def build_span_columns(first_indices: np.ndarray, last_indices: np.ndarray) -> dict:
        rows = excerpt.owners[first_indices]
        return {
            **{
                name: pairs[name].take(rows)
                for name in ("doc_id", "text_hash", "source_id")
            },
            "start": excerpt.starts[first_indices] + offset_shifts[rows],
            "end": excerpt.ends[last_indices] + offset_shifts[rows],
        }

    first_words = first_words[is_duplicate]
    last_words = last_words[is_duplicate]
    is_boundary = np.ones(len(first_words) + 1, bool)
    is_boundary[1:-1] = first_words[1:] > last_words[:-1]
    first_words = first_words[is_boundary[:-1]]
    last_words = last_words[is_boundary[1:]]
    yield {
        **build_span_columns(first_words, last_words),
        "signature": pa.nulls(len(first_words), pa.int64()),
    }

    unmatched_starts = starts[~is_duplicate]
    yield {
        **build_span_columns(unmatched_starts, unmatched_starts + rule.words - 1),
        "signature": hash_windows(excerpt.hashes, rule.words)[unmatched_starts].view(
            np.int64
        ),
        "source_id": pa.nulls(len(unmatched_starts), pa.int64()),
    }


def _verify_passages(
    excerpt: WordBatch, source: WordBatch, starts: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each passage duplicates one in its source, and its first and last shared word.

    A passage without an exact match is aligned to the source on both its first and its last shared
    shingle, to handle inserted or deleted words.
    """
    is_duplicate = _find_in_source(excerpt, source, rule.words)[1] >= 0
    first_words = starts.copy()
    last_words = starts + rule.words - 1

    excerpt_pos, source_pos = _find_in_source(excerpt, source, rule.shingle_words)
    excerpt_pos = excerpt_pos[source_pos >= 0]
    source_pos = source_pos[source_pos >= 0]
    first_match = np.searchsorted(excerpt_pos, starts)
    last_match = np.searchsorted(excerpt_pos, starts + rule.shingles) - 1
    source_has_passage = source.counts[excerpt.owners[starts]] >= rule.words
    candidates = np.flatnonzero(
        ~is_duplicate & (first_match <= last_match) & source_has_passage
    )
    first_words[candidates] = excerpt_pos[first_match[candidates]]
    last_words[candidates] = (
        excerpt_pos[last_match[candidates]] + rule.shingle_words - 1
    )

    excerpt_hashes, source_hashes = (
        hash_windows(words.hashes, rule.shingle_words) for words in (excerpt, source)
    )
    shingle_offsets = np.arange(rule.shingles)
    shifts = source_pos - excerpt_pos
    misaligned = candidates[
        shifts[first_match[candidates]] != shifts[last_match[candidates]]
    ]
    for indices, anchors in ((candidates, first_match), (misaligned, last_match)):
        for chunk in np.split(
            indices, range(_PASSAGES_PER_BATCH, len(indices), _PASSAGES_PER_BATCH)
        ):
            chunk_starts = starts[chunk]
            rows = excerpt.owners[starts[chunk]]
            bounds = source.firsts[rows], source.firsts[rows + 1] - rule.words
            aligned_starts = np.clip(chunk_starts + shifts[anchors[chunk]], *bounds)
            similarity = _jaccard_similarity(
                excerpt_hashes[chunk_starts[:, None] + shingle_offsets],
                source_hashes[aligned_starts[:, None] + shingle_offsets],
            )
            is_duplicate[chunk] |= similarity >= rule.similarity
    return is_duplicate, first_words, last_words


def _find_in_source(
    excerpt: WordBatch, source: WordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``width``-word window's start and its first match in that row's source, or -1."""

    def build_lookup_keys(words: WordBatch) -> tuple[np.ndarray, pa.Array]:
        starts = words.window_starts(width)
        row_hashes = splitmix64(words.owners[starts].astype(np.uint64), 0)
        return starts, pa.array(hash_windows(words.hashes, width)[starts] ^ row_hashes)

    (excerpt_pos, excerpt_keys), (source_pos, source_keys) = build_lookup_keys(
        excerpt
    ), build_lookup_keys(source)
    return (
        excerpt_pos,
        np.append(source_pos, -1)[
            pc.index_in(excerpt_keys, source_keys).fill_null(-1).to_numpy()
        ],
    )


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of two matrices, treating each row as a set."""

    def count_distinct(rows: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(rows)), axis=1)

    union_size = count_distinct(np.hstack([left, right]))
    return (count_distinct(left) + count_distinct(right) - union_size) / union_size
