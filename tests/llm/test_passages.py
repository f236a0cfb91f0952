"""Tests for substring deduplication, using injected duplicates and a brute-force search."""

import random
from collections import defaultdict

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from enrichflow.llm import passages
from enrichflow.llm.compact_windows import (
    find_compact_windows,
    intersect_intervals,
    compute_min_hash_intervals,
)
from enrichflow.llm.passages import (
    PassageRule,
    build_passage_dedup_report,
    remove_duplicate_passages,
)
from enrichflow.llm.queries import substring_dedup
from enrichflow.llm.stray_passages import find_residual_spans
from enrichflow.llm.texts import splitmix64
from enrichflow.sources.dataset import Dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    replace_words,
    lower,
    random_text,
    tokenize_whitespace,
)
from tests.support import to_multiset, physical_plan

TEXT_SPANS = np.array([[0, 400], [400, 405], [409, 409], [420, 1000]])


def word_ngrams(text, width):
    words = tokenize_whitespace(lower(text))
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width():
    def build_nodes(left, right):
        if right - left < 20:
            return []
        min_index = left + int(np.argmin(hashes[left:right]))
        return [
            *build_nodes(left, min_index),
            [left, min_index, right],
            *build_nodes(min_index + 1, right),
        ]

    hashes = splitmix64(np.arange(1000, dtype=np.uint64), 1)
    expected = [node for span in TEXT_SPANS.tolist() for node in build_nodes(*span)]
    assert find_compact_windows(hashes, TEXT_SPANS, 20).tolist() == expected


@pytest.mark.parametrize("vocabulary", [1, 5, 10_000])
def test_passages_share_signature_iff_all_min_hashes_match(vocabulary):
    tokens = np.random.default_rng(0).integers(vocabulary, size=1000).astype(np.uint64)
    intervals = intersect_intervals(
        [compute_min_hash_intervals(tokens, TEXT_SPANS, 20, seed) for seed in (0, 1)]
    )
    signatures = [
        (n, signature)
        for first, last, signature in zip(*intervals)
        for n in range(first, last + 1)
    ]
    assert [start for start, _ in signatures] == [*range(381), *range(420, 981)]

    min_hashes = [
        sliding_window_view(splitmix64(tokens, seed), 20).min(axis=1) for seed in (0, 1)
    ]
    pairs = {
        (signature, (min_hashes[0][start], min_hashes[1][start]))
        for start, signature in signatures
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_removes_duplicate_passages_and_passes_through_edge_case_rows(spark):
    passage = random_text("passage", 50)
    long_text = random_text("long", 30_000)
    other_text = random_text("other", 200)
    passage_prefix = " ".join(passage.split()[:43])
    unchanged_rows = [
        # Most of the passage's signatures first occur here, but the similarity is below the threshold.
        (1, f"{passage_prefix} {random_text(1, 60)}"),
        (2, f"{random_text(2, 70)} {passage} {random_text(3, 9)}"),
        (3, long_text),
        (4, f"{other_text} {other_text}"),
        (5, "spam " * 5000),
        (6, replace_words(other_text, *range(0, 200, 12))),
        (None, long_text),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    reformatted = passage.replace("a", "A").replace(" ", "  ")
    expected_by_row = {
        (7, f"é🌱 before\n{reformatted}\tafter"): "é🌱 before\n\tafter",
        (8, long_text): "",
        (9, f"own {replace_words(other_text, 40, 100, 160)} words"): "own  words",
        (9, "Another text under the same id"): "Another text under the same id",
        (10, "spam " * 60): " ",
    }
    docs_df = documents(spark, [*unchanged_rows, *expected_by_row] * 2)
    result_df = remove_duplicate_passages(docs_df)
    expected = [
        *unchanged_rows,
        *((doc_id, text) for (doc_id, _), text in expected_by_row.items()),
    ]
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(expected * 2)
    assert_columns_preserved(result_df, docs_df)


def test_removes_all_exact_duplicates_and_keeps_original_text(spark, small_tables):
    texts = dict(
        Dataset(spark, small_tables)["documents"].select("doc_id", "text").collect()
    )
    seen_ngrams = defaultdict(set)
    num_deduped_docs = 0
    for row in sorted(substring_dedup(spark, small_tables).collect()):
        text = texts.pop(row.doc_id)
        assert not word_ngrams(row.text, 50) & seen_ngrams[50]
        assert row.removed_chars == len(text) - len(row.text)
        assert row.has_repeats == (row.n_spans > 0) == (row.text != text)
        if row.has_repeats:
            assert (
                row.source_doc_id < row.doc_id and word_ngrams(text, 5) & seen_ngrams[5]
            )
            num_deduped_docs += 1
        for width in (5, 50):
            seen_ngrams[width] |= word_ngrams(text, width)
    assert not texts and 10 < num_deduped_docs < 60


def test_excerpt_joins_reuse_shuffle_exchange(spark, small_tables):
    range_exprs = ("0 AS start", "9 AS end", "0 AS source_start", "9 AS source_end")
    candidates_df = spark.range(1, 9).selectExpr(
        "id AS doc_id", "id - 1 AS source_id", *range_exprs
    )
    texts_df = Dataset(spark, small_tables)["documents"].select("doc_id", "text")
    pairs_df = passages._with_excerpts(candidates_df, texts_df)
    assert len(pairs_df.collect()) == 8 and "ReusedExchange" in physical_plan(pairs_df)


def test_empty_table(spark):
    assert build_passage_dedup_report(documents(spark, [])).isEmpty()


def shingle_sets(text, rule):
    words = tokenize_whitespace(lower(text))
    shingles = list(zip(*(words[offset:] for offset in range(rule.shingle_words))))
    return [
        set(shingles[start : start + rule.shingles])
        for start in range(len(words) - rule.words + 1)
    ]


def find_similar_passages(texts, rule):
    """Pair each passage with every similar passage in an earlier document, by brute force.

    Each pair is ``(doc_id, start, source_id, source_start)``, where the starts are word offsets.
    """
    all_passages = [
        (n, *entry)
        for n, text in texts
        for entry in enumerate(shingle_sets(text, rule))
    ]
    return [
        (doc_id, start, source_id, source_start)
        for doc_id, start, shingles in all_passages
        for source_id, source_start, source_shingles in all_passages
        if source_id < doc_id
        and len(shingles & source_shingles) / len(shingles | source_shingles)
        >= rule.similarity
    ]


def test_removes_near_duplicates_whose_signatures_first_occur_in_other_documents(spark):
    texts = []
    for seed in range(12):
        passage = random_text(f"shadowed {seed}", 50)
        near_duplicate = replace_words(passage, 25)
        # Each decoy differs from both passages at two positions; together they cover the shared shingles.
        decoys = [
            replace_words(passage, *positions)
            for positions in ((5, 11), (17, 32), (38, 44))
        ]
        texts += enumerate([*decoys, passage, near_duplicate], 10 * seed)
    rule = PassageRule()
    docs_df = documents(spark, texts)
    signatures = defaultdict(set)
    for row in passages._compute_interval_signatures(
        docs_df.select("doc_id", "text"), rule
    ).collect():
        signatures[row.doc_id].add(row.signature)
    similar_pairs = {
        (doc_id, source_id)
        for doc_id, _, source_id, _ in find_similar_passages(texts, rule)
    }
    expected = [(a, b, "") for a, b in similar_pairs if signatures[a] & signatures[b]]

    deduped_df = (
        build_passage_dedup_report(docs_df)
        .filter("has_repeats")
        .select("doc_id", "source_doc_id", "text")
    )
    assert len(expected) >= 10 and to_multiset(deduped_df) == to_multiset(expected)


def test_removes_near_duplicate_of_later_passage_in_source_document(spark):
    passage = random_text("later place", 50)
    decoys = [
        replace_words(passage, *positions)
        for positions in ((5, 11), (17, 32), (38, 44))
    ]
    source_text = " ".join(
        f"{part} {random_text(part, 80)}" for part in [*decoys, passage]
    )
    report_df = build_passage_dedup_report(
        documents(spark, [(1, source_text), (2, replace_words(passage, 25))])
    )
    assert to_multiset(report_df.select("doc_id", "text")) == to_multiset(
        [(1, source_text), (2, "")]
    )


@pytest.mark.parametrize(
    ("rule", "vocabulary", "edits"),
    [
        (PassageRule(), 500, 4),
        (PassageRule(12, 2, 0.7), 3, 25),
        (PassageRule(6, 1, 1.0), 9, 25),
    ],
)
def test_residual_spans_match_brute_force_search(spark, rule, vocabulary, edits):
    rng = random.Random(0)
    template = " ".join(rng.choices(random_text("template", vocabulary).split(), k=130))
    variants = [
        replace_words(template, *rng.sample(range(130), edits)) for _ in range(20)
    ]
    texts = [
        (n, text.split(" ", n % 7)[-1])
        for n, text in enumerate([*variants, variants[6]])
    ]
    excerpts_df = spark.createDataFrame(
        [(n, 0, 0, 0, 10_000, text.encode()) for n, text in texts],
        "doc_id bigint, text_hash bigint, start int, stray_start int, stray_end int, text binary",
    )
    removed_positions = defaultdict(set)
    for row in find_residual_spans(excerpts_df, rule).collect():
        text_bytes = texts[row.doc_id][1].encode()
        first, last = (
            text_bytes[:offset].count(b" ") for offset in (row.start, row.end)
        )
        removed_positions[row.doc_id].update(range(first, last + 1))

    shingles_by_doc = {n: shingle_sets(text, rule) for n, text in texts}
    extents = defaultdict(list)
    for doc_id, start, source_id, source_start in find_similar_passages(texts, rule):
        words, width = texts[doc_id][1].split(), rule.shingle_words
        shingle_starts = range(start, start + rule.shingles)
        shared_starts = [
            n
            for n in shingle_starts
            if tuple(words[n : n + width]) in shingles_by_doc[source_id][source_start]
        ]
        extents[doc_id, start].append(
            set(range(shared_starts[0], shared_starts[-1] + width))
        )
    duplicate_positions = defaultdict(set)
    for (doc_id, _), candidates in extents.items():
        assert any(extent <= removed_positions[doc_id] for extent in candidates)
        duplicate_positions[doc_id].update(*candidates)
    assert len(extents) > 100 and all(
        positions <= duplicate_positions[n]
        for n, positions in removed_positions.items()
    )
