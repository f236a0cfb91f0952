"""Tests for benchmark overlap detection, checked against a brute-force search."""

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from enrichflow.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_overlaps,
)
from enrichflow.llm.queries import benchmark_overlap
from enrichflow.llm.queries_sql import BENCHMARK_OVERLAP
from enrichflow.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset

QUESTION = random_text("question", 25)
BENCHMARK_ITEMS = [
    *((item_id, QUESTION) for item_id in (10, 9, 9)),
    *enumerate(["Two words", "la " * 12, None, "?!"], 2),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(QUESTION.split()[3:end]) for end in (12, 13)),
    *(
        "ends with two",
        "words begin",
        "TWO-words, two\nwords two",
        "la " * 9,
        "la " * 500,
    ),
    f"{random_text(1, 90_000)} {QUESTION.replace(' ', '; ')} two words",
]


def make_benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    ("length", "vocabulary"), [(1, 50), (2, 9), (5, 3), (10, 2), (300, 1)]
)
def test_search_finds_every_occurrence(length, vocabulary):
    rng = np.random.default_rng(length)
    words = rng.integers(vocabulary, size=3000)
    words[::701] = -1
    patterns = np.unique(rng.integers(vocabulary, size=(30, length)), axis=0)
    matches = [
        pair for block in PatternSet(patterns).search(words) for pair in zip(*block)
    ]
    expected_mask = (sliding_window_view(words, length)[:, None] == patterns).all(
        axis=2
    )
    assert matches and sorted(matches) == list(zip(*np.nonzero(expected_mask)))


def test_report_matches_reference_sql(spark, small_tables, folder):
    documents(spark, enumerate(TEXTS)).write.parquet(f"{folder}/documents.parquet")
    make_benchmark(spark, BENCHMARK_ITEMS).write.parquet(f"{folder}/benchmark.parquet")
    for input_dir in (small_tables, folder.path):
        assert_matches_sql(
            benchmark_overlap(spark, input_dir), BENCHMARK_OVERLAP, input_dir
        )


def test_sharded_benchmark_search_matches_single_scan(spark):
    docs_df = documents(spark, enumerate(TEXTS))
    benchmark_df = make_benchmark(spark, BENCHMARK_ITEMS)
    sharded_df = find_overlaps(docs_df, benchmark_df, OverlapConfig(bytes_per_scan=250))
    assert sorted(sharded_df.collect()) == sorted(
        find_overlaps(docs_df, benchmark_df).collect()
    )


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_tables(spark):
    docs_df = documents(
        spark, [(1, "two words"), (1, "clean"), (None, None), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [(None, "two words")]))
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [(1, "clean"), (None, None), (None, None)]
    )
    assert_columns_preserved(clean_df, docs_df)
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 4
    assert drop_contaminated(
        documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
