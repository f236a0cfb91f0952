"""Test quality metrics against a reference implementation and the classifier on held-out labels."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrichflow.llm.quality import (
    drop_low_quality,
    fit_platt_scaling,
    build_quality_report,
    train_quality_model,
)
from enrichflow.llm.queries import quality_rules
from enrichflow.sources.dataset import Dataset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    tokenize_whitespace,
)
from tests.support import to_multiset

LABELS_SCHEMA = "doc_id bigint, quality int"


def counts(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    fails_rules = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        *word_stats,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def test_counts_match_reference_and_only_rules_apply_without_usable_labels(
    spark, folder
):
    repeated_text = random_text("twice", 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a",
            "a a a a",
            "a b c\na b c\n \n \na b c\r\nA b c",
            "#1 <b>|</b> 100% $&*",
        ),
        *(random_text("enough", size) for size in (49, 50, 120_000)),
        *(
            f"{repeated_text} {random_text('between', size)} {repeated_text}"
            for size in (49, 50)
        ),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, None)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    unusable_labels = [(None, 1), (1, None), (2, 7), (3, 1), (999, 0)]
    spark.createDataFrame(unusable_labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    assert to_multiset(quality_rules(spark, folder.path)) == to_multiset(
        (doc_id, *counts(text), not counts(text)[-1], 0.5) for doc_id, text in rows
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_labels(spark, medium_tables):
    dataset = Dataset(spark, medium_tables)
    is_holdout = F.col("doc_id") % 3 == 0
    model = train_quality_model(
        dataset["documents"], dataset["labels"].filter(~is_holdout), max_rows=250
    )
    scored_df = build_quality_report(dataset["documents"], model).join(
        dataset["labels"].filter(is_holdout), "doc_id"
    )
    passed_rules_df = scored_df.filter("NOT base_failed").select(
        "probability", "quality"
    )
    probability, label = np.array(passed_rules_df.collect()).T
    assert np.mean(probability[label == 1] >= 0.5) > 0.98
    assert np.mean(probability[label == 0] < 0.5) > 0.8
    assert np.mean((probability - label) ** 2) < 0.03


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.5 * margins + 1)))
    assert fit_platt_scaling(margins, labels.astype(float)) == pytest.approx(
        (0.5, 1), abs=0.05
    )
    slope, _ = fit_platt_scaling(np.array([-9.0, -8, 8, 9]), np.array([0.0, 0, 1, 1]))
    assert 0 < slope < 1
    assert fit_platt_scaling(np.array([-1.0, 1]), np.array([1.0, 0])) == (1, 0)


def test_filter_preserves_columns_and_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert drop_low_quality(empty_df, model).isEmpty()
    docs = documents(
        spark,
        [
            (1, random_text(1, 60)),
            (1, random_text(1, 60)),
            (2, None),
            (None, random_text(2, 60)),
        ],
    )
    filtered_df = drop_low_quality(docs, model)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [(1,), (1,), (None,)]
    )
    assert_columns_preserved(filtered_df, docs)
