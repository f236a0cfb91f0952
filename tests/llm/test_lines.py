"""Tests for line deduplication, checked against an all-pairs comparison."""

import random
import re
from itertools import combinations
from string import ascii_letters

import pytest
from pyspark.sql import functions as F

from enrichflow.llm import lines, stray_lines
from enrichflow.llm.lines import (
    LineDedupConfig,
    build_line_dedup_report,
    remove_duplicate_lines,
)
from enrichflow.llm.queries import line_dedup
from enrichflow.llm.steps import Checkpoint
from tests.llm.corpus import (
    assert_columns_preserved,
    find_connected_components,
    documents,
    replace_words,
    random_text,
)
from tests.support import to_multiset, physical_plan


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def find_pivot_edges(spark, texts, config):
    """Return the similarity edges found when the first text is the pivot for all the others."""
    pairs_df = spark.range(1, len(texts)).selectExpr("0L AS pivot", "id AS digest")
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "digest bigint, line string"
    )
    compared_df = lines._compare_with_pivots(
        Checkpoint(pairs_df, len(texts) - 1), lines_df, config
    )
    matches_df = compared_df.where("matches").select("pivot", "digest")
    return (
        stray_lines.link_unmatched_lines(compared_df, config.prices[0])
        .union(matches_df)
        .collect()
    )


def record_step_row_counts(monkeypatch, module):
    """Patch a module's ``run_step`` and return a dict that collects row counts by step label."""
    row_counts, run_step = {}, module.run_step

    def run_step_spy(df, label):
        step = run_step(df, label)
        row_counts[label] = step.size
        return step

    monkeypatch.setattr(module, "run_step", run_step_spy)
    return row_counts


def reference_buckets(config):
    """Compute the LSH buckets of the ``line`` column by ranking all of its shingles."""
    starts = f"sequence(1, greatest(length(line) - {config.shingle_chars} + 1, 1))"
    shingle_hash = (
        f"xxhash64(encode(substring(line, start, {config.shingle_chars}), 'UTF-32'))"
    )

    def min_hash(band, row):
        shift = 48 * row // config.hashes_per_band
        xor_mask = 2**64 * band // config.bands - 2**63 + 1
        rank = f"shiftleft({shingle_hash}, {shift}) ^ {xor_mask}L"
        return F.expr(f"array_min(transform({starts}, start -> {rank}))")

    band_rows = range(config.hashes_per_band)
    return F.array(
        *(
            F.xxhash64(*(min_hash(n, row) for row in band_rows))
            for n in range(config.bands)
        )
    )


@pytest.mark.parametrize(
    "rule", [LineDedupConfig(), LineDedupConfig(5, bands=3, hashes_per_band=2)]
)
def test_hash_cutoff_handles_typical_lines_in_one_pass_and_preserves_signatures(
    spark, monkeypatch, rule
):
    row_counts = record_step_row_counts(monkeypatch, lines)
    typical_lines = [
        random_text(n, 200).replace(" ", "🌱")[:n] for n in [*range(1, 60), 200, 500]
    ]
    # These have few distinct shingles, but only the first is detectable from its prefix.
    repetitive_lines = ["ab" * 500, "x" + "a" * 1000, "y" + "é" * 1000]
    texts = [*typical_lines, *repetitive_lines]
    docs_df = documents(spark, [*enumerate(texts), (100, "\n".join(texts[-5:] * 2))])
    expected_df = (
        docs_df.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .groupBy("line")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .select(
            F.xxhash64("line"),
            "doc_id",
            "copies",
            F.posexplode(reference_buckets(rule)),
        )
    )
    actual_df = lines._bucket_distinct_lines(docs_df, rule)
    assert to_multiset(
        actual_df.select("digest", "doc_id", "copies", F.posexplode("buckets"))
    ) == to_multiset(expected_df)
    assert row_counts["unsigned"] == 2


def test_prunes_near_duplicates_too_distant_from_all_unmatched_lines(
    spark, monkeypatch
):
    row_counts = record_step_row_counts(monkeypatch, stray_lines)
    line = random_text("line", 60)
    near_duplicates = [replace_words(line, position) for position in range(20)]
    unmatched_lines = [
        replace_words(line, *range(30)),
        replace_words(line, *range(30)) + "!",
    ]
    edges = find_pivot_edges(
        spark, [line, *near_duplicates, *unmatched_lines], LineDedupConfig()
    )
    assert to_multiset(edges) == to_multiset(
        [*((0, line_id) for line_id in range(1, 21)), (21, 22)]
    )
    assert row_counts["followers"] == len(unmatched_lines)


def test_large_near_duplicate_cluster_matches_reference_without_python_udfs(
    spark, monkeypatch
):
    plans, run_step = [], lines.run_step

    def run_step_spy(df, label):
        plans.append(physical_plan(df))
        return run_step(df, label)

    monkeypatch.setattr(lines, "run_step", run_step_spy)
    monkeypatch.setattr(stray_lines, "run_step", run_step_spy)
    monkeypatch.setattr(stray_lines, "_STRAYS_PER_TILE", 16)
    # Each line is an edit of an earlier one, so no single pivot matches most of them.
    rng = random.Random(0)
    texts = [random_text("first", 50)]
    for _ in range(250):
        texts.append(
            replace_words(rng.choice(texts), *rng.sample(range(50), rng.randint(1, 4)))
        )
    shingle_sets = dict(enumerate(map(shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    root_ids = set(find_connected_components(shingle_sets, edges).values())

    # With these bands, every similar pair shares a bucket.
    report_df = build_line_dedup_report(
        documents(spark, enumerate(texts)), LineDedupConfig(bands=16, hashes_per_band=2)
    )
    assert {
        row.doc_id for row in report_df.where("n_removed = 0").collect()
    } == root_ids
    assert 30 < len(root_ids) < 200
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize("percent, most_edits", [(60, 22), (80, 9), (100, 2)])
def test_prefix_filter_preserves_connected_components_at_threshold(
    spark, percent, most_edits
):
    # With a small alphabet, sets share many edits by chance and often barely meet the threshold.
    rng = random.Random(percent)
    letter_sets = [set(ascii_letters[:26])]
    for _ in range(300):
        edits = rng.sample(ascii_letters, rng.randint(most_edits // 3, most_edits))
        letter_sets.append(rng.choice(letter_sets) ^ set(edits))
    expected_edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(letter_sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    expected = find_connected_components(range(len(letter_sets)), expected_edges)
    assert 20 < len(set(expected.values())) < 250

    texts = ["".join(sorted(letters)) for letters in letter_sets]
    actual_edges = find_pivot_edges(
        spark, texts, LineDedupConfig(shingle_chars=1, similarity=percent / 100)
    )
    assert find_connected_components(range(len(letter_sets)), actual_edges) == expected


def test_large_bucket_of_lines_below_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    row_counts, run_step = [], stray_lines.run_step

    def run_step_spy(df, label):
        step = run_step(df, label)
        row_counts.extend([step.size] if label in ("meetings", "ends") else [])
        return step

    monkeypatch.setattr(stray_lines, "run_step", run_step_spy)
    rng = random.Random(0)
    template = random_text("template", 40)
    texts = [
        template,
        *(replace_words(template, *rng.sample(range(40), 8)) for _ in range(2000)),
    ]
    edges = find_pivot_edges(
        spark, [*texts, replace_words(texts[7], 3)], LineDedupConfig()
    )
    assert edges == [(7, 2001)] and 0 < sum(row_counts) < len(texts)


def test_default_bands_find_pairs_at_threshold_and_verification_rejects_pairs_below(
    spark, folder
):
    rows = []
    for i in range(600):
        num_shingles = 5 * [4, 20, 100][i % 3]
        line = random_text(i, 80).replace(" ", "🌱")[: num_shingles + 7]
        # Keeping 4/5 of the shingles gives a Jaccard similarity of exactly 0.8. Odd IDs keep one fewer.
        rows.append((i, f"{line}\n{line[: num_shingles * 4 // 5 + 7 - i % 2]}"))
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    deduped_ids = [
        row.doc_id
        for row in line_dedup(spark, folder.path).where("n_removed > 0").collect()
    ]
    assert len(deduped_ids) >= 0.97 * 300 and not any(
        doc_id % 2 for doc_id in deduped_ids
    )


def test_keeps_first_occurrence_and_passes_through_edge_case_rows(spark):
    line = random_text("line", 40)
    long_line = random_text("long", 20_000)
    expected_by_row = {
        (1, f"Menu\n\n{line}\nMenu\n \n{long_line}"): f"Menu\n\n{line}\n \n{long_line}",
        (2, f" Menu\r\nown\n{replace_words(line, 7)}\n\n"): "own\n\n",
        (2, "another text under the same id"): "another text under the same id",
        (3, replace_words(long_line, 5, 5000)): "",
        (4, "menu"): "menu",
        (5, None): None,
        (6, ""): "",
        (None, "Menu\nMenu"): "Menu\nMenu",
    }
    docs_df = documents(
        spark,
        [(*row, len(row[1] or "")) for row in expected_by_row] * 2,
        ", n_chars bigint",
    )
    result_df = remove_duplicate_lines(docs_df)
    expected = [
        (doc_id, text, len(text or "")) for (doc_id, _), text in expected_by_row.items()
    ]
    assert to_multiset(result_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected * 2
    )
    assert_columns_preserved(result_df, docs_df)


@pytest.mark.parametrize(
    "setting", [{"shingle_chars": 0}, {"bands": 0}, {"similarity": 80}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError):
        LineDedupConfig(**setting)


def test_empty_table(spark):
    assert build_line_dedup_report(documents(spark, [])).isEmpty()
