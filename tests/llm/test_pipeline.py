"""End-to-end pipeline tests on a corpus seeded with one test case per stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
)


def test_each_stage_handles_its_seeded_case_and_clean_documents_reach_source_mix(
    spark, folder, monkeypatch
):
    clean_texts = {
        doc_id: f"Shared footer\n{random_text(doc_id, 80)}" for doc_id in range(30)
    }
    low_quality_texts = {
        doc_id: random_text(doc_id, 80).replace(" ", "$$$ ") for doc_id in range(30, 45)
    }
    question = random_text("question", 20)
    seeded_texts = {
        50: clean_texts[1].split("\n")[1].replace(" ", "\t\t"),
        51: f"{random_text(51, 80)} {question}",
        **dict(enumerate(EDGE_CASE_TEXTS, 60)),
    }
    rows = [
        (doc_id, text, None)
        for doc_id, text in (clean_texts | low_quality_texts | seeded_texts).items()
    ]
    docs = documents(
        spark,
        [*rows, rows[2], (None, random_text("no id", 80), None)],
        ", source string",
    )
    labels = [(doc_id, int(doc_id in clean_texts)) for doc_id in range(5, 42)]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, question)], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")

    outputs, run_step = {}, corpus_pipeline.run_step

    def run_step_spy(df, label):
        outputs[label] = run_step(df, label)
        return outputs[label]

    monkeypatch.setattr(corpus_pipeline, "run_step", run_step_spy)
    copy_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, folder.path).collect()
    )

    *filter_steps, _ = outputs.values()
    assert all(step.rows.columns == docs.columns for step in filter_steps)
    assert [step.size for step in filter_steps] == [34, 34, 32, 31]
    retained_texts = dict(filter_steps[-1].rows.select("doc_id", "text").collect())
    assert retained_texts.keys() == {*clean_texts, None}
    assert [doc_id for doc_id, text in retained_texts.items() if "footer" in text] == [
        0
    ]
    assert copy_counts.keys() == retained_texts.keys() and sum(
        copy_counts.values()
    ) in (46, 47)


@pytest.mark.parametrize(
    "name, ids_left",
    [
        ("line_dedup", [1, 1, 2, 3, 4, None]),
        ("simhash_dedup", [1, 2, None]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
    ],
)
def test_later_stages_handle_edge_case_rows_dropped_by_first_stage(
    spark, small_tables, name, ids_left
):
    rows = [
        *[(1, random_text("long", 20_000))] * 2,
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, "no id"),
    ]
    docs = documents(spark, rows)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, small_tables)
    assert Counter(row.doc_id for row in result.collect()) == Counter(ids_left)
    assert_columns_preserved(result, docs)


def test_all_stages_handle_empty_corpus(spark, folder):
    docs = documents(spark, [], ", source string")
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame([], "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame([], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    steps = corpus_pipeline.resume(spark, folder.path, f"{folder}/work")
    assert [step.size for step in steps.values()] == [0] * 5
    assert steps["source_mix"].rows.columns == [*docs.columns, "copy_no"]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_tables, medium_tables, folder, monkeypatch
):
    input_counts = []

    def halve_rows(spark, docs, sf_dir):
        input_counts.append(docs.count())
        fail_on_second_call = F.assert_true(
            F.lit(len(input_counts) != 2), "stopped while writing"
        )
        return (
            docs.orderBy("doc_id")
            .limit(input_counts[-1] // 2)
            .filter(fail_on_second_call.isNull())
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.resume(spark, small_tables, folder.path)
    steps = corpus_pipeline.resume(spark, small_tables, folder.path)
    assert input_counts == [input_counts[0], input_counts[0] // 2, input_counts[0] // 2]
    assert steps["second"].size == steps["second"].rows.count() == input_counts[0] // 4
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.resume(spark, medium_tables, folder.path)
