"""Check that physical query plans scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from enrichflow.operators.documents import flatten_documents
from enrichflow.operators.outcomes import to_history_rows
from enrichflow.operators.responses import get_response_outcomes
from enrichflow.queries import (
    changes,
    demographics,
    documents,
    fetching,
    history,
    responses,
)
from enrichflow.sources.dataset import Dataset
from tests.support import physical_plan, settings


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def test_flattening_uses_only_scan_and_projection(spark, small_tables):
    flattened_df = flatten_documents(
        Dataset(spark, small_tables)["person_documents"], F.current_date()
    )
    assert set(operators(flattened_df)) <= {"Scan", "ColumnarToRow", "Project"}


def test_filtering_outcomes_does_not_reparse_payloads(spark, small_tables):
    history_df = to_history_rows(
        get_response_outcomes(Dataset(spark, small_tables)["person_responses"])
    )
    assert set(operators(history_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Generate",
        "Filter",
        "Project",
    }
    assert (
        sum("from_json" in node for node in physical_plan(history_df).split("\n\n"))
        == 1
    )


def test_change_detection_prunes_columns_and_shuffles_each_table_once(
    spark, small_tables
):
    changes_df = changes.detect_changes(spark, small_tables)
    plan = physical_plan(changes_df)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "vanid:bigint",
        "vanid:bigint,date_updated:string",
        "vanid:bigint,datemodified:timestamp_ntz",
    ]
    assert plan.count("PushedFilters: [IsNotNull(vanid)]") == 3
    nodes = operators(changes_df)
    pre_shuffle_nodes = [
        node for node, next_node in zip(nodes, nodes[1:]) if next_node == "Exchange"
    ]
    assert pre_shuffle_nodes == ["HashAggregate"] * 3


def test_single_attribute_query_prunes_unused_columns(spark, small_tables):
    plan = physical_plan(documents.date_prefix(spark, small_tables))
    assert "ReadSchema: struct<vanid:bigint,dateofbirth:string>" in plan


def test_latest_response_is_selected_without_reading_payload(
    spark, small_tables, monkeypatch
):
    plans = []

    def capture_plan(df, label):
        plans.append(physical_plan(df))
        return df

    monkeypatch.setattr("enrichflow.operators.responses.stage_in_scratch", capture_plan)
    fetching.lookup_stored_responses(spark, small_tables)
    assert "max(struct" in plans[0] and "payload" not in plans[0]


def test_sampling_applies_partial_window_limit_before_shuffle(spark, small_tables):
    plan = physical_plan(demographics.audit_sample(spark, small_tables))
    assert "row_number(), 20, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        demographics.hub_demographics,
        demographics.monthly_hub_membership,
        demographics.role_representation,
        documents.apply_label_rules,
        documents.custom_field_catalog,
        fetching.lookup_join,
        fetching.lookup_stored_responses,
        history.daily_backlog,
        history.edit_sync_lag,
        history.reconcile_with_source,
        responses.payload_schema_drift,
        responses.run_counts,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_tables, query):
    operator_names = " ".join(operators(query(spark, small_tables)))
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", operator_names)
