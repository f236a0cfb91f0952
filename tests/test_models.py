"""Tests that evaluate the models on held-out outcomes."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from enrichflow.functions.dates import sync_date
from enrichflow.models.error_templates import learn_templates
from enrichflow.models.forecast import forecast_load
from enrichflow.models.lapse import predict_lapse
from enrichflow.models.next_change import predict_next_change
from enrichflow.queries import planning
from enrichflow.queries.shared_sql import DAILY_ROWS
from enrichflow.schemas import EDITS_SCHEMA
from enrichflow.sources.dataset import Dataset
from tests.support import parse_timestamp, to_multiset, run_sql

CHANGES_SQL = """
SELECT vanid, bool_or(datemodified >= '2021-04-01' AND datemodified < '2021-06-30') AS changed,
    max(datemodified) FILTER (datemodified < '2021-04-01') AS latest
FROM contacts WHERE vanid IS NOT NULL GROUP BY vanid HAVING latest IS NOT NULL
"""

LAPSES_SQL = f"""
SELECT vanid, arg_max(coalesce(lower(active) = 'false', false), day) AS lapsed
FROM {DAILY_ROWS} GROUP BY vanid
HAVING max(day) >= '2021-01-01'
    AND arg_max(coalesce(lower(active), ''), day) FILTER (day < '2021-01-01') = 'true'
"""

DAILY_LOAD_SQL = (
    "SELECT datemodified::DATE, count(DISTINCT vanid) FROM contacts GROUP BY ALL"
)


def roc_auc(y_true: pd.Series, y_score: pd.Series) -> float:
    num_positives = y_true.sum()
    u_statistic = y_score.rank()[y_true].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(y_true) - num_positives))


def collect_scores(predictions_df):
    return dict(predictions_df.select("vanid", "score").collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (planning.predict_next_change, CHANGES_SQL),
        (planning.predict_member_lapse, LAPSES_SQL),
    ],
    ids=["change", "lapse"],
)
def test_predictions_have_expected_contacts_labels_and_score_range(
    spark, data_dir, query, sql
):
    rows = query(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in run_sql(sql, data_dir).fetchall()
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_change_scores_match_recency_baseline_auc_and_are_calibrated(
    spark, medium_tables
):
    predictions_pdf = planning.predict_next_change(spark, medium_tables).toPandas()
    joined_pdf = predictions_pdf.merge(run_sql(CHANGES_SQL, medium_tables).df())
    baseline_auc = roc_auc(joined_pdf.changed, joined_pdf.latest)
    assert roc_auc(joined_pdf.changed, joined_pdf.score) >= baseline_auc - 0.03
    assert abs(joined_pdf.score.mean() - joined_pdf.changed.mean()) <= 0.1


def test_change_scores_ignore_edits_after_cutoff(spark, small_tables):
    contacts_df = Dataset(spark, small_tables)["contacts"]
    cutoff = planning.CHANGE_CUTOFF
    before_cutoff_df = contacts_df.where(F.to_date("datemodified") < cutoff)
    expected = pytest.approx(
        collect_scores(predict_next_change(before_cutoff_df, cutoff)), abs=2e-6
    )
    assert collect_scores(predict_next_change(contacts_df, cutoff)) == expected


def test_scores_default_to_one_half_without_training_examples(spark):
    contacts_df = spark.createDataFrame(
        [(1, parse_timestamp("2021-03-30"))], EDITS_SCHEMA
    )
    assert to_multiset(
        predict_next_change(contacts_df, date(2021, 4, 1))
    ) == to_multiset([(1, False, 0.5)])


def test_lapse_scores_meet_minimum_auc(spark, medium_tables):
    predictions_pdf = planning.predict_member_lapse(spark, medium_tables).toPandas()
    assert roc_auc(predictions_pdf.lapsed, predictions_pdf.score) >= 0.62


def test_lapse_scores_ignore_rows_after_cutoff(spark, small_tables):
    history_df = Dataset(spark, small_tables)["sync_history"]
    cutoff = planning.LAPSE_CUTOFF
    is_holdout = sync_date(F.col("date_updated")) >= cutoff
    altered_df = history_df.withColumns(
        {
            name: F.when(is_holdout, "false").otherwise(F.col(name))
            for name in ("active", "hub_role")
        }
    )
    expected = pytest.approx(
        collect_scores(predict_lapse(altered_df, cutoff)), abs=2e-6
    )
    assert collect_scores(predict_lapse(history_df, cutoff)) == expected


def test_forecast_beats_four_week_mean_baseline(spark, medium_tables):
    load_by_day = dict(run_sql(DAILY_LOAD_SQL, medium_tables).fetchall())
    rows = planning.forecast_daily_changes(spark, medium_tables).collect()
    days = pd.date_range("2021-06-03", "2021-06-30").date
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (day, load_by_day.get(day, 0)) for day in days
    )
    baseline = (
        sum(
            load_by_day.get(day, 0)
            for day in pd.date_range("2021-05-06", "2021-06-02").date
        )
        / 28
    )
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= 0.9 * sum(abs(baseline - row.actual) for row in rows)


def test_forecast_ignores_edits_after_cutoff_and_is_zero_for_empty_input(
    spark, odd_tables
):
    contacts_df = Dataset(spark, odd_tables)["contacts"]
    cutoff = date(2021, 6, 3)

    def collect_forecast(edits_df):
        return to_multiset(forecast_load(edits_df, cutoff).drop("actual"))

    assert collect_forecast(contacts_df) == collect_forecast(
        contacts_df.where(F.to_date("datemodified") < cutoff)
    )
    assert [value for _, value in collect_forecast(contacts_df.limit(0))] == [0.0] * 28


def test_templates_mask_variable_tokens_and_keep_rare_messages(spark):
    # These error messages are synthetic.
    hosts = [f"host-{a}{b}" for a in "abcde" for b in "abcde"]
    messages = [
        f"502 gateway {host} timed out after {n} ms" for n, host in enumerate(hosts)
    ]
    messages += [
        '400 bad input\n  "some words"',
        '400 bad input\n  "words that were cut',
    ]
    messages += ["odd one", None]
    templates_df = learn_templates(
        spark.createDataFrame([(message,) for message in messages], "error string")
    )
    assert to_multiset(templates_df.drop("example")) == to_multiset(
        [
            (502, *["502 gateway <*> timed out after <*> ms"] * 2, 25),
            (400, "400 bad input", '400 bad input\n "<*>"', 2),
            (0, "odd one", "odd one", 1),
            (0, "", "", 1),
        ]
    )


def test_templates_cover_all_messages_with_few_distinct_causes(spark, data_dir):
    message_count_sql = """
    SELECT (SELECT count(*) FROM sync_errors) + count(DISTINCT response_id)
    FROM person_responses WHERE status >= 400
    """
    rows = planning.group_error_messages(spark, data_dir).collect()
    assert [(sum(row.messages for row in rows),)] == run_sql(
        message_count_sql, data_dir
    ).fetchall()
    assert len({row.cause for row in rows}) <= 20
