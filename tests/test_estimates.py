"""Tests that compare approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from enrichflow.operators.history import get_current_profiles
from enrichflow.queries import demographics, planning, responses
from enrichflow.queries.shared_sql import PROFILES
from enrichflow.reports.demographics import sample_profiles_by_hub
from enrichflow.reports.workload import estimate_rolling_contact_counts
from enrichflow.sources.dataset import Dataset
from tests.support import to_multiset, run_sql

EDITS_SQL = """
SELECT vanid, datemodified::DATE FROM contacts WHERE vanid IS NOT NULL AND datemodified IS NOT NULL
"""


def test_rolling_counts_are_within_five_percent(spark, data_dir):
    ids_by_day = defaultdict(list)
    for vanid, day in run_sql(EDITS_SQL, data_dir).fetchall():
        ids_by_day[day].append(vanid)
    rows = planning.approx_changed_contacts(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (day, len(ids)) for day, ids in ids_by_day.items()
    )
    for row in rows:
        for window_days in (1, 7, 30):
            days = (row.edit_date - timedelta(offset) for offset in range(window_days))
            exact_count = len({vanid for day in days for vanid in ids_by_day[day]})
            assert abs(row[f"contacts_{window_days}d"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_rolling_counts_stay_accurate_at_high_cardinality(spark):
    day = F.date_add(F.lit("2021-01-01"), (F.col("id") / 100_000).cast("int"))
    contacts_df = spark.range(700_000).select(
        F.col("id").alias("vanid"), day.alias("datemodified")
    )
    for index, row in enumerate(
        sorted(estimate_rolling_contact_counts(contacts_df).collect()), 1
    ):
        assert abs(row.contacts_1d / 100_000 - 1) < 0.05
        assert abs(row.contacts_7d / (index * 100_000) - 1) < 0.05


def test_most_edited_contacts_match_exact_counts(spark, data_dir):
    counts_by_month = defaultdict(Counter)
    for vanid, day in run_sql(EDITS_SQL, data_dir).fetchall():
        counts_by_month[day.replace(day=1)][vanid] += 1
    expected = [
        (month, rank, vanid, counts[vanid], counts.total())
        for month, counts in counts_by_month.items()
        for rank, vanid in enumerate(
            sorted(counts, key=lambda i: (-counts[i], i))[:10], 1
        )
    ]
    assert to_multiset(
        planning.approx_busiest_contacts(spark, data_dir)
    ) == to_multiset(expected)


def test_latency_percentiles_have_bounded_rank_error(spark, data_dir):
    sql = """
    SELECT hour(fetched_at), list(elapsed_ms ORDER BY elapsed_ms)
    FROM (SELECT DISTINCT * FROM person_responses) WHERE elapsed_ms IS NOT NULL GROUP BY ALL
    """
    latencies_by_hour = dict(run_sql(sql, data_dir).fetchall())
    rows = responses.approx_fetch_latency(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (hour, len(ms)) for hour, ms in latencies_by_hour.items()
    )
    for row in rows:
        for percentile in (50, 90, 99):
            values = latencies_by_hour[row.hour_of_day]
            estimate = row[f"p{percentile}_ms"]
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            rank_error = min(abs(rank - percentile / 100 * row.calls) for rank in ranks)
            assert rank_error <= 1 + 0.005 * row.calls


def test_sample_has_up_to_twenty_source_profiles_per_hub(spark, data_dir):
    sql = f"SELECT coalesce(hub, ''), vanid, dob, race, gender FROM {PROFILES}"
    profiles = run_sql(sql, data_dir).fetchall()
    hub_sizes = Counter(profile[0] for profile in profiles)
    sample_df = demographics.audit_sample(spark, data_dir)
    assert to_multiset(
        sample_df.select("hub", "vanid", "dob", "race", "gender")
    ) <= to_multiset(profiles)
    assert to_multiset(
        sample_df.select("hub", "draw_no", "hub_contacts")
    ) == to_multiset(
        (hub, index + 1, size)
        for hub, size in hub_sizes.items()
        for index in range(min(20, size))
    )


def test_sample_depends_on_seed_but_not_row_order(spark, medium_tables):
    history_df = Dataset(spark, medium_tables)["sync_history"]
    sample = to_multiset(sample_profiles_by_hub(get_current_profiles(history_df)))
    assert (
        to_multiset(
            sample_profiles_by_hub(get_current_profiles(history_df.orderBy(F.rand(1))))
        )
        == sample
    )
    assert (
        to_multiset(sample_profiles_by_hub(get_current_profiles(history_df), seed=1))
        != sample
    )


def test_sample_is_not_biased_toward_low_or_high_ids(spark):
    blank_columns = {name: F.lit("") for name in ("dob", "race", "gender")}
    hub = (F.col("vanid") % 100).cast("string")
    profiles_df = (
        spark.range(20_000).toDF("vanid").withColumns({"hub": hub, **blank_columns})
    )
    assert (
        900 < sample_profiles_by_hub(profiles_df).filter("vanid < 10000").count() < 1100
    )
