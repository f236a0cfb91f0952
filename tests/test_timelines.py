"""Test as-of joins and sessionization against brute-force results on random, skewed data."""

import random
from datetime import date, timedelta
from itertools import groupby

from enrichflow.operators import balance, timelines
from tests.support import parse_timestamp, to_multiset

CONTACT_IDS = [1, 1, 1, 2, 3, 4]


def random_days(seed, count):
    rng = random.Random(seed)
    days = (date(2021, 1, 1) + timedelta(rng.randrange(60)) for _ in range(count))
    return [(rng.choice(CONTACT_IDS), day) for day in days]


def random_timestamps(seed, count):
    """Generate (vanid, timestamp) pairs around a daylight saving time transition.

    Timestamps fall on ten-minute boundaries, with up to one microsecond of jitter.
    """
    rng = random.Random(seed)
    offsets = (
        timedelta(
            minutes=10 * rng.randrange(400), microseconds=rng.choice([0, 0, 1, -1])
        )
        for _ in range(count)
    )
    return [
        (rng.choice(CONTACT_IDS), parse_timestamp("2021-03-13") + offset)
        for offset in offsets
    ]


def test_as_of_join_returns_latest_value_on_or_before_date(spark, monkeypatch):
    monkeypatch.setattr(balance, "ROWS_PER_SALT", 2)
    rows = [*random_days(1, 300), (None, date(2021, 2, 1)), (1, None)]
    values = [(vanid, day, str(day)) for vanid, day in set(random_days(2, 30))]

    def get_latest_value(vanid, day):
        return max(
            (v for i, d, v in values if i == vanid and day and d <= day), default=None
        )

    expected = [(*row, get_latest_value(*row)) for row in rows]
    actual_df = timelines.with_value_as_of(
        spark.createDataFrame(rows, "vanid bigint, day date"),
        spark.createDataFrame(values, "vanid bigint, day date, value string"),
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_nearest_days_are_strictly_before_and_on_or_after_date(spark):
    rows = random_days(3, 300)
    events = random_days(4, 40)
    expected = [
        (
            vanid,
            day,
            max((d for i, d in events if i == vanid and d < day), default=None),
            min((d for i, d in events if i == vanid and d >= day), default=None),
        )
        for vanid, day in rows
    ]
    input_dfs = (
        spark.createDataFrame(days, "vanid bigint, day date") for days in (rows, events)
    )
    assert to_multiset(timelines.with_nearest_days(*input_dfs)) == to_multiset(expected)


def test_next_event_range_bounds_are_inclusive(spark):
    starts = random_timestamps(5, 900)
    events = random_timestamps(6, 500)
    tolerance = timedelta(minutes=30)
    expected = [
        (
            vanid,
            t,
            min(
                (e for i, e in events if i == vanid and t <= e <= t + tolerance),
                default=None,
            ),
        )
        for vanid, t in starts
    ]
    schema = "vanid bigint, time timestamp_ntz"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (starts, events))
    assert to_multiset(
        timelines.match_next_event(*input_dfs, tolerance)
    ) == to_multiset(expected)


def test_sessionization_is_independent_of_batch_boundaries(spark):
    edits = random_timestamps(7, 600)
    gap = timedelta(minutes=30)
    expected = []
    for vanid, contact_edits in groupby(sorted(edits), key=lambda edit: edit[0]):
        for index, (_, timestamp) in enumerate(contact_edits):
            if index == 0 or timestamp - expected[-1][2] > gap:
                expected.append([vanid, timestamp, timestamp, 0])
            expected[-1][2:] = timestamp, expected[-1][3] + 1

    def sessionize(rows):
        df = spark.createDataFrame(rows, "vanid bigint, datemodified timestamp_ntz")
        return timelines.join_bursts(timelines.partial_bursts(df, gap), gap)

    partial_sessions_df = sessionize(edits[:300]).union(
        sessionize([*edits[300:], (None, edits[0][1]), (1, None)])
    )
    assert to_multiset(timelines.join_bursts(partial_sessions_df, gap)) == to_multiset(
        expected
    )
