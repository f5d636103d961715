"""Test sketch-based estimates against exact results."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from rollcall.plans.feed.flow import approx_delay_quantiles
from rollcall.plans.places.regions import (
    approx_members_by_place,
    approx_rolling_active_members,
)
from rollcall.sql_text import load_statement
from tests.support import at, records, run_sql, to_sorted_tuples

VISITS_SQL = """
SELECT group_country, group_state, group_city, archived_at::DATE, member_id FROM rsvp_archive
"""


@pytest.fixture(params=["awkward_data", "large_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates, members_by_key):
    assert {row[:-1] for row in estimates} == set(members_by_key)
    for *key, estimate in estimates:
        exact_count = len(members_by_key[tuple(key)])
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_members_by_place(spark, data):
    members_by_key = defaultdict(set)
    for country, _, _, day, member in to_sorted_tuples(run_sql(VISITS_SQL, data)):
        if member is not None:
            week_start = day - dt.timedelta(days=day.weekday())
            rollup_keys = [
                ("week", country, week_start),
                ("country", country, None),
                ("world", None, None),
            ]
            for key in rollup_keys:
                members_by_key[key].add(member)
    assert_close_counts(
        to_sorted_tuples(approx_members_by_place(spark, data)), members_by_key
    )


def test_rolling_active_members(spark, data):
    visits = to_sorted_tuples(run_sql(VISITS_SQL, data))
    last_day = max(day for *_, day, _ in visits)
    members_by_key = defaultdict(set)
    for *city_key, day, member in visits:
        if member is not None:
            for day_offset in range(min(28, (last_day - day).days + 1)):
                members_by_key[*city_key, day + dt.timedelta(days=day_offset)].add(
                    member
                )
    assert_close_counts(
        to_sorted_tuples(approx_rolling_active_members(spark, data)), members_by_key
    )


def test_delay_quantiles(spark, data):
    delays = defaultdict(list)
    message_times = run_sql(load_statement("flat_messages"), data).select(
        ["timestamp", "answered_ms"]
    )
    for message in records(message_times.drop_null()):
        arrived_ms = (message["timestamp"] - at(0)) // dt.timedelta(milliseconds=1)
        for day in (message["timestamp"].date(), None):
            delays[day].append(arrived_ms - message["answered_ms"])

    estimates = to_sorted_tuples(approx_delay_quantiles(spark, data))
    assert {day: count for day, count, *_ in estimates} == {
        d: len(v) for d, v in delays.items()
    }
    for day, count, *quantiles in estimates:
        sorted_delays = sorted(delays[day])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.002) * count))
            max_rank = min(count, math.ceil((probability + 0.002) * count))
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )
