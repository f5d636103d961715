"""Tests for the count and feed audits, checked against hand-computed results."""

import datetime as dt

from rollcall.plans.audience.events import event_reschedules
from rollcall.plans.count_log.drift import count_inflation, count_state_growth
from rollcall.plans.feed.flow import redelivery_gaps
from tests.support import add_file, at, to_sorted_tuples

SECONDS_PER_DAY = 86_400


def test_classifies_yes_responses_as_active_withdrawn_duplicate_or_unattributed(
    spark, tmp_path
):
    rsvps = [
        ("ann", "yes"),
        ("ann", "yes"),
        ("bob", "yes"),
        ("bob", "no"),
        (None, "yes"),
    ]
    rsvps += [("cy", "no"), ("cy", "yes"), ("di", "no")]
    rows = [
        {"doc_id": n, "archived_at": at(n), "member_id": member, "response": response}
        | {"group_id": "g", "event_id": "e"}
        for n, (member, response) in enumerate(rsvps)
    ]
    add_file(tmp_path, "rsvp_archive", rows)
    assert to_sorted_tuples(count_inflation(spark, str(tmp_path))) == [
        ("g", 5, 2, 1, 1, 1, 2.5)
    ]


def test_state_retains_inactive_keys(spark, tmp_path):
    rsvps = [(4, "ab", "yes"), (10, "ab", "yes"), (10, "ab", "no")]
    rsvps += [(11, "ab", "no"), (25, "c", None)]
    rows = [
        {
            "archived_at": at(day * SECONDS_PER_DAY),
            "group_name": name,
            "response": response,
        }
        for day, name, response in rsvps
    ]
    add_file(tmp_path, "rsvp_archive", rows)
    assert to_sorted_tuples(count_state_growth(spark, str(tmp_path))) == [
        (dt.date(1970, 1, 5), 2, 2, 2, 9),
        (dt.date(1970, 1, 12), 1, 0, 2, 9),
        (dt.date(1970, 1, 26), 1, 1, 3, 10),
    ]


def test_yes_response_for_previous_start_time_is_unconfirmed(spark, tmp_path):
    rsvps = [("moved", member, "yes", 100) for member in ("ann", "bob", "cy")]
    rsvps += [("moved", "bob", "yes", 200), ("moved", "cy", "no", 200)]
    rsvps += [("back", "ann", "yes", start) for start in (100, 200, 100)]
    rows = [
        {
            "message_id": n,
            "mtime": str(n),
            "response": response,
            "member": {"member_id": member},
        }
        | {"event": {"event_id": event, "time": str(start * 1_000)}}
        for n, (event, member, response, start) in enumerate(rsvps)
    ]
    add_file(tmp_path, "rsvp_messages", rows)
    assert to_sorted_tuples(event_reschedules(spark, str(tmp_path))) == [
        ("moved", at(100), at(200), 2, 1)
    ]


def test_redelivery_gaps_are_bucketed_by_next_power_of_two(spark, tmp_path):
    deliveries = [
        (1, 0, "yes"),
        (2, 1, "yes"),
        (2, 1, "yes"),
        (3, 4, "yes"),
        (4, 4.5, "yes"),
    ]
    deliveries += [(5, 8, "yes"), (6, 9, "no")]
    rows = [
        {
            "message_id": n,
            "timestamp": at(seconds),
            "response": response,
            "rsvp_id": "r",
            "mtime": "0",
        }
        for n, seconds, response in deliveries
    ]
    add_file(tmp_path, "rsvp_messages", rows)
    assert to_sorted_tuples(redelivery_gaps(spark, str(tmp_path))) == [
        (1, 1, 0.25),
        (4, 1, 0.5),
        (8, 2, 1.0),
    ]
