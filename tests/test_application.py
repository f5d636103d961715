"""Streaming tests for the producer, counting job and dashboard, with hand-computed results."""

import json
import re
import time

import pytest
from hypothesis import settings
from rollcall.schema import COUNT_LOG
from rollcall.sources import tables
from rollcall.sources.tables import stream_table
from rollcall.streaming.dashboard import Dashboard, report_refresh
from rollcall.streaming.end_to_end import Deployment, feed_to_dashboard
from rollcall.streaming.producer import feed_to_topic
from tests.support import add_file, add_records, at, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")

CHESS = {
    "group_name": "Chess Club of the Upper West Side",
    "group_state": "NY",
    "group_lat": 40.75,
}
HIKERS = {"group_name": "Hikers", "group_lat": 51.52}
A, B = CHESS["group_name"], HIKERS["group_name"]


def make_rsvp(group, response):
    return {"group": group, "response": response}


# The truncated payload is synthetic test data.
BATCHES = [
    [
        make_rsvp(CHESS, "yes"),
        make_rsvp(CHESS, "yes"),
        make_rsvp(CHESS, "no"),
        make_rsvp(HIKERS, "yes"),
    ],
    [make_rsvp(CHESS, "yes"), make_rsvp(HIKERS, None), b'{"response":"yes","group":{'],
    [
        make_rsvp(CHESS, "no"),
        make_rsvp(HIKERS, "yes"),
        make_rsvp(HIKERS, "yes"),
        make_rsvp(HIKERS, "no"),
    ],
]
EXPECTED_LOG = [
    *[(0, A, "no", 1), (0, A, "yes", 2), (0, B, "yes", 1)],
    *[(1, A, "yes", 3), (1, B, None, 0), (1, None, None, 0)],
    *[(2, A, "no", 2), (2, B, "no", 1), (2, B, "yes", 3)],
]


@pytest.fixture
def topic(spark, tmp_path):
    for batch_id, payloads in enumerate(BATCHES):
        add_records(tmp_path, payloads, first_offset=10 * batch_id)
    return stream_table(spark, str(tmp_path), "topic_records", max_files=1)


def collect_log_rows(log_df):
    return to_sorted_tuples(
        log_df.select("batch_id", "group_name", "response", "response_count")
    )


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "topic_records")


def test_producer_quarantines_malformed_lines_and_resumes(spark, tmp_path):
    def add_feed_lines(*lines):
        rows = [
            {"line_id": line_id, "received_at": at(0), "value": text}
            for line_id, text in lines
        ]
        add_file(tmp_path, "feed_lines", rows)

    def publish():
        return feed_to_topic(spark, str(tmp_path), str(tmp_path / "out"), max_files=1)

    # The malformed lines are synthetic test data.
    add_feed_lines((1, '{"response": "yes"}'), (2, "{} ok "))
    assert publish().count() == 1
    add_feed_lines((3, '{"response": "yes"}'), (4, ""))
    add_feed_lines((5, json.dumps("\u00e9")))
    published = to_sorted_tuples(publish().drop("payload"))
    assert published == [
        (1, "object", "yes"),
        (3, "object", "yes"),
        (5, "string", None),
    ]

    topic_df = spark.read.parquet(str(tmp_path / "out" / "topic"))
    assert to_sorted_tuples(topic_df.select("batch", "key")) == [
        (0, None),
        (1, None),
        (2, None),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert to_sorted_tuples(quarantine_df.select("line_id", "value")) == [
        (2, "{} ok "),
        (4, ""),
    ]


def log_rows(*rows):
    return [
        {
            "group_name": name,
            "response": "yes",
            "response_count": count,
            "batch_id": batch_id,
        }
        for batch_id, name, count in rows
    ]


def test_reports_handle_out_of_order_log_rows(spark, tmp_path):
    def append_and_refresh(*rows):
        add_file(tmp_path, "count_log", log_rows(*rows))
        return report_refresh(spark, str(tmp_path), str(tmp_path / "reports"))

    def collect_rankings(reports):
        return to_sorted_tuples(
            reports.select("rank_no", "group_name", "yes_response_count")
        )

    assert collect_rankings(append_and_refresh((5, "a", 1), (4, "b", 9))) == [
        (1, "a", 1)
    ]
    reports = append_and_refresh((3, "c", 99), (5, "d", 2), (5, "a", 1))
    assert collect_rankings(reports) == [(1, "d", 2), (2, "a", 1), (3, "a", 1)]
    reports = append_and_refresh((6, "e", 0))
    assert collect_rankings(reports) == [(1, "e", 0)]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", reports.first().refreshed_at)


def test_refresh_timestamp_advances_without_new_log_rows(spark, tmp_path):
    add_file(tmp_path, "count_log", log_rows((0, "a", 1)))
    dashboard = Dashboard(spark)
    refreshes = set()
    deadline = time.monotonic() + 60
    query = dashboard.start(
        stream_table(spark, str(tmp_path), "count_log"), every="1 second"
    )
    try:
        while len(refreshes) < 2 and time.monotonic() < deadline:
            refreshes.update(
                to_sorted_tuples(
                    dashboard.reports()[0].select("group_name", "refreshed_at")
                )
            )
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert [name for name, _ in refreshes] == ["a", "a"]


def test_report_refresh_raises_after_checkpoint_loss(spark, tmp_path):
    add_file(tmp_path, "count_log", log_rows((2, "new", 1)))
    previous_df = spark.createDataFrame(log_rows((1, "old", 1)), COUNT_LOG)
    Dashboard(spark, str(tmp_path / "reports")).publish(previous_df, 0)
    with pytest.raises(ValueError, match="already holds batches"):
        report_refresh(spark, str(tmp_path), str(tmp_path / "reports"))


def test_backfill_is_rate_limited_and_last_interval_is_one_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "TRIGGER_BYTES_PER_CORE", 1)
    for group in (CHESS, HIKERS):
        # The invalid JSON line is synthetic test data.
        lines = dict.fromkeys([0, 45], json.dumps(make_rsvp(group, "yes"))) | {999: "?"}
        add_file(
            tmp_path,
            "feed_lines",
            [{"received_at": at(s), "value": lines[s]} for s in lines],
        )
    reports = feed_to_dashboard(spark, str(tmp_path), str(tmp_path / "live"))
    assert to_sorted_tuples(reports.select("group_name", "response_count")) == [
        (A, 2),
        (B, 2),
    ]
    deployment = Deployment(spark, str(tmp_path / "live"))
    assert [row[0] for row in collect_log_rows(deployment.stores.count_log.read())] == [
        0,
        1,
        2,
        2,
    ]
    assert deployment.quarantine.read().count() == 2
