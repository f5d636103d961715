"""Tests for the CLI, using local directories in place of external services."""

import json
import os
import time

import pytest

from rollcall.cli import main
from rollcall.sources.feed import read_feed, stream_feed
from rollcall.streaming.dashboard import Dashboard
from rollcall.streaming.end_to_end import Deployment
from tests.support import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def write_feed_file(feed_dir, name, *responses):
    """Write a feed file with one RSVP per response, followed by a synthetic server error page."""
    lines = [
        json.dumps({"group": {"group_name": "Chess"}, "response": r}) for r in responses
    ]
    feed_dir.mkdir(exist_ok=True)
    (feed_dir / name).write_text("\n".join([*lines, "<html>503</html>"]))


def command(name, *flags, **options):
    main(
        [
            name,
            *flags,
            *(f"--{key.replace('_', '-')}={value}" for key, value in options.items()),
        ]
    )


def read_chart_report(spark, reports_dir):
    return to_sorted_tuples(
        Dashboard(spark, str(reports_dir)).reports()[1].drop("refreshed_at")
    )


def test_deployment_resumes_from_checkpoint(spark, tmp_path):
    for name, responses in [("first.json", ["yes", "no"]), ("second.json", ["no"])]:
        write_feed_file(tmp_path / "feed", name, *responses)
        command("deploy", "--once", feed=tmp_path / "feed", folder=tmp_path / "live")
    assert read_chart_report(spark, tmp_path / "live" / "reports") == [
        (1, "Chess", 0, 2)
    ]
    assert read_feed(spark, str(tmp_path / "feed")).count() == 5


def test_live_deployment_runs_four_queries_with_processing_time_triggers(
    spark, tmp_path
):
    write_feed_file(tmp_path / "feed", "first.json", "yes")
    deployment = Deployment(spark, str(tmp_path / "live"))
    queries = list(deployment.start(stream_feed(spark, str(tmp_path / "feed"))))
    try:
        queries[0].processAllAvailable()
        assert [query.isActive for query in queries] == [True] * 4
        intervals = [
            query._jsq.streamingQuery().trigger().intervalMs() for query in queries
        ]
        assert intervals == [1_000, 20_000, 20_000, 10_000]
    finally:
        for query in queries:
            query.stop()
    assert deployment.topic.read().count() == deployment.quarantine.read().count() == 1


def test_jobs_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    command("jobs")
    assert "top_yes_no" in capsys.readouterr().out
    command("run", "top_yes_no", data=small_data, save=tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    with pytest.raises(SystemExit, match="no job"):
        command("run", "unknown", data=small_data)


def test_backdated_file_is_ingested_exactly_once_after_restart(spark, tmp_path):
    feed = tmp_path / "feed"
    topic = tmp_path / "topic"
    paths = {"quarantine": tmp_path / "rejected", "checkpoint": tmp_path / "producer"}
    write_feed_file(feed, "new.json", "yes")
    command("produce", "--once", feed=feed, topic=topic, **paths)
    write_feed_file(feed, "old.json", "no", "no")
    os.utime(feed / "old.json", (time.time() - 365 * 86_400,) * 2)
    for _ in range(2):
        command("produce", "--once", feed=feed, topic=topic, **paths)
        assert spark.read.parquet(str(topic)).count() == 3


def test_count_supports_from_latest_and_show_rows_options(spark, tmp_path, capsys):
    def publish_and_count(name, responses, *flags):
        write_feed_file(tmp_path / "feed", name, *responses)
        paths = {name: tmp_path / name for name in ("feed", "topic", "quarantine")}
        command("produce", "--once", checkpoint=tmp_path / "producer", **paths)
        paths = {name: tmp_path / name for name in ("topic", "archive", "count_log")}
        command(
            "count",
            "--once",
            *flags,
            checkpoint=tmp_path / "counter",
            show_rows=1,
            **paths,
        )

    publish_and_count("first.json", ["yes", "yes"], "--from-latest")
    publish_and_count("second.json", ["yes", "no", "waitlist"])
    log_df = spark.read.parquet(str(tmp_path / "count_log"))
    assert to_sorted_tuples(log_df.select("response_count")) == [(1,), (1,), (1,)]
    assert "2 more rows are not shown" in capsys.readouterr().out
