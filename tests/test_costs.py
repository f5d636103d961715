"""Test shuffle volume, write volume and skew using Spark task metrics."""

import itertools
import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from rollcall.operators.bipartite import find_k_core_edges
from rollcall.operators.coarsening import coarsen
from rollcall.operators.lookalikes import find_fuzzy_match_pairs
from rollcall.sources.tables import stream_table
from rollcall.stores.scratch import materialize
from rollcall.streaming.current_state import event_headcount_stream
from rollcall.streaming.lateness import LateMessageRouter
from rollcall.streaming.member_activity import (
    Cancellations,
    cancellation_match_stream,
    member_sessions_stream,
    newcomer_stream,
)
from rollcall.streaming.recovery import counts_resume_from_log
from tests.support import add_file, add_records, at, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


class Stage(NamedTuple):
    shuffled: int
    written: int
    read_by_task: list[int]
    most_made_by_a_task: int


@contextmanager
def recorded_stages(spark, folder: Path) -> Iterator[list[Stage]]:
    """Write Spark's event log to `folder` during the block and collect stage metrics on exit."""
    spark_context = spark.sparkContext._jsc.sc()
    stages = []
    conf = spark_context.conf().clone().set("spark.eventLog.compress", "false")
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield stages
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()

    tasks_by_stage = defaultdict(list)
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            tasks_by_stage[event["Stage ID"]].append(
                (
                    metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                )
            )
    for shuffled, written, read in (zip(*tasks) for tasks in tasks_by_stage.values()):
        stages.append(
            Stage(sum(shuffled), sum(written), list(read), max(shuffled + written))
        )


def assert_no_task_skew(stages, min_rows):
    large_stage_reads = [
        stage.read_by_task for stage in stages if sum(stage.read_by_task) >= min_rows
    ]
    assert large_stage_reads and all(
        max(reads) < sum(reads) / 2 for reads in large_stage_reads
    )


def test_fuzzy_matching_colocated_places_limits_shuffle_and_skew(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    places_df = spark.range(6_000, numPartitions=1).selectExpr(
        "id", "left(md5(string(id DIV 2)), 16) AS name", "48D AS lat", "11D AS lon"
    )
    with recorded_stages(spark, tmp_path) as stages:
        pairs = to_sorted_tuples(find_fuzzy_match_pairs(places_df, 100))
    assert pairs == [(n, n + 1, 0.0, 0) for n in range(0, 6_000, 2)]
    assert max(stage.most_made_by_a_task for stage in stages) < 120_000
    assert max(stage.shuffled for stage in stages) < 100 * 6_000


def test_coarsening_star_graph_avoids_task_skew(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "8"})
    edges_df = materialize(spark.range(1, 100_001).selectExpr("id AS a", "0L AS b"))
    mapping_df = materialize(
        spark.range(100_001).selectExpr("id AS node", "0L AS target")
    )
    with recorded_stages(spark, tmp_path) as stages:
        assert to_sorted_tuples(coarsen(edges_df, mapping_df, DataFrame.distinct)) == [
            (0, 0)
        ]
    assert_no_task_skew(stages, 100_000)


def test_cancellation_join_avoids_read_skew_on_hot_key(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "8"})
    responses = ["yes"] * 20_000 + ["no"]
    rows = [
        {"rsvp_id": "r", "mtime": str(n), "response": response}
        for n, response in enumerate(responses)
    ]
    add_file(tmp_path, "rsvp_messages", rows)
    with recorded_stages(spark, tmp_path) as stages:
        assert cancellation_match_stream(spark, str(tmp_path)).count() == 20_000
    assert_no_task_skew(stages, 20_000)


def test_cancellation_join_avoids_output_skew_on_many_to_many_key(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "8"})
    responses = ["yes"] * 200 + ["no"] * 200
    rows = [
        {"rsvp_id": "r", "mtime": str(n), "response": response}
        for n, response in enumerate(responses)
    ]
    add_file(tmp_path, "rsvp_messages", rows)
    with recorded_stages(spark, tmp_path) as stages:
        assert cancellation_match_stream(spark, str(tmp_path)).count() == 40_000
    assert max(stage.most_made_by_a_task for stage in stages) < 20_000


def test_cancellation_join_inputs_are_pruned_to_three_columns(spark, empty_data):
    pairs_df = Cancellations(spark).transform(
        stream_table(spark, empty_data, "rsvp_messages")
    )
    node = pairs_df._jdf.queryExecution().analyzed()
    while node.nodeName() != "Join":
        node = node.child()
    assert [side.output().size() for side in (node.left(), node.right())] == [3, 3]


def test_routing_joins_and_writes_each_message_once(spark, tmp_path):
    messages = [
        {
            "message_id": n,
            "timestamp": at(n),
            "mtime": str(n * 1_000) if n % 7 else None,
        }
        for n in range(3_000)
    ]
    add_file(tmp_path, "rsvp_messages", messages)
    with recorded_stages(spark, tmp_path) as stages:
        LateMessageRouter(spark).catch_up(
            stream_table(spark, str(tmp_path), "rsvp_messages")
        )
    # One shuffle deduplicates the messages; the other joins them to their watermarks.
    assert [stage.shuffled for stage in stages].count(3_000) == 2
    assert [stage.written for stage in stages if stage.written] == [3_000 // 20, 3_000]
    assert "Sort [destination" not in (tmp_path / "events").read_text()


def test_k_core_peeling_does_not_rewrite_core_every_iteration(spark, tmp_path):
    core_edges = list(itertools.product(range(1_000, 1_150), repeat=2))
    non_core_edges = [
        (member, member + step) for member in range(14) for step in range(3)
    ]
    edges_df = spark.createDataFrame(
        [*core_edges, *non_core_edges], "member int, event int"
    )
    with recorded_stages(spark, tmp_path) as stages:
        assert to_sorted_tuples(find_k_core_edges(edges_df, 3)) == core_edges
    assert sum(stage.written > 0 for stage in stages) > 8
    assert sum(stage.written for stage in stages) < 3.1 * len(core_edges)


def add_activity(data_dir, message_ids):
    """Add "yes" RSVPs from 20 members, two hours apart, each with a unique group and event."""
    messages = [
        {
            "member": {"member_id": f"m{n % 20}"},
            "event": {"event_id": f"e{n}"},
            "response": "yes",
        }
        | {
            "mtime": str(n * 7_200_000),
            "group": {"group_id": f"g{n}", "group_name": f"g{n}"},
        }
        for n in message_ids
    ]
    add_records(data_dir, messages, message_ids[0])
    rows = [
        {**message, "message_id": n, "timestamp": at(n)}
        for n, message in zip(message_ids, messages)
    ]
    add_file(data_dir, "rsvp_messages", rows)


@pytest.mark.parametrize(
    "job",
    [
        event_headcount_stream,
        member_sessions_stream,
        newcomer_stream,
        counts_resume_from_log,
    ],
)
def test_incremental_batch_shuffle_does_not_grow_with_history(spark, tmp_path, job):
    def count_shuffled_records(history_size):
        data_dir = tmp_path / str(history_size)
        history_rows = [
            {"member_id": f"m{n % 20}", "group_id": f"g{n}", "group_name": f"g{n}"}
            | {"response": "yes", "response_count": 1, "batch_id": 0}
            for n in range(history_size)
        ]
        for table in ("rsvp_archive", "count_log"):
            add_file(data_dir, table, history_rows)
        add_activity(data_dir, range(history_size))
        job(spark, str(data_dir), str(data_dir / "job"))
        add_activity(data_dir, range(history_size - 10, history_size + 10))
        with recorded_stages(spark, data_dir) as stages:
            job(spark, str(data_dir), str(data_dir / "job"))
        return sum(stage.shuffled for stage in stages)

    assert 0 < count_shuffled_records(6_000) <= 1.2 * count_shuffled_records(200)
