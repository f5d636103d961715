"""Tests for stateful streaming jobs across micro-batches, restarts and replays."""

import math
import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollcall.sources import tables
from rollcall.sources.replay import replay_in_order
from rollcall.sources.tables import read_table, stream_table
from rollcall.sql_text import load_statement
from rollcall.stores.folders import Folder
from rollcall.stores.scratch import new_scratch_path
from rollcall.streaming import recovery
from rollcall.streaming.alerts import BurstAlerts, FloodAlerts, group_burst_alerts
from rollcall.streaming.current_state import (
    CurrentRsvps,
    CurrentTotals,
    EventHeadcounts,
)
from rollcall.streaming.lateness import LateMessageRouter
from rollcall.streaming.member_activity import (
    Cancellations,
    MemberSessions,
    NewMemberDetector,
    cancellation_match_stream,
    member_sessions_stream,
)
from rollcall.streaming.recovery import PlannedStop
from rollcall.streaming.subscription import (
    LatestSubscriber,
    RecordStore,
    rate_limited_catchup,
)
from rollcall.streaming.tallies import (
    DistinctCounts,
    HeavyHitterGroups,
    HourlyCounts,
    TrendingTopics,
)
from tests.support import (
    add_file,
    add_records,
    assert_same_rows,
    at,
    run_sql,
    to_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def run_with_crash_and_restart(job_factory, stream_df):
    """Fail after batch 1 is written but before it commits, then resume with a new job instance."""
    failing_job = job_factory()
    original_write_batch = failing_job.write_batch

    def write_and_fail(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise PlannedStop

    failing_job.write_batch = write_and_fail
    with pytest.raises(StreamingQueryException, match="PlannedStop"):
        failing_job.catch_up(stream_df)
    return job_factory().catch_up(stream_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("job", "table", "prior_table", "expected"),
    [
        (CurrentTotals, "count_log", None, "count_log_upsert"),
        (CurrentRsvps, "topic_records", "rsvp_messages", "rsvp_current_upsert"),
        (NewMemberDetector, "topic_records", "rsvp_archive", "newcomer_stream"),
        (DistinctCounts, "topic_records", None, "dedup_counts_stream"),
        (HourlyCounts, "rsvp_messages", None, "hourly_counts_stream"),
        (TrendingTopics, "rsvp_messages", None, "trending_topics_stream"),
        (MemberSessions, "rsvp_messages", None, "member_sessions_stream"),
        (Cancellations, "rsvp_messages", None, "cancellation_match_stream"),
        (EventHeadcounts, "rsvp_messages", None, "event_headcount_stream"),
        (BurstAlerts, "rsvp_messages", None, "group_burst_alerts"),
        (FloodAlerts, "rsvp_messages", None, "member_flood_alerts"),
    ],
)
def test_result_matches_sql_across_micro_batches_and_restart(
    spark, awkward_data, tmp_path, job, table, prior_table, expected
):
    df_or_spark = read_table(spark, awkward_data, prior_table) if prior_table else spark
    stream_df = stream_table(spark, awkward_data, table, max_files=1)
    result_df = run_with_crash_and_restart(
        lambda: job(df_or_spark, str(tmp_path)), stream_df
    )
    assert_same_rows(result_df, run_sql(load_statement(expected), awkward_data))

    job_without_checkpoint = job(df_or_spark, str(tmp_path))
    job_without_checkpoint.folder = str(tmp_path / "without_checkpoint")
    with pytest.raises(ValueError, match="already holds batches"):
        job_without_checkpoint.start(stream_df)


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_uses_rocksdb_unless_overridden(
    spark, awkward_data, configure, chosen
):
    provider = chosen and f"org.apache.spark.sql.execution.streaming.state.{chosen}"
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    job = HourlyCounts(spark)
    query = job.start(stream_table(spark, awkward_data, "rsvp_messages"))
    query.awaitTermination()
    for op in query.lastProgress.stateOperators:
        assert any(name.startswith("rocksdb") for name in op.customMetrics) == (
            chosen is None
        )
    assert_same_rows(
        job.result(), run_sql(load_statement("hourly_counts_stream"), awkward_data)
    )


@pytest.mark.parametrize(
    ("chosen", "stores"), [(None, 1), ("HDFSBackedStateStoreProvider", 4)]
)
def test_cancellations_use_minimum_state_stores_for_provider(
    spark, awkward_data, configure, chosen, stores
):
    provider = chosen and f"org.apache.spark.sql.execution.streaming.state.{chosen}"
    configure({"spark.sql.streaming.stateStore.providerClass": provider})
    job = Cancellations(spark)
    query = job.start(stream_table(spark, awkward_data, "rsvp_messages"))
    query.awaitTermination()
    state_operators = {op.operatorName: op for op in query.lastProgress.stateOperators}
    join_op = state_operators["symmetricHashJoin"]
    assert join_op.numStateStoreInstances == stores * join_op.numShufflePartitions
    assert_same_rows(
        job.result(), run_sql(load_statement("cancellation_match_stream"), awkward_data)
    )


def test_cancellations_resume_from_state_format_v2_checkpoint(
    spark, configure, tmp_path
):
    def ingest_and_get_matches(response, mtime):
        rsvp = {"rsvp_id": "r", "response": response, "mtime": mtime}
        add_file(tmp_path, "rsvp_messages", [rsvp])
        return to_sorted_tuples(
            cancellation_match_stream(spark, str(tmp_path), str(tmp_path / "job"))
        )

    configure({"spark.sql.streaming.join.stateFormatVersion": "2"})
    assert ingest_and_get_matches("no", "5000") == []
    configure({"spark.sql.streaming.join.stateFormatVersion": None})
    assert ingest_and_get_matches("yes", "2000") == [("r", at(2), at(5), 3_000)]


def test_cancellations_match_across_midnight_and_ignore_nulls_and_duplicates(
    spark, tmp_path
):
    day = 86_400_000
    rsvps = [
        *[
            ("a", "no", str(ms))
            for ms in (day - 1_000, day, day, 2 * day - 1_000, 2 * day - 999)
        ],
        *[("a", "yes", str(day - 1_000)), ("a", "yes", f"0{day - 1_000}")],
        *[("a", None, "0"), ("a", "Yes", "0"), ("a", "yes", None), ("a", "yes", "")],
        *[
            (None, "yes", "0"),
            (None, "no", "1000"),
            ("", "yes", "0"),
            ("", "no", "1000"),
        ],
    ]
    rows = [dict(zip(["rsvp_id", "response", "mtime"], rsvp)) for rsvp in rsvps]
    add_file(tmp_path, "rsvp_messages", [*rows, {}])
    assert to_sorted_tuples(cancellation_match_stream(spark, str(tmp_path))) == [
        ("", at(0), at(1), 1_000),
        ("a", at(86_399), at(86_400), 1_000),
        ("a", at(86_399), at(172_799), day),
    ]


def test_state_partition_count_falls_back_to_default_parallelism(
    spark, awkward_data, configure
):
    configure({"spark.sql.shuffle.partitions": None})
    query = HourlyCounts(spark).start(
        stream_table(spark, awkward_data, "rsvp_messages")
    )
    query.awaitTermination()
    partition_counts = {
        op.numShufflePartitions for op in query.lastProgress.stateOperators
    }
    assert partition_counts == {spark.sparkContext.defaultParallelism}
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_routing_watermark_handles_restart_and_slots_spanning_batches(
    spark, awkward_data, tmp_path
):
    messages = pq.read_table(Path(awkward_data) / "rsvp_messages.parquet")
    for record_batch in messages.sort_by("timestamp").to_batches(max_chunksize=230):
        add_file(tmp_path, "rsvp_messages", record_batch.to_pylist())
    stream_df = stream_table(spark, str(tmp_path), "rsvp_messages", max_files=1)

    def create_router():
        return LateMessageRouter(spark, str(tmp_path / "job"))

    result_df = run_with_crash_and_restart(create_router, stream_df)
    assert_same_rows(
        result_df, run_sql(load_statement("late_message_routing"), awkward_data)
    )
    assert to_sorted_tuples(create_router().main.read().select("route").distinct()) == [
        ("on_time",)
    ]
    assert to_sorted_tuples(create_router().side.read().select("route").distinct()) == [
        ("late",),
        ("no_time",),
    ]


def add_arrivals(data_dir, *arrivals):
    rows = [
        dict(zip(["message_id", "timestamp", "mtime"], arrival)) for arrival in arrivals
    ]
    add_file(data_dir, "rsvp_messages", rows)


def test_routing_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    add_arrivals(tmp_path, *[(1, at(1_000), "1000000")] * 2, (2, None, None))
    add_arrivals(tmp_path)
    add_arrivals(
        tmp_path, (1, at(2_000), "399000"), (3, at(2_000), ""), (None, at(2_000), None)
    )
    router = LateMessageRouter(spark)
    result_df = router.catch_up(
        stream_table(spark, str(tmp_path), "rsvp_messages", max_files=1)
    )
    assert to_sorted_tuples(result_df) == [
        (1, at(399), at(400), "late"),
        (1, at(1_000), None, "on_time"),
        (3, None, at(400), "no_time"),
        (None, None, at(400), "no_time"),
    ]
    assert router.main.batch_ids() == router.side.batch_ids() == [0, 1, 2]
    assert (router.main.read().count(), router.side.read().count()) == (1, 3)


def test_routing_recovers_from_crash_between_main_and_side_outputs(
    spark, tmp_path, monkeypatch
):
    original_rename = Folder.rename

    def fail_at_side_output(folder, source, target):
        if "/set_aside/" in f"{folder.path}/{target}":
            raise PlannedStop
        original_rename(folder, source, target)

    add_arrivals(tmp_path, (1, at(1), "1000"), (2, at(2), None))
    stream_df = stream_table(spark, str(tmp_path), "rsvp_messages")
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "rename", fail_at_side_output)
        with pytest.raises(StreamingQueryException, match="PlannedStop"):
            LateMessageRouter(spark, str(tmp_path / "job")).catch_up(stream_df)
    restarted = LateMessageRouter(spark, str(tmp_path / "job"))
    on_time = (1, at(1), None, "on_time")
    assert to_sorted_tuples(restarted.result()) == [on_time]
    assert to_sorted_tuples(restarted.catch_up(stream_df)) == [
        on_time,
        (2, None, None, "no_time"),
    ]


def add_answers(data_dir, first_id, minutes):
    base_row = {
        "member": {"member_id": "m"},
        "rsvp_group": {"group_id": "g"},
        "timestamp": at(0),
    }
    indexed = enumerate(minutes, first_id)
    rows = [
        {**base_row, "message_id": n, "mtime": str(minute * 60_000)}
        for n, minute in indexed
    ]
    add_file(data_dir, "rsvp_messages", rows)


def test_late_message_merges_two_sessions(spark, tmp_path):
    def run_sessions_job():
        result_df = member_sessions_stream(spark, str(tmp_path), str(tmp_path / "job"))
        return to_sorted_tuples(
            result_df.select("session_start", "session_end", "messages")
        )

    add_answers(tmp_path, 0, [0, 60])
    assert run_sessions_job() == [(at(0), at(0), 1), (at(3600), at(3600), 1)]
    add_answers(tmp_path, 2, [30])
    assert run_sessions_job() == [(at(0), at(3600), 3)]


def test_late_messages_retract_one_alert_and_emit_another(spark, tmp_path):
    def run_alerts_job():
        return to_sorted_tuples(
            group_burst_alerts(spark, str(tmp_path), str(tmp_path / "job"))
        )

    add_answers(tmp_path, 0, [24 * 60] * 10)
    assert run_alerts_job() == [("g", at(24 * 3600), 10, 0)]
    add_answers(tmp_path, 10, [0] * 48)
    assert run_alerts_job() == [("g", at(0), 48, 0)]


def test_arrival_time_watermark_bounds_dedup_state_without_dropping_late_rsvps(
    spark, tmp_path
):
    for day in (1, 2, 3):
        arrivals = [
            {"message_id": 10 * day + n, "mtime": "0", "timestamp": at(day * 86_400)}
            for n in (0, 0, 1)
        ]
        add_file(tmp_path, "rsvp_messages", arrivals)
    stream_df = stream_table(spark, str(tmp_path), "rsvp_messages", max_files=1)
    job = HourlyCounts(spark)
    query = job.start(stream_df.withWatermark("timestamp", "1 hour"))
    query.awaitTermination()

    assert to_sorted_tuples(job.result()) == [(at(0), None, 6, 0, 0, 6)]
    state_rows = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_rows["dedupe"] == 2


def test_subscriber_preserves_starting_offsets_after_restart(spark, tmp_path):
    def consume():
        existing_df = read_table(spark, str(tmp_path), "topic_records")
        subscriber = LatestSubscriber(existing_df, str(tmp_path / "job"))
        return to_sorted_tuples(
            subscriber.catch_up(stream_table(spark, str(tmp_path), "topic_records"))
        )

    add_records(tmp_path, [{"response": "no"}] * 3)
    assert consume() == []
    add_records(tmp_path, [{"response": "yes"}, {}], first_offset=3)
    assert consume() == [(0, 3, 4, 2, 1, 0)]


def assert_rate_limited(batch_ids, limit):
    """Check batch order, size and count, given ``batch_ids`` in required row consumption order."""
    batch_sizes = Counter(batch_ids)
    assert batch_ids == sorted(batch_ids)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values()) <= limit
    assert len(batch_sizes) <= 2 * math.ceil(len(batch_ids) / limit)


def test_catch_up_respects_rate_limit_and_offset_order(spark, awkward_data):
    stored_df = rate_limited_catchup(spark, awkward_data)
    expected = run_sql(load_statement("subscribed_records"), awkward_data)
    assert_same_rows(stored_df.drop("batch_id"), expected)
    assert_rate_limited([row[-1] for row in to_sorted_tuples(stored_df)], limit=100)


@pytest.mark.parametrize("backlog", [1, 67])
def test_catch_up_handles_small_backlogs(spark, tmp_path, backlog):
    add_records(tmp_path, [{}] * backlog)
    batch_ids = [
        row[-1] for row in to_sorted_tuples(rate_limited_catchup(spark, str(tmp_path)))
    ]
    assert len(batch_ids) == backlog
    assert_rate_limited(batch_ids, math.ceil(backlog / 4))


def test_replay_order_is_independent_of_file_modification_times(spark, tmp_path):
    add_records(tmp_path, [{}] * 30)
    backlog_df = read_table(spark, str(tmp_path), "topic_records")
    streams = list(replay_in_order(backlog_df, ["record_offset"], 10))
    scratch_root = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    for age, path in enumerate(
        sorted(scratch_root.glob("replay-*/segment=*/*.parquet"))
    ):
        os.utime(path, (1e9 - age * 1e6,) * 2)
    stored_df = RecordStore(spark).catch_up(*streams, *streams)
    assert [row[-1] for row in to_sorted_tuples(stored_df)] == [0] * 10 + [1] * 10 + [
        2
    ] * 10


def test_restart_recovery_preserves_null_malformed_and_duplicate_records(
    spark, tmp_path
):
    # The truncated payload is synthetic test data.
    payloads = [
        b'{"response":"yes"}',
        b'{"response":"yes"}',
        b'{"response":',
        b"",
        None,
    ]
    for _ in range(3):
        rows = [
            {"partition_id": 0, "record_offset": 0, "value": value}
            for value in payloads
        ]
        add_file(tmp_path, "topic_records", rows)
    summary_df = recovery.stream_restart_recovery(spark, str(tmp_path))
    assert [row[-4:] for row in to_sorted_tuples(summary_df)] == [
        ("yes", 6, 6, 0),
        (None, 0, 9, 0),
    ]


def test_restart_recovery_raises_if_no_failure_is_injected(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(recovery, "StopAfter", lambda sink, last_batch_id: sink)
    with pytest.raises(RuntimeError, match="not stopped"):
        recovery.stream_restart_recovery(spark, awkward_data)


def test_heavy_hitter_estimates_stay_within_error_bound_with_few_counters(
    spark, tmp_path
):
    batches = [
        ["early"] * 60 + [f"a{n % 40}" for n in range(120)],
        ["steady"] * 30 + [f"b{n % 12}" for n in range(120)],
        ["steady"] * 40 + ["late"] * 50 + [f"a{n}" for n in range(40)],
    ]
    for batch in batches:
        add_records(
            tmp_path,
            [{"group": {"group_id": g}, "response": "no"} for g in batch] + [{}],
        )

    def create_job():
        return HeavyHitterGroups(spark, str(tmp_path / "job"), k=3, counters=9)

    stream_df = stream_table(spark, str(tmp_path), "topic_records", max_files=1)
    top_groups = to_sorted_tuples(run_with_crash_and_restart(create_job, stream_df))
    exact_counts = Counter(group for batch in batches for group in batch)
    assert [group for _, group, _, _ in top_groups] == ["steady", "late", "early"]
    for _, group, estimate, total in top_groups:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[group] - estimate <= total / 10
    assert create_job().summary().count() == 9
