"""Member RSVP behaviour: lead times, response changes, retention, profiles and double bookings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.utc import MINUTE_MS, SECOND_MS, floor_div, utc_week
from rollcall.functions.values import parse_epoch_millis, response_equals, is_yes_or_no
from rollcall.operators.archive import get_latest_documents
from rollcall.operators.joins import pair_join, spread_join
from rollcall.operators.messages import (
    deduplicate_deliveries,
    flatten_timestamped_responses,
)
from rollcall.operators.ordered import OrderedRows, Running
from rollcall.operators.ranking import ranking_order, top_k_per_key
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize

_LEAD_PERCENTILES = (10, 50, 90)
_NUM_FAVOURITE_TOPICS = 3


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the RSVP-to-event lead time per country and response.

    Percentiles come from a cumulative count over the distinct lead times, so no single task has
    to hold all of a country's documents.
    """
    keys = ["group_country", "response"]
    lead_micros = parse_epoch_millis("time") * 1_000 - F.unix_micros("archived_at")
    lead_counts = materialize(
        read_table(spark, data_dir, "rsvp_archive")
        .filter(is_yes_or_no())
        .groupBy(*keys, floor_div(lead_micros, 1_000_000).alias("lead"))
        .count()
        .filter("lead IS NOT NULL")
    )
    totals = lead_counts.groupBy(*keys).agg(
        F.sum("count").alias("documents"),
        F.sum(F.when(F.col("lead") < 0, F.col("count")).otherwise(0)).alias(
            "after_start"
        ),
    )
    cumulative = OrderedRows.by_number(lead_counts, keys, "lead").with_running(
        reached=Running(F.sum, F.col("count"))
    )
    percentiles = (
        F.min(
            F.when(
                F.col("reached") * 100 >= F.col("documents") * percent, F.col("lead")
            )
        ).alias(f"p{percent}_seconds")
        for percent in _LEAD_PERCENTILES
    )
    return (
        spread_join(
            cumulative.rows, materialize(totals), keys, null_safe=True, base=lead_counts
        )
        .groupBy(*keys, "documents", "after_start")
        .agg(*percentiles)
    )


def response_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count response transitions per group, with the mean time since the previous response."""
    messages = read_table(spark, data_dir, "rsvp_messages")
    responses = flatten_timestamped_responses(
        messages, ["rsvp_id", "response", "group_id"], keep=["message_id"]
    )
    ordered = OrderedRows.by_columns(
        deduplicate_deliveries(responses.dropna(subset=["rsvp_id", "response"])),
        ["rsvp_id"],
        ["answered_ms", "message_id"],
    )
    wait_ms = F.col("answered_ms") - F.col("previous.answered_ms")
    return (
        ordered.with_previous("response")
        .rows.filter("response != previous.response")
        .groupBy(
            "group_id",
            F.col("previous.response").alias("from_response"),
            F.col("response").alias("to_response"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("rsvp_id").alias("rsvp_count"),
            (F.avg(wait_ms) / SECOND_MS).alias("mean_wait_seconds"),
        )
    )


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention from yes responses, with cohorts by week of a member's first yes."""
    yes_responses = read_table(spark, data_dir, "rsvp_archive").filter(
        response_equals("yes")
    )
    # The collected set is bounded: at most one entry per week for each member.
    members = (
        yes_responses.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(F.collect_set(utc_week("archived_at")).alias("weeks"))
    )
    active_weeks = members.selectExpr(
        "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("active_members").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_members"))
        .withColumn("cohort_members", cohort_size)
        .withColumn("retention", F.col("active_members") / F.col("cohort_members"))
    )


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each member's activity, top group and top topics from the latest RSVP per event."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    responses = materialize(
        get_latest_documents(
            archive, ["member_id", "event_id"], "response", "group_id", "topics"
        )
    )

    member_group_stats = responses.groupBy("member_id", "group_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(response_equals("yes")).alias("yes_count"),
        F.max("archived_at").alias("last_seen"),
    )
    is_candidate = F.col("group_id").isNotNull() & (F.col("yes_count") > 0)
    sort_key = F.struct((-F.col("yes_count")).alias("dislike"), "group_id")
    members = member_group_stats.groupBy("member_id").agg(
        F.sum("event_count").alias("event_count"),
        F.sum("yes_count").alias("yes_count"),
        F.count("group_id").alias("group_count"),
        F.max("last_seen").alias("last_seen"),
        F.min(F.when(is_candidate, sort_key))["group_id"].alias("top_group_id"),
    )

    member_topics = responses.filter(response_equals("yes")).select(
        "member_id", F.explode("topics").alias("urlkey")
    )
    top_topics = top_k_per_key(
        member_topics.groupBy("member_id", "urlkey").count(),
        ["member_id"],
        ranking_order("count", ["urlkey"]),
        _NUM_FAVOURITE_TOPICS,
    )
    topic_lists = top_topics.groupBy("member_id").agg(
        F.sort_array(F.collect_list(F.struct("rank_no", "urlkey")))["urlkey"].alias(
            "top_topics"
        )
    )
    return members.join(topic_lists, "member_id", "left").withColumn(
        "top_topics", F.coalesce("top_topics", F.array())
    )


def member_double_bookings(
    spark: SparkSession, data_dir: str, gap_minutes: int = 120
) -> DataFrame:
    """Find each member's pairs of booked events that start less than ``gap_minutes`` apart.

    An event is booked if the member's latest response is yes. Bookings are bucketed by the gap
    length and joined only to the same and the next bucket, so cost scales with the conflicts found.
    """
    gap_ms = gap_minutes * MINUTE_MS
    archive = read_table(spark, data_dir, "rsvp_archive")
    responses = get_latest_documents(
        archive, ["member_id", "event_id"], "response", "time", "group_id"
    )
    start_ms = parse_epoch_millis("time")
    booking = F.struct("event_id", start_ms.alias("start_ms"), "group_id")
    bookings = materialize(
        responses.filter(response_equals("yes") & start_ms.isNotNull()).select(
            "member_id",
            floor_div(start_ms, gap_ms).alias("period"),
            booking.alias("later"),
        )
    )
    earlier_bookings = bookings.withColumnRenamed("later", "earlier").withColumn(
        "period", F.explode(F.array("period", F.col("period") + 1))
    )

    delta_ms = F.col("later.start_ms") - F.col("earlier.start_ms")
    is_ordered = (delta_ms > 0) | (
        (delta_ms == 0) & F.expr("earlier.event_id < later.event_id")
    )
    conflicts = pair_join(earlier_bookings, bookings, ["member_id", "period"]).filter(
        is_ordered & (delta_ms < gap_ms)
    )
    a = F.least("earlier", "later")
    b = F.greatest("earlier", "later")
    return conflicts.select(
        "member_id",
        a["event_id"].alias("event_id_a"),
        b["event_id"].alias("event_id_b"),
        F.timestamp_millis(a["start_ms"]).alias("start_a"),
        F.timestamp_millis(b["start_ms"]).alias("start_b"),
        F.coalesce(a["group_id"] == b["group_id"], F.lit(False)).alias("same_group"),
    )
