"""Detect events that were rescheduled after members had responded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import parse_epoch_millis, response_equals
from rollcall.operators.joins import spread_join
from rollcall.operators.messages import flatten_timestamped_responses
from rollcall.operators.ranking import last_per_key
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize

_ANSWER_ORDER = ("answered_ms", "message_id")


def event_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rescheduled events and count their yes responses given for a different start time.

    An event is rescheduled if its first and latest responses have different start times. Of the
    members who are ``going``, the ``unconfirmed`` ones have not responded for the new start time,
    so an organiser should not rely on their attendance.
    """
    messages = read_table(spark, data_dir, "rsvp_messages")
    responses = (
        flatten_timestamped_responses(
            messages, ["event_id", "member_id", "response", "time"], keep=["message_id"]
        )
        .withColumn("start", F.timestamp_millis(parse_epoch_millis("time")))
        .dropna(subset=["event_id", "start"])
        .drop("time")
    )
    events = responses.groupBy("event_id").agg(
        F.min_by("start", F.struct(*_ANSWER_ORDER)).alias("first_start"),
        F.max_by("start", F.struct(*_ANSWER_ORDER)).alias("current_start"),
    )
    rescheduled = materialize(events.filter("first_start != current_start"))

    affected_responses = spread_join(responses, rescheduled, ["event_id"])
    is_going = response_equals("yes") & F.col("member_id").isNotNull()
    return (
        last_per_key(affected_responses, ["event_id", "member_id"], _ANSWER_ORDER)
        .groupBy(*rescheduled.columns)
        .agg(
            F.count_if(is_going).alias("going"),
            F.count_if(is_going & (F.col("start") != F.col("current_start"))).alias(
                "unconfirmed"
            ),
        )
    )
