"""Message flow metrics: topic partition health, outages and delays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.utc import MINUTE_MS, SLOT_MS, floor_div, period_index, utc_date
from rollcall.operators.joins import spread_join
from rollcall.operators.messages import (
    deduplicate_deliveries,
    flatten_messages,
    flatten_timestamped_responses,
)
from rollcall.operators.ordered import OrderedRows
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize

_MICROS_PER_MS = 1_000
_MICROS_PER_SECOND = 1_000_000

_DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for skew, offset gaps, empty payloads and out-of-order timestamps."""
    records = read_table(spark, data_dir, "topic_records")
    record_sizes = records.select(
        "partition_id",
        "record_offset",
        "timestamp",
        F.zeroifnull(F.octet_length("value")).alias("size"),
    )
    ordered = OrderedRows.by_number(
        materialize(record_sizes), ["partition_id"], "record_offset"
    )
    count = F.count("*")
    first = F.min("record_offset")
    last = F.max("record_offset")
    partitions = (
        ordered.with_previous("timestamp")
        .rows.groupBy("partition_id")
        .agg(
            count.alias("records"),
            first.alias("first_offset"),
            last.alias("last_offset"),
            (last - first - count + 1).alias("missing_offsets"),
            F.sum("size").alias("payload_bytes"),
            F.count_if(F.col("size") == 0).alias("empty_payloads"),
            F.count_if(F.col("timestamp") < F.col("previous.timestamp")).alias(
                "time_reversals"
            ),
        )
    )
    return partitions.withColumn(
        "record_share", F.col("records") / records.agg(count).scalar()
    )


def feed_outages(
    spark: SparkSession, data_dir: str, min_silence_minutes: int = 5
) -> DataFrame:
    """Find gaps in message arrivals, and the size of the first batch after each gap.

    Arrivals are bucketed by the minimum outage length. No outage fits inside a single bucket, so
    only the first and last arrival of each bucket need to be sorted.
    """
    min_gap_ms = min_silence_minutes * MINUTE_MS
    arrivals = read_table(spark, data_dir, "rsvp_messages").select(
        "message_id", "timestamp"
    )
    buckets = arrivals.groupBy(
        period_index("timestamp", min_gap_ms).alias("period")
    ).agg(F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest"))
    ordered = OrderedRows.by_number(buckets, [], "period").with_previous("latest")
    gaps = ordered.rows.selectExpr(
        "previous.latest AS silent_from", "earliest AS silent_until"
    )
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    outages = materialize(gaps.filter(gap_micros > min_gap_ms * _MICROS_PER_MS))

    resume_slot = period_index("silent_until", SLOT_MS)
    backlog_slots = outages.withColumn(
        "slot", F.explode(F.array(resume_slot, resume_slot + 1))
    )
    arrivals_with_slot = arrivals.withColumn("slot", period_index("timestamp", SLOT_MS))
    micros_since_resume = F.unix_micros("timestamp") - F.unix_micros("silent_until")
    return (
        spread_join(arrivals_with_slot, backlog_slots, ["slot"])
        .filter(
            (micros_since_resume >= 0)
            & (micros_since_resume < SLOT_MS * _MICROS_PER_MS)
        )
        .groupBy(
            "silent_from",
            "silent_until",
            floor_div(gap_micros, _MICROS_PER_SECOND).alias("silent_seconds"),
        )
        .agg(F.count_distinct("message_id").alias("backlog_messages"))
    )


def approx_delay_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate arrival delay quantiles, per day and overall, for choosing a watermark delay.

    The relative rank error is at most ``1 / accuracy``. The overall row has a null date.
    """
    messages = read_table(spark, data_dir, "rsvp_messages")
    responses = deduplicate_deliveries(flatten_timestamped_responses(messages, []))
    delays = responses.select(
        utc_date("timestamp").alias("arrival_date"),
        (F.unix_millis("timestamp") - F.col("answered_ms")).alias("delay_ms"),
    )
    delay_stats = delays.rollup("arrival_date").agg(
        F.count("*").alias("messages"),
        F.percentile_approx(
            "delay_ms", list(_DELAY_QUANTILES.values()), accuracy
        ).alias("found"),
    )
    quantiles = (
        F.col("found")[index].alias(name) for index, name in enumerate(_DELAY_QUANTILES)
    )
    return delay_stats.select("arrival_date", "messages", *quantiles)


def redelivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of delays from first delivery to redelivery, for sizing a dedup window.

    Messages are duplicates if they match on ``rsvp_id``, ``mtime`` and ``response``. Each row
    counts the redeliveries in a bucket whose upper bound is a power of two, and gives the share of
    all redeliveries that a deduplication window of that length would catch.
    """
    dedup_keys = ["rsvp_id", "mtime", "response"]
    messages = read_table(spark, data_dir, "rsvp_messages")
    flattened = flatten_messages(messages, dedup_keys, keep=["message_id", "timestamp"])
    deliveries = materialize(
        deduplicate_deliveries(flattened.dropna(subset=["rsvp_id", "mtime"]))
    )
    originals = deliveries.groupBy(*dedup_keys).agg(
        F.min(F.struct("timestamp", "message_id")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = spread_join(
        deliveries, originals.filter("copies > 1"), dedup_keys, null_safe=True
    )

    gap_micros = F.unix_micros("timestamp") - F.unix_micros("original.timestamp")
    seconds_exceeded = floor_div(gap_micros - 1, _MICROS_PER_SECOND)
    bucket_exponent = F.when(
        seconds_exceeded > 0, F.length(F.bin(seconds_exceeded))
    ).otherwise(0)
    histogram = (
        duplicates.filter("message_id != original.message_id")
        .groupBy(F.pow(2, bucket_exponent).cast("long").alias("within_seconds"))
        .agg(F.count("*").alias("redeliveries"))
    )
    # Unpartitioned windows are safe here: there are fewer than 64 power-of-two buckets.
    cumulative, total = (
        F.sum("redeliveries").over(window)
        for window in (Window.orderBy("within_seconds"), Window.partitionBy())
    )
    return histogram.withColumn("share_caught", cumulative / total)
