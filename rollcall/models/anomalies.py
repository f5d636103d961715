"""Anomaly detection for member RSVP activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.utc import HOUR_MS, MINUTE_MS, floor_div
from rollcall.functions.values import parse_epoch_millis
from rollcall.operators.joins import spread_join
from rollcall.operators.messages import deduplicate_deliveries, flatten_messages
from rollcall.operators.ordered import OrderedRows
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize

# Each signal is a count that tends to be much higher for bots than for humans.
SIGNALS = (
    "messages",
    "group_count",
    "city_count",
    "hours_of_day",
    "quick_answers",
    "steady_answers",
)

_STEADY_TOLERANCE = 0.05
_LEVELS_PER_DOUBLING = 8


def member_anomaly_scores(
    spark: SparkSession, data_dir: str, rarity_threshold: int = 200
) -> DataFrame:
    """Compute an anomaly score for each member to detect bots that fixed rules miss.

    The baseline is the empirical distribution over all members (Li et al., "ECOD", 2022). A
    signal's rarity is the inverse of the fraction of members at or above the same level. The score
    sums the log10 rarities, so a level reached by one member in a thousand adds 3. A member is
    flagged as a suspect if at least two signals have a rarity of ``rarity_threshold`` or more.

    ``quick_answers`` counts responses within a minute of the previous one. ``steady_answers``
    counts those whose interval is close to the previous interval, to catch slow bots on a timer.
    """
    responses = _answers(read_table(spark, data_dir, "rsvp_messages"))
    features = materialize(
        _compute_activity_features(responses).join(
            _compute_timing_features(responses), "member_id"
        )
    )
    level = F.floor(F.log2(1 + F.col("value")) * _LEVELS_PER_DOUBLING)
    levels = features.unpivot("member_id", SIGNALS, "signal", "value").withColumn(
        "level", level
    )

    # Log-scale bucketing limits each window partition to a few hundred levels.
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("level")))
    rarity = F.sum("count").over(signal_window) / tail_count
    rarities = levels.groupBy("signal", "level").count().withColumn("one_in", rarity)

    rarest_signal = F.max(F.when(F.col("one_in") > 1, F.struct("one_in", "signal")))
    return (
        spread_join(levels, materialize(rarities), ["signal", "level"])
        .groupBy("member_id")
        .agg(
            F.sum(F.log10("one_in")).alias("anomaly_score"),
            rarest_signal["signal"].alias("main_signal"),
            (F.count_if(F.col("one_in") >= rarity_threshold) >= 2).alias("is_suspect"),
        )
        .join(features, "member_id")
    )


def _answers(messages: DataFrame) -> DataFrame:
    """Return deduplicated member messages, using arrival time when response time is missing."""
    fields = ["member_id", "group_id", "group_city"]
    flat = flatten_messages(
        messages, [*fields, "mtime"], keep=["message_id", "timestamp"]
    )
    at_ms = F.coalesce(parse_epoch_millis("mtime"), F.unix_millis("timestamp"))
    responses = flat.filter("member_id IS NOT NULL").select(
        "message_id", *fields, at_ms.alias("at_ms")
    )
    return materialize(deduplicate_deliveries(responses))


def _compute_activity_features(responses: DataFrame) -> DataFrame:
    hour_of_day = F.pmod(floor_div(F.col("at_ms"), HOUR_MS), F.lit(24)).cast("int")
    hour_bit = F.call_function("shiftleft", F.lit(1), hour_of_day)
    return responses.groupBy("member_id").agg(
        F.count("*").alias("messages"),
        F.count_distinct("group_id").alias("group_count"),
        F.count_distinct("group_city").alias("city_count"),
        F.bit_count(F.bit_or(hour_bit)).cast("long").alias("hours_of_day"),
    )


def _compute_timing_features(responses: DataFrame) -> DataFrame:
    def with_previous(df: DataFrame, *columns: str) -> DataFrame:
        by_time = OrderedRows.by_number(df, ["member_id"], "at_ms", block_bits=18)
        return by_time.with_previous(*columns).rows

    timestamps = with_previous(responses.select("member_id", "at_ms").distinct())
    intervals = timestamps.selectExpr(
        "member_id", "at_ms", "at_ms - previous.at_ms AS pause"
    )
    interval = F.col("pause")
    is_steady = (
        F.abs(interval - F.col("previous.pause")) <= interval * _STEADY_TOLERANCE
    )
    return (
        with_previous(materialize(intervals), "pause")
        .groupBy("member_id")
        .agg(
            F.count_if(interval < MINUTE_MS).alias("quick_answers"),
            F.count_if(is_steady).alias("steady_answers"),
        )
    )
