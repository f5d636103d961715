"""Overcounting and state growth from counting messages by group name and location with no TTL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.utc import utc_week
from rollcall.functions.values import response_equals
from rollcall.operators.archive import DOCUMENT_ORDER
from rollcall.operators.ordered import OrderedRows, Running
from rollcall.schema import COUNT_KEYS
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize


def count_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each group's yes count overstates its expected attendance.

    The dashboard counts messages. This breaks yes messages down into current responses, withdrawn
    responses, duplicates, and those with a null member or event id.
    """
    documents = read_table(spark, data_dir, "rsvp_archive").filter(
        "group_id IS NOT NULL"
    )
    responses = documents.groupBy("group_id", "member_id", "event_id").agg(
        F.count_if(response_equals("yes")).alias("yeses"),
        F.max_by(response_equals("yes"), F.struct(*DOCUMENT_ORDER))
        .eqNullSafe(True)
        .alias("stands"),
    )
    yes_count = F.col("yeses")
    is_attributed = F.col("member_id").isNotNull() & F.col("event_id").isNotNull()
    return (
        responses.filter(yes_count > 0)
        .groupBy("group_id")
        .agg(
            F.sum(yes_count).alias("yes_messages"),
            F.count_if(is_attributed & F.col("stands")).alias("standing"),
            F.count_if(is_attributed & ~F.col("stands")).alias("withdrawn"),
            F.sum(F.when(is_attributed, yes_count - 1).otherwise(0)).alias("repeated"),
            F.sum(F.when(is_attributed, 0).otherwise(yes_count)).alias("unattributed"),
        )
        .withColumn("inflation", F.try_divide("yes_messages", "standing"))
    )


def count_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly key cardinality of the running counts, for sizing their state store.

    Keys never expire, so ``held_keys`` and their text size, ``held_bytes``, only grow.
    ``active_keys`` is the number of keys updated during the week.
    """
    archive = read_table(spark, data_dir, "rsvp_archive")
    # The collected set is bounded: at most one entry per week for each key.
    week_starts = F.collect_set(F.unix_date(utc_week("archived_at")))
    key_weeks = archive.groupBy(*COUNT_KEYS).agg(week_starts.alias("mondays"))
    is_new = F.col("monday") == F.array_min("mondays")
    key_bytes = F.octet_length(F.concat_ws("", *COUNT_KEYS))
    weekly_stats = (
        key_weeks.withColumn("monday", F.explode("mondays"))
        .groupBy("monday")
        .agg(
            F.count("*").alias("active_keys"),
            F.count_if(is_new).alias("new_keys"),
            F.sum(F.when(is_new, key_bytes).otherwise(0)).alias("new_bytes"),
        )
    )
    totals = OrderedRows.by_number(
        materialize(weekly_stats), [], "monday"
    ).with_running(
        held_keys=Running(F.sum, F.col("new_keys")),
        held_bytes=Running(F.sum, F.col("new_bytes")),
    )
    week_start = F.date_from_unix_date("monday").alias("week_start")
    return totals.rows.select(
        week_start, "active_keys", "new_keys", "held_keys", "held_bytes"
    )
