"""Group audience size: rankings by city and weekly growth."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.utc import utc_week
from rollcall.functions.values import response_equals
from rollcall.operators.archive import get_latest_documents, get_yes_edges
from rollcall.operators.ranking import ranking_order, top_k_per_key
from rollcall.schema import CITY_COLUMNS
from rollcall.sources.tables import read_table


def top_groups_per_city(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Rank groups within their current city by the number of members who ever responded yes."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    groups = get_latest_documents(archive, ["group_id"], "group_name", *CITY_COLUMNS)
    members = get_yes_edges(archive, "group_id")
    member_counts = members.groupBy("group_id").agg(F.count("*").alias("yes_members"))
    with_counts = groups.join(member_counts, "group_id", "left").fillna(
        {"yes_members": 0}
    )
    ranked = top_k_per_key(
        with_counts, CITY_COLUMNS, ranking_order("yes_members", ["group_id"]), k
    )
    return ranked.select(
        *CITY_COLUMNS, "rank_no", "group_id", "group_name", "yes_members"
    )


def group_weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yes responses and new members per group and week, zero-filling inactive weeks."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    archive = archive.withColumn("week_start", utc_week("archived_at"))
    documents = archive.filter("group_id IS NOT NULL")
    yes_responses = documents.filter(response_equals("yes"))
    first_week = F.min("week_start").alias("week_start")
    week_starts = F.sequence(
        F.unix_date("week_start"), F.unix_date("last_week"), F.lit(7)
    )

    date_spine = (
        documents.groupBy("group_id")
        .agg(first_week)
        .withColumn("last_week", archive.agg(F.max("week_start")).scalar())
        .withColumn("day", F.explode(week_starts))
        .select("group_id", F.date_from_unix_date("day").alias("week_start"))
    )
    first_yes_weeks = yes_responses.groupBy("group_id", "member_id").agg(first_week)
    union_inputs = [
        date_spine,
        first_yes_weeks,
        yes_responses.select("group_id", "week_start", "response"),
    ]
    weekly_counts = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            union_inputs,
        )
        .groupBy("group_id", "week_start")
        .agg(
            F.count("response").alias("yes_count"),
            F.count("member_id").alias("new_members"),
        )
    )
    # Each group has only one row per week here, so high-volume groups do not skew this window.
    group_window = Window.partitionBy("group_id").orderBy("week_start")
    return weekly_counts.select(
        "group_id",
        "week_start",
        "yes_count",
        (F.col("yes_count") - F.lag("yes_count").over(group_window)).alias(
            "yes_change"
        ),
        "new_members",
        F.sum("new_members").over(group_window).alias("total_members"),
    )
