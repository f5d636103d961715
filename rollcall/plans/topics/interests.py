"""Topic popularity, frequent topic itemsets and group similarity by topic."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import extract_topic_keys, yes_no_counts
from rollcall.operators.archive import get_group_topic_sets
from rollcall.operators.itemsets import find_frequent_itemsets
from rollcall.operators.joins import spread_join
from rollcall.operators.ranking import ranking_order, top_k_per_key
from rollcall.operators.similarity import find_similar_sets
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize


def topic_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, groups and members per topic, labelled with its most common name.

    Documents with the same topic list are pre-aggregated before the list is exploded.
    """
    archive = read_table(spark, data_dir, "rsvp_archive")
    urlkey = F.explode(extract_topic_keys()).alias("urlkey")
    topic_lists = materialize(
        archive.groupBy("group_id", "group_topics").agg(
            F.count("*").alias("documents"), *yes_no_counts()
        )
    )
    count_cols = ("documents", "yes_count", "no_count")
    topic_counts = (
        topic_lists.select("*", urlkey)
        .groupBy("urlkey")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("group_id").alias("group_count"),
        )
    )
    member_counts = (
        archive.select("member_id", urlkey)
        .groupBy("urlkey")
        .agg(F.count_distinct("member_id").alias("member_count"))
    )
    name_counts = (
        topic_lists.select("documents", F.inline(F.array_distinct("group_topics")))
        .dropna()
        .groupBy("urlkey", "topic_name")
        .agg(F.sum("documents").alias("uses"))
    )
    top_names = top_k_per_key(
        name_counts, ["urlkey"], ranking_order("uses", ["topic_name"]), 1
    )
    topic_stats = topic_counts.join(member_counts, "urlkey").join(
        top_names, "urlkey", "left"
    )
    return topic_stats.select(
        "urlkey", "topic_name", *count_cols, "group_count", "member_count"
    )


def frequent_topic_itemsets(
    spark: SparkSession, data_dir: str, min_groups: int = 3, support_divisor: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or three topics across groups.

    Minimum support is ``min_groups`` or ``1 / support_divisor`` of all groups with topics,
    whichever is larger. ``lift`` is observed support over that expected under independence.
    """
    groups = materialize(
        get_group_topic_sets(read_table(spark, data_dir, "rsvp_archive"))
    )
    num_groups = groups.count()
    min_support = max(min_groups, math.ceil(num_groups / support_divisor))
    topic_cols = ("topic_1", "topic_2", "topic_3")
    frequent_itemsets = find_frequent_itemsets(
        groups.toDF("basket", "items"), min_support
    )
    itemset_counts = materialize(frequent_itemsets.toDF(*topic_cols, "group_count"))

    topic_counts = (
        groups.select(F.explode("topics").alias("topic")).groupBy("topic").count()
    )
    frequent_topics = materialize(topic_counts.filter(F.col("count") >= min_support))
    itemsets = itemset_counts.withColumn(
        "lift", F.try_divide("group_count", F.lit(num_groups))
    )
    for topic_col in topic_cols:
        topic_support = frequent_topics.toDF(topic_col, "count")
        with_support = spread_join(
            itemsets, topic_support, [topic_col], "left", base=itemset_counts
        )
        inverse_support = F.coalesce(num_groups / F.col("count"), F.lit(1.0))
        itemsets = with_support.withColumn(
            "lift", F.col("lift") * inverse_support
        ).drop("count")
    return itemsets.select(*topic_cols, "group_count", "lift")


def approx_similar_groups(
    spark: SparkSession, data_dir: str, k: int = 5, min_similarity: float = 0.5
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours of each group by topic set similarity."""
    groups = get_group_topic_sets(read_table(spark, data_dir, "rsvp_archive"))
    return find_similar_sets(groups.toDF("id", "items"), k, min_similarity).selectExpr(
        "id AS group_id", "other_id AS similar_group_id", "similarity"
    )
