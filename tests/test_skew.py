"""Tests for skew-handling operators and for plans that rely on Spark to mitigate skew."""

from functools import partial

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators.copies import deduplicate_within_batches
from rollcall.operators.joins import SpreadJoiner, find_hot_keys, pair_join, spread_join
from rollcall.operators.ordered import OrderedRows, Running
from rollcall.plans.audience.groups import top_groups_per_city
from rollcall.plans.count_log.rankings import top_responses
from rollcall.plans.feed.flow import approx_delay_quantiles
from rollcall.plans.feed.stage_views import topic_counts
from rollcall.sources.tables import read_table, stream_table
from rollcall.streaming.tallies import DistinctCounts
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third have the key "hot" and a sixth have a null key."""
    return spark.range(-1_500, 1_500).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 4 != 0 THEN string(id % 400) END AS key",
        "id",
        "nullif(id % 7, 0) AS value",
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_regular_join(skewed, how, null_safe):
    lookup_df = skewed.filter("id BETWEEN 0 AND 99").groupBy("key").count()
    right_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed.join(
        right_df, F.expr("key <=> other" if null_safe else "key = other"), how
    )
    assert_same_rows(
        spread_join(skewed, lookup_df, ["key"], how, null_safe),
        expected_df.drop("other"),
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("join", [spread_join, partial(pair_join, block_rows=20)])
def test_join_distributes_hot_key_across_partitions(skewed, join, configure):
    configure({"spark.sql.shuffle.partitions": "8"})
    joined_df = join(skewed, skewed.select("key").distinct(), ["key"])
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == "hot")
    )
    assert max(hot_count for _, hot_count in counts_df.collect()) < 300


@pytest.mark.usefixtures("as_if_large")
def test_pair_join_produces_each_pair_once(skewed):
    right_df = skewed.filter("id BETWEEN 0 AND 99").selectExpr("key", "id AS other")
    pairs_df = pair_join(skewed, right_df, ["key"], block_rows=7)
    assert_same_rows(pairs_df, skewed.join(right_df, "key"))


@pytest.mark.usefixtures("as_if_large")
def test_pinned_joiner_avoids_reshuffle(spark, skewed):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, found int")
    with SpreadJoiner(skewed, ["key"]).pinned() as joiner:
        joined_df = joiner.join(lookup_df)
        assert physical_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
        assert joined_df.count() == 1_000


def test_find_hot_keys_returns_only_keys_above_threshold(spark, skewed):
    key_hash = spark.range(1).select(F.xxhash64(F.lit("hot"))).first()[0]
    assert find_hot_keys(skewed, ["key"], share=0.2) == {key_hash: 1 / 3}


def test_deduplicates_within_batches_without_shuffle(skewed):
    deduped_df = deduplicate_within_batches(skewed, ["key"])
    assert "Exchange" not in physical_plan(deduped_df)
    assert deduped_df.filter("key = 'hot'").count() <= skewed.rdd.getNumPartitions()
    totals_df = deduped_df.groupBy("key").agg(F.sum("copies").alias("count"))
    assert_same_rows(totals_df, skewed.groupBy("key").count())


def test_distinct_counts_reads_topic_once(spark, small_data):
    query = DistinctCounts(spark).start(
        stream_table(spark, small_data, "topic_records")
    )
    query.awaitTermination()
    num_input_rows = sum(progress["numInputRows"] for progress in query.recentProgress)
    assert num_input_rows == read_table(spark, small_data, "topic_records").count()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("blocks", ["by number", "by columns"])
def test_blockwise_running_aggregates_match_window_functions(skewed, keys, blocks):
    if blocks == "by number":
        ordered = OrderedRows.by_number(skewed, keys, "id", block_bits=5)
    else:
        ordered = OrderedRows.by_columns(skewed, keys, ["id"], blocks=11)
    result = ordered.with_running(
        position=Running.count(),
        total=Running(F.sum, F.col("value")),
        previous=ordered.previous("value"),
    )
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = skewed.withColumns(
        {
            "position": F.count("*").over(window),
            "total": F.sum("value").over(window),
            "previous": F.lag(F.struct("id", "value")).over(window),
        }
    )
    assert result.rows.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_topic_counts_uses_partial_aggregation_without_python_udfs(spark, small_data):
    plan = physical_plan(topic_counts(spark, small_data))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:binary>" in plan
    assert "Python" not in plan


def test_top_responses_avoids_global_sort(spark, small_data):
    plan = physical_plan(top_responses(spark, small_data))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan and "hashpartitioning" not in plan


def test_top_groups_per_city_applies_limit_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in physical_plan(
        top_groups_per_city(spark, small_data)
    )


def test_deduplication_preserves_column_pruning(spark, small_data):
    plan = physical_plan(approx_delay_quantiles(spark, small_data))
    assert (
        "ReadSchema: struct<message_id:bigint,mtime:string,timestamp:timestamp>" in plan
    )
