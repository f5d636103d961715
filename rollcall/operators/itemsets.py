"""Frequent itemset mining for pairs and triples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import spread_join
from rollcall.operators.overlap import find_overlapping_sets
from rollcall.stores.scratch import materialize


def find_frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Find itemsets of size two or three that occur in at least ``min_support`` baskets.

    ``baskets`` has a unique ``basket`` and its distinct ``items``. Returns ``item_1``, ``item_2``
    and ``item_3`` (null for pairs) in ascending order, and the support count in ``baskets``.

    Baskets are never exploded into all item combinations. Pairs come from an overlap join, and a
    triple is counted only if all three of its pairs are frequent (Apriori pruning).
    """
    basket_items = baskets.select("basket", "items", F.explode("items").alias("item_1"))
    overlaps = find_overlapping_sets(basket_items, "item_1", "basket", min_support)
    pairs = materialize(
        overlaps.selectExpr("set_a AS item_1", "set_b AS item_2", "shared AS baskets")
    )
    extensions_by_item = materialize(
        pairs.groupBy("item_1").agg(F.collect_list("item_2").alias("partners"))
    )

    def extend_itemsets(itemsets: DataFrame, last_col: str, next_col: str) -> DataFrame:
        """Keep higher ``items`` frequently paired with ``last_col``; explode into ``next_col``."""
        extensions, single_items = (
            df.withColumnRenamed("item_1", last_col)
            for df in (extensions_by_item, basket_items)
        )
        return (
            spread_join(itemsets, extensions, [last_col], base=single_items)
            .withColumn("items", F.array_intersect("partners", "items"))
            .drop("partners")
            .withColumn(next_col, F.explode("items"))
        )

    triples = (
        extend_itemsets(
            extend_itemsets(basket_items, "item_1", "item_2"), "item_2", "item_3"
        )
        .groupBy("item_1", "item_2", "item_3")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    return triples.unionByName(pairs, allowMissingColumns=True)
