"""Approximate nearest neighbour search over sets, by Jaccard similarity.

Sets in dense regions have many similar sets but need only a few. Sorting by MinHash signature
places similar sets next to each other, which finds good neighbours in linear time (Bawa,
Condie and Ganesan, "LSH Forest", 2005). Any set left with too few neighbours falls back to
an exact search, so a set never has fewer neighbours than it should.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.evaluation import prevent_filter_pushdown
from rollcall.operators.joins import pair_join, spread_join
from rollcall.operators.ranking import ranking_order, top_k_per_key
from rollcall.stores.scratch import materialize

_SIGNATURE_LENGTH = 8


def find_similar_sets(
    sets: DataFrame, k: int, min_similarity: float, sortings: int = 12
) -> DataFrame:
    """Find up to ``k`` neighbours per row of ``sets`` (a unique ``id`` and its distinct ``items``).

    Returns ``id``, ``other_id`` and their exact ``similarity``, at least ``min_similarity``.
    """
    sets = materialize(_sort_items_by_frequency(sets))

    def select_top_k(pairs: DataFrame) -> DataFrame:
        return top_k_per_key(
            pairs.distinct(), ["id"], ranking_order("similarity", ["other_id"]), k
        )

    approx_pairs = _filter_by_similarity(
        _sorted_neighbourhood_pairs(sets, k, sortings), min_similarity
    )
    symmetric_pairs_sql = "stack(2, id, other_id, other_id, id) AS (id, other_id)"
    approx_matches = materialize(
        select_top_k(approx_pairs.selectExpr(symmetric_pairs_sql, "similarity"))
    )
    complete_ids = approx_matches.filter(F.col("rank_no") == k).select("id")

    # Identical sets are interchangeable, so keep only k + 1: k neighbours plus the query set.
    target_sets = top_k_per_key(sets, ["items"], [F.asc("id")], k + 1).drop("rank_no")
    query_sets = sets.join(complete_ids, "id", "left_anti")
    candidates = _prefix_filter_pairs(query_sets, target_sets, min_similarity)
    exact_matches = select_top_k(_filter_by_similarity(candidates, min_similarity))
    return (
        approx_matches.join(complete_ids, "id", "left_semi")
        .unionByName(exact_matches)
        .drop("rank_no")
    )


def _filter_by_similarity(pairs: DataFrame, min_similarity: float) -> DataFrame:
    intersection_size = F.size(F.array_intersect("items", "other_items"))
    scored = pairs.withColumn(
        "shared", prevent_filter_pushdown(intersection_size)
    ).selectExpr(
        "id",
        "other_id",
        "shared / (size(items) + size(other_items) - shared) AS similarity",
    )
    return scored.filter(F.col("similarity") >= min_similarity)


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    exploded = sets.select("id", F.explode("items").alias("item"))
    with_counts = spread_join(exploded, exploded.groupBy("item").count(), ["item"])
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "item")))
    return with_counts.groupBy("id").agg(sorted_items["item"].alias("items"))


def _sorted_neighbourhood_pairs(
    sets: DataFrame, window_size: int, sortings: int
) -> DataFrame:
    """Pair each set with the next ``window_size`` sets in its partition, for each MinHash ordering."""
    signature = F.transform(
        F.sequence(F.lit(1), F.lit(_SIGNATURE_LENGTH)),
        lambda seed: F.array_min(
            F.transform("items", lambda item: F.hash(item, "sorting", seed))
        ),
    )
    order = ["sorting", "signature", "items", "id"]
    partitioned = (
        sets.withColumn("sorting", F.explode(F.sequence(F.lit(1), F.lit(sortings))))
        .withColumn("signature", signature)
        .repartitionByRange(*order)
        .withColumn("stretch", F.spark_partition_id())
    )
    lookahead_window = (
        Window.partitionBy("sorting", "stretch")
        .orderBy(*order)
        .rowsBetween(1, window_size)
    )
    neighbours = F.collect_list(F.struct("id", "items")).over(lookahead_window)
    with_neighbours = partitioned.select("id", "items", neighbours.alias("following"))
    return with_neighbours.select(
        "id", "items", F.inline("following").alias("other_id", "other_items")
    )


def _prefix_filter_pairs(
    query_sets: DataFrame, target_sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return all pairs that could meet ``min_similarity``, using prefix and positional filtering.

    The first shared item must be in the prefix of both sets, and in a shorter prefix of the smaller
    one (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). The join key
    encodes both conditions, so small sets do not all join on a frequent item that sorts last.
    """

    def explode_prefix(df: DataFrame) -> DataFrame:
        exploded = df.select(
            "id", "items", F.posexplode("items").alias("place", "item")
        )
        with_remaining = exploded.selectExpr(
            "item", "id", "items", "size(items) - place AS rest"
        )
        equal_size_bound = F.col("rest") / (2 * F.size("items") - F.col("rest"))
        prefix_items = with_remaining.filter(
            F.col("rest") / F.size("items") >= min_similarity
        )
        return prefix_items.withColumn("very_first", equal_size_bound >= min_similarity)

    column_renames = {name: f"other_{name}" for name in ("id", "items", "rest")}
    inverted_index = materialize(
        explode_prefix(target_sets).withColumnsRenamed(column_renames)
    )
    compatible_flags = F.array_distinct(F.array(F.lit(True), ~F.col("very_first")))
    probes = materialize(
        explode_prefix(query_sets).withColumn("very_first", F.explode(compatible_flags))
    )

    max_overlap = F.least("rest", "other_rest")
    max_similarity = max_overlap / (
        F.size("items") + F.size("other_items") - max_overlap
    )
    pairs = pair_join(probes, inverted_index, ["item", "very_first"])
    return pairs.filter(
        (F.col("id") != F.col("other_id")) & (max_similarity >= min_similarity)
    )
