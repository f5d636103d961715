"""Exact set overlap join that avoids pairing all the sets that contain a frequent item.

This is prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins
in data cleaning", 2006). If a match needs n shared items, a set can exclude its n - 1 most frequent
items (the suffix) and still find every match through a rarer item (the prefix). Suffix items are
looked up afterwards, for candidate pairs only. Sets stay one row per item, so any size works.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.joins import pair_join, spread_join
from rollcall.stores.scratch import materialize

_PAIR = ("set_a", "set_b", "size_a", "size_b")
_NO_CUTOFF = 2**63 - 1


def find_overlapping_sets(
    edges: DataFrame,
    set_column: str,
    item_column: str,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    min_suffix_frequency: int = 16,
) -> DataFrame:
    """Find all pairs of sets that meet both thresholds, given distinct set-item ``edges``.

    Returns ``set_a < set_b``, their sizes ``size_a`` and ``size_b``, and the ``shared`` item count.
    An item in fewer than ``min_suffix_frequency`` sets always stays in the prefix, since joining on
    it is cheaper than looking it up afterwards.
    """

    def meets_thresholds(shared: Column, size_a: Column, size_b: Column) -> Column:
        union_size = size_a + size_b - shared
        return (shared >= min_shared) & (
            shared * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )

    edges = materialize(
        edges.select(F.col(set_column).alias("set"), F.col(item_column).alias("item"))
    )
    item_frequencies = edges.groupBy("item").agg(F.count("*").alias("reach"))
    edges = materialize(spread_join(edges, item_frequencies, ["item"]))

    suffix_size = F.col("aside")
    in_suffix = (F.col("reach") >= min_suffix_frequency) & ~meets_thresholds(
        suffix_size, F.col("size"), suffix_size
    )
    set_cutoffs = _compute_set_cutoffs(edges, in_suffix).filter(
        F.col("size") >= min_shared
    )
    eligible_edges = materialize(
        spread_join(edges.filter("reach > 1"), set_cutoffs, ["set"])
    )

    size_a, size_b = F.col("size_a"), F.col("size_b")
    pairs = _join_on_rare_items(
        eligible_edges, meets_thresholds(F.least(size_a, size_b), size_a, size_b)
    )
    candidates = materialize(
        pairs.filter(
            meets_thresholds(F.col("shared") + F.col("aside_a"), size_a, size_b)
        )
    )
    overlaps = (
        candidates.drop("aside_a")
        .unionByName(_find_shared_frequent_items(candidates, eligible_edges))
        .groupBy(*_PAIR)
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_thresholds(F.col("shared"), size_a, size_b))
    )
    is_ordered = F.col("set_a") < F.col("set_b")
    return overlaps.select(
        F.least("set_a", "set_b").alias("set_a"),
        F.greatest("set_a", "set_b").alias("set_b"),
        F.when(is_ordered, size_a).otherwise(size_b).alias("size_a"),
        F.when(is_ordered, size_b).otherwise(size_a).alias("size_b"),
        "shared",
    )


def _compute_set_cutoffs(edges: DataFrame, in_suffix: Column) -> DataFrame:
    """Return each set's ``size``, suffix size (``aside``) and lowest suffix frequency (``cut``)."""
    # A set has far fewer distinct item frequencies than items, so this window stays small.
    set_window = Window.partitionBy("set")
    return (
        edges.groupBy("set", "reach")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("aside", F.sum("count").over(set_window.orderBy(F.desc("reach"))))
        .groupBy("set", "size")
        .agg(
            F.min(F.when(in_suffix, F.col("reach")).otherwise(_NO_CUTOFF)).alias("cut"),
            F.max(F.when(in_suffix, F.col("aside")).otherwise(0)).alias("aside"),
        )
    )


def _join_on_rare_items(edges: DataFrame, size_filter: Column) -> DataFrame:
    """Self-join on prefix items and count the matches for each pair of sets.

    Side a has the lower cutoff, so every other shared item is in its suffix.
    """
    prefix_edges = edges.filter("reach < cut")
    a, b = (
        prefix_edges.select(
            "item", *(F.col(name).alias(f"{name}_{side}") for name in names)
        )
        for side, names in [
            ("a", ["set", "size", "cut", "aside"]),
            ("b", ["set", "size", "cut"]),
        ]
    )
    a_precedes_b = F.expr("cut_a < cut_b OR (cut_a = cut_b AND set_a < set_b)")
    matches = pair_join(a, b, ["item"]).filter(a_precedes_b & size_filter)
    return matches.groupBy(*_PAIR, "aside_a").agg(F.count("*").alias("shared"))


def _find_shared_frequent_items(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row for each suffix item of ``set_a`` that is also in ``set_b``."""
    suffix_items_a = edges.filter("reach >= cut").select(
        F.col("set").alias("set_a"), "item"
    )
    items_b = edges.select(F.col("set").alias("set_b"), "item")
    probes = pair_join(candidates, suffix_items_a, ["set_a"])
    shared = spread_join(probes, items_b, ["set_b", "item"], "left_semi")
    return shared.select(*_PAIR, F.lit(1).alias("shared"))
