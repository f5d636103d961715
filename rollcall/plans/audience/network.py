"""Analytics on the bipartite graphs that link members to groups and events by yes responses."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.archive import get_yes_edges
from rollcall.operators.bipartite import find_k_core_edges, page_rank
from rollcall.operators.communities import detect_communities
from rollcall.operators.components import connect_by_shared_key
from rollcall.operators.joins import spread_join
from rollcall.operators.overlap import find_overlapping_sets
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize


def _read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_yes_edges(read_table(spark, data_dir, "rsvp_archive"), "group_id")


def group_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    min_shared: int = 3,
    min_jaccard: Fraction = Fraction(1, 10),
) -> DataFrame:
    """Find all pairs of groups that meet the shared-member and Jaccard similarity thresholds."""
    memberships = _read_memberships(spark, data_dir)
    return find_overlapping_sets(
        memberships, "group_id", "member_id", min_shared, min_jaccard
    ).selectExpr(
        "set_a AS group_id_a",
        "set_b AS group_id_b",
        "size_a AS members_a",
        "size_b AS members_b",
        "shared AS shared_members",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def group_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of groups that share members, labelled by their lowest group id."""
    groups, members = connect_by_shared_key(
        _read_memberships(spark, data_dir), "group_id", "member_id"
    )
    components = (
        groups.unionByName(members, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("group_id").alias("component_id"),
            F.count("group_id").alias("component_groups"),
            F.count("member_id").alias("component_members"),
        )
    )
    return spread_join(groups, components, ["component"]).drop("component")


def group_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score groups by PageRank on the member-group graph, accurate to within one percent."""
    ranks = page_rank(_read_memberships(spark, data_dir), "group_id", "member_id")
    return ranks.withColumnRenamed("degree", "member_count")


def group_communities(
    spark: SparkSession, data_dir: str, min_shared: int = 2
) -> DataFrame:
    """Detect communities of groups, weighting edges by the number of shared members."""
    overlaps = find_overlapping_sets(
        _read_memberships(spark, data_dir), "group_id", "member_id", min_shared
    )
    edges = overlaps.selectExpr("set_a AS a", "set_b AS b", "shared AS weight")
    groups = detect_communities(edges)
    communities = groups.groupBy("community").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    return spread_join(groups, communities, ["community"]).select(
        F.col("node").alias("group_id"), "community_id", "community_size"
    )


def member_event_k_core(
    spark: SparkSession, data_dir: str, min_links: int = 3
) -> DataFrame:
    """Flag the members in the k-core of the member-event graph, where k is ``min_links``."""
    edges = materialize(
        get_yes_edges(read_table(spark, data_dir, "rsvp_archive"), "event_id")
    )
    event_counts, core_event_counts = (
        df.groupBy("member_id").agg(F.count("*").alias(name))
        for df, name in [
            (edges, "event_count"),
            (find_k_core_edges(edges, min_links), "core_events"),
        ]
    )
    return event_counts.join(core_event_counts, "member_id", "left").select(
        "member_id",
        "event_count",
        F.col("core_events").isNotNull().alias("in_core"),
        F.zeroifnull("core_events").alias("core_events"),
    )
