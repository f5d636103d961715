"""Group recommendations for members."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import response_equals
from rollcall.models.holdout import (
    DAY_MICROS,
    archived_before,
    archived_at_micros,
    get_holdout_start,
)
from rollcall.operators.archive import get_latest_documents
from rollcall.operators.joins import spread_join
from rollcall.operators.ordered import OrderedRows
from rollcall.operators.ranking import ranking_order, top_k_per_key
from rollcall.sources.tables import read_table
from rollcall.stores.scratch import materialize, new_scratch_path, write_table

_HALF_LIFE_DAYS = 30


def group_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend ``k`` new groups to each member, as of four weeks before the archive's end."""
    archive = read_table(spark, data_dir, "rsvp_archive")
    recommendations = recommend_groups(archive, get_holdout_start(archive), k)
    return write_table(
        recommendations, out_dir or new_scratch_path(spark, "recommendations")
    )


def recommend_groups(archive: DataFrame, as_of: int, k: int = 10) -> DataFrame:
    """Rank the groups that each member has not joined, using documents archived before ``as_of``.

    A ``scene`` is a city or a (city, topic) pair. Members have an affinity for the scenes of their
    groups, and each scene contributes its ``k`` most popular groups as candidates, scored by their
    share of its time-decayed membership count. A small global popularity score ranks groups with
    no affinity score. This finds the top groups without a cross join of members and groups.
    """
    history = archive.filter(archived_before(as_of))
    memberships = materialize(
        history.filter(response_equals("yes"))
        .dropna(subset=["member_id", "group_id"])
        .groupBy("member_id", "group_id")
        .agg(F.min(archived_at_micros()).alias("joined_at"))
    )
    half_lives = (as_of - F.col("joined_at")) / (_HALF_LIFE_DAYS * DAY_MICROS)
    # Sum integers so that ranks are deterministic regardless of task completion order.
    decayed_count = F.sum(F.ceil(1_000 * F.pow(0.5, F.least(half_lives, F.lit(64.0)))))
    popularity = memberships.groupBy("group_id").agg(decayed_count.alias("draw"))
    details = get_latest_documents(
        history, ["group_id"], "group_country", "group_city", "topics"
    )
    groups = materialize(popularity.join(details, "group_id"))

    scores = (
        _score_affinity_candidates(memberships, groups, k)
        .unionByName(_get_popularity_fallback(memberships, groups, k))
        .unionByName(memberships, allowMissingColumns=True)
        .groupBy("member_id", "group_id")
        .agg(
            F.round(F.sum("score"), 12).alias("score"),
            F.max("joined_at").alias("joined_at"),
        )
        .filter("joined_at IS NULL")
    )
    ranked = top_k_per_key(
        scores, ["member_id"], ranking_order("score", ["group_id"]), k
    )
    return ranked.select("member_id", "rank_no", "group_id", "score")


def _score_affinity_candidates(
    memberships: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    def build_scene(weight: Column, *topic: Column) -> Column:
        scene_key = F.xxhash64(F.lower("group_country"), "group_city", *topic)
        return F.struct(scene_key.alias("scene"), weight.alias("weight"))

    # A group's city has the same weight as all of its topics combined.
    topic_scenes = F.transform(
        "topics", lambda topic: build_scene(1 / F.size("topics"), topic)
    )
    all_scenes = F.array_append(topic_scenes, build_scene(F.lit(1.0)))
    scenes = materialize(groups.select("group_id", "draw", F.inline(all_scenes)))
    totals = scenes.groupBy("scene").agg(F.sum("draw").alias("total"))
    top_groups = top_k_per_key(
        scenes, ["scene"], ranking_order("draw", ["group_id"]), k
    )
    shares = top_groups.join(totals, "scene").selectExpr(
        "scene", "group_id", "draw / total AS share"
    )

    affinities = materialize(
        spread_join(memberships, scenes, ["group_id"])
        .groupBy("member_id", "scene")
        .agg(F.sum("weight").alias("weight"))
    )
    candidates = spread_join(affinities, materialize(shares), ["scene"])
    return candidates.selectExpr("member_id", "group_id", "weight * share AS score")


def _get_popularity_fallback(
    memberships: DataFrame, groups: DataFrame, k: int
) -> DataFrame:
    """Return enough globally popular groups to give each member ``k`` they have not joined."""
    sort_keys = groups.selectExpr("-draw AS obscurity", "group_id")
    ranking = OrderedRows.by_columns(
        sort_keys, [], ["obscurity", "group_id"]
    ).with_position()
    candidate_ranks = (
        memberships.groupBy("member_id")
        .count()
        .select(
            "member_id",
            F.explode(F.sequence(F.lit(1), F.col("count") + k)).alias("position"),
        )
    )
    return spread_join(candidate_ranks, ranking.rows, ["position"]).select(
        "member_id", "group_id", (0.2 / F.col("position")).alias("score")
    )
