"""PageRank and k-cores for bipartite graphs, such as the member-group graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import SpreadJoiner, semi_join, spread_join
from rollcall.stores.scratch import materialize, release


def page_rank(
    edges: DataFrame,
    ranked_col: str,
    other_col: str,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute PageRank for the ``ranked_col`` side of distinct, undirected ``edges``.

    Returns that column, ``degree`` and ``score``. Scores sum to 1 across both sides, and the
    relative error of every score is guaranteed to be at most ``tolerance``.
    """
    edges = materialize(edges.select(ranked_col, other_col))
    with (
        SpreadJoiner(edges, [ranked_col]).pinned() as forward_joiner,
        SpreadJoiner(edges, [other_col]).pinned() as backward_joiner,
    ):
        converged = _iterate_until_converged(
            forward_joiner, backward_joiner, damping, tolerance
        )
    num_nodes = edges.agg(
        F.count_distinct(ranked_col) + F.count_distinct(other_col)
    ).scalar()
    score = F.col("passed") * (1 - damping) / num_nodes
    return converged.select(ranked_col, "degree", score.alias("score"))


def _iterate_until_converged(
    forward_joiner: SpreadJoiner,
    backward_joiner: SpreadJoiner,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Iterate until ``passed`` converges to the score, in units of per-node teleport probability.

    Each iteration propagates scores to the other side and back: x -> base + A x, with A
    non-negative. If no residual exceeds ``tolerance * base``, no relative error exceeds
    ``tolerance``. A's eigenvalues lie between 0 and damping squared, so Polyak momentum applies and
    converges in about a third as many iterations as the unaccelerated method.
    """
    ranked_keys = forward_joiner.keys
    other_keys = backward_joiner.keys

    def propagate_back(contributions: DataFrame) -> DataFrame:
        score = 1 + damping * F.sum("flow")
        back_contributions = backward_joiner.join(
            contributions.groupBy(other_keys).agg((score / F.count("*")).alias("flow"))
        )
        return back_contributions.groupBy(ranked_keys).agg(
            F.count("*").alias("degree"), score.alias("passed")
        )

    root = math.sqrt(1 - damping**2)
    step_size = (2 / (1 + root)) ** 2
    momentum = ((1 - root) / (1 + root)) ** 2
    residual = F.col("passed") - F.col("guess")
    delta = step_size * residual + momentum * F.col("move")
    # This initial estimate gives every connected component exactly its final total score.
    initial_cols = {
        "base": F.col("passed"),
        "guess": F.col("passed") / root**2,
        "move": F.lit(0.0),
    }
    update_cols = {
        "error": F.abs(residual) / F.col("base"),
        "guess": F.col("guess") + delta,
        "move": delta,
    }

    state = materialize(
        propagate_back(forward_joiner.rows.withColumn("flow", F.lit(0.0))).withColumns(
            initial_cols
        )
    )
    while True:
        propagated = propagate_back(
            forward_joiner.join(
                state.selectExpr(*ranked_keys, "guess / degree AS flow")
            )
        )
        previous_estimates = state.select(*ranked_keys, "base", "guess", "move")
        previous_state = state
        state = materialize(
            propagated.join(previous_estimates, ranked_keys).withColumns(update_cols)
        )
        release(previous_state)
        if state.filter(F.col("error") > tolerance).isEmpty():
            return state


def find_k_core_edges(edges: DataFrame, min_degree: int) -> DataFrame:
    """Return the k-core of distinct, two-column ``edges``, where k is ``min_degree``.

    Nodes below ``min_degree`` are removed iteratively until none remain. Each node's ``slack``
    (its degree minus ``min_degree``) is computed once. An iteration then visits only the neighbours
    of nodes removed in the previous iteration, and writes only nodes that have lost an edge.
    """
    sides = edges.columns
    edges = materialize(edges)
    node_structs = {
        side: F.struct(
            *(F.when(F.lit(name == side), F.col(name)).alias(name) for name in sides)
        )
        for side in sides
    }
    left, right = node_structs.values()
    directed_edges = edges.select(
        F.stack(F.lit(2), left, right, right, left).alias("end", "other")
    )
    node_slack = materialize(
        directed_edges.groupBy("other").agg((F.count("*") - min_degree).alias("slack"))
    )
    directed_edges = materialize(
        spread_join(directed_edges, node_slack.filter("slack >= 0"), ["other"])
    )

    affected = materialize(
        node_slack.filter("slack < 0").selectExpr("*", "0L AS lost", "true AS fell")
    )
    while not (
        frontier := affected.filter("fell").selectExpr("other AS end")
    ).isEmpty():
        decrements = semi_join(directed_edges, frontier).selectExpr(
            "other", "slack", "0L AS before", "1L AS lost"
        )
        all_decrements = decrements.union(
            affected.selectExpr("other", "slack", "lost", "lost")
        )
        is_newly_removed = F.expr("sum(lost) > slack AND sum(before) <= slack").alias(
            "fell"
        )
        updated = all_decrements.groupBy("other", "slack").agg(
            F.sum("lost").alias("lost"), is_newly_removed
        )
        previous_affected = affected
        affected = materialize(updated)
        release(previous_affected)
    release(directed_edges, node_slack)

    core_edges = edges
    removed_nodes = affected.filter("lost > slack").select("other.*")
    for side in sides:
        core_edges = spread_join(
            core_edges,
            removed_nodes.select(side).dropna(),
            [side],
            "left_anti",
            base=edges,
        )
    return core_edges.select(*sides)
