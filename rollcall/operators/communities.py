"""Community detection in a weighted graph by greedy modularity optimization.

This is a parallel form of the Louvain method (Blondel et al., "Fast unfolding of communities in
large networks", 2008) with one sweep per level. All nodes select their best neighbour in parallel,
the merged nodes are contracted, and the next level runs on the coarsened graph.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.coarsening import compose_node_mappings, coarsen
from rollcall.operators.joins import spread_join
from rollcall.stores.scratch import materialize, release

_PIN_ONE_IN = 8
_ROUNDING_TOLERANCE = 1e-12


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``node`` of undirected ``edges`` (``a``, ``b``, ``weight``).

    Levels are added until no merge of two communities would increase modularity. If a level's moves
    conflict and fail to increase it, they are discarded and only mutual best neighbours are merged.
    """
    edges = materialize(edges)
    nodes = materialize(_compute_node_weights(edges))
    total_degree, modularity = _compute_total_degree_and_modularity(nodes)
    mappings = [materialize(nodes.selectExpr("node", "node AS target"))]
    for level in itertools.count():
        best_neighbours = materialize(_find_best_neighbours(edges, nodes, total_degree))
        if best_neighbours.isEmpty():
            break
        moves = materialize(_select_greedy_moves(best_neighbours, nodes, level))
        new_edges, new_nodes = _contract_graph(edges, moves)
        new_modularity = _compute_total_degree_and_modularity(new_nodes)[1]
        if new_modularity <= modularity + _ROUNDING_TOLERANCE:
            release(moves, new_edges, new_nodes)
            moves = materialize(_select_mutual_moves(best_neighbours, nodes))
            new_edges, new_nodes = _contract_graph(edges, moves)
            new_modularity = _compute_total_degree_and_modularity(new_nodes)[1]
        release(edges, nodes, best_neighbours)
        edges = new_edges
        nodes = new_nodes
        modularity = new_modularity
        mappings.append(moves)
    labels = materialize(
        compose_node_mappings(mappings).withColumnRenamed("target", "community")
    )
    release(edges, nodes, best_neighbours, *mappings)
    return labels


def _contract_graph(edges: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``moves`` and return the contracted graph's edges and node weights."""
    contracted_edges = materialize(coarsen(edges, moves, _sum_edge_weights))
    return contracted_edges, materialize(_compute_node_weights(contracted_edges))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, other)", "weight")


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    """Compute each node's weighted ``degree`` and the part due to self-loops (``inside``)."""
    weight = F.col("weight").cast("double")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.sum(weight).alias("degree"),
            F.sum(F.when(F.col("node") == F.col("other"), weight).otherwise(0)).alias(
                "inside"
            ),
        )
    )


def _compute_total_degree_and_modularity(nodes: DataFrame) -> tuple[float, float]:
    """Return the total degree and the modularity, treating each node as its own community."""
    sums = nodes.selectExpr("sum(degree)", "sum(inside)", "sum(degree * degree)")
    total_degree, internal_degree, sum_of_squares = sums.first()
    return (
        (
            total_degree,
            internal_degree / total_degree - sum_of_squares / total_degree**2,
        )
        if total_degree
        else (0.0, 0.0)
    )


def _find_best_neighbours(
    edges: DataFrame, nodes: DataFrame, total_degree: float
) -> DataFrame:
    """Find each node's neighbour (``other``) with the highest positive modularity gain, if any.

    Tie-breaking is symmetric, so the endpoints of the best edge always select each other.
    """
    directed_edges = _symmetrize_edges(edges).filter("node != other")
    with_degrees = spread_join(directed_edges, nodes.select("node", "degree"), ["node"])
    with_degrees = spread_join(
        with_degrees,
        nodes.selectExpr("node AS other", "degree AS other_degree"),
        ["other"],
        base=directed_edges,
    )
    gain = F.col("weight") * total_degree - F.col("degree") * F.col("other_degree")
    tiebreaker = F.xxhash64(F.least("node", "other"), F.greatest("node", "other"))
    return (
        with_degrees.filter(gain > 0)
        .groupBy("node", "degree")
        .agg(F.max(F.struct(gain, tiebreaker, "other_degree", "other")).alias("best"))
        .select("node", "degree", "best.other", "best.other_degree")
    )


def _select_mutual_moves(best_neighbours: DataFrame, nodes: DataFrame) -> DataFrame:
    """Merge only mutual best neighbours. The pairs are disjoint, so their gains are additive."""
    pairs = best_neighbours.groupBy(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("target"),
    )
    moves = pairs.count().filter("count = 2").drop("count")
    identity_mapping = nodes.selectExpr("node", "node AS target")
    return (
        moves.union(identity_mapping)
        .groupBy("node")
        .agg(F.min("target").alias("target"))
    )


def _select_greedy_moves(
    best_neighbours: DataFrame, nodes: DataFrame, level: int
) -> DataFrame:
    """Map each node to its best neighbour.

    Only the lower-degree node of a pair moves, which prevents swaps. A sample of target nodes is
    pinned in place, so that a chain of moves merges nodes instead of just relabelling them.
    """
    candidate_moves = best_neighbours.filter(
        "degree < other_degree OR (degree = other_degree AND xxhash64(node) < xxhash64(other))"
    )
    # A pinned target node gets an extra row that overrides its own candidate move.
    is_pinned = F.pmod(F.xxhash64("other", F.lit(level)), F.lit(_PIN_ONE_IN)) == 0
    proposals = candidate_moves.withColumn("drawn", is_pinned).selectExpr(
        "stack(2, node, other, false, other, NULL, drawn) AS (node, target, stays)"
    )
    proposals_by_node = proposals.unionByName(
        nodes.select("node"), allowMissingColumns=True
    ).groupBy("node")
    target = F.when(~F.bool_or("stays"), F.max("target"))
    return proposals_by_node.agg(F.coalesce(target, F.col("node")).alias("target"))
