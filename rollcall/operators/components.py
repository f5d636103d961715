"""Connected components by randomized contraction.

Each iteration orders the nodes at random, maps every node to the first node within two hops, and
contracts the graph onto those representatives. The graph shrinks by a constant factor regardless
of topology, so even a path takes a logarithmic number of iterations (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020). The second hop contracts a hub's neighbourhood
in a single iteration. No iteration collects a node's adjacency list in one place.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.coarsening import compose_node_mappings, coarsen
from rollcall.operators.joins import spread_join
from rollcall.stores.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges`` with columns ``a`` and ``b``.

    Returns ``node`` and ``component``, the ID of a representative node. To include an isolated
    node, give it a self-loop.
    """
    mappings = []
    for iteration in itertools.count():
        mappings.append(materialize(_choose_neighbours(edges, iteration)))
        contracted_edges = materialize(
            coarsen(edges, mappings[-1], DataFrame.distinct).filter("a != b")
        )
        if iteration:
            release(edges)
        edges = contracted_edges
        if edges.isEmpty():
            return compose_node_mappings(mappings).withColumnRenamed(
                "target", "component"
            )


class SharedComponents(NamedTuple):
    """The ``component`` label of each node (``nodes``) and of each shared key (``ties``)."""

    nodes: DataFrame
    ties: DataFrame


def connect_by_shared_key(
    node_keys: DataFrame, node_col: str, key_col: str
) -> SharedComponents:
    """Find connected components of ``node_col`` values linked by a shared ``key_col`` value.

    Nodes that share a key are connected to the minimum node for that key, rather than pairwise.
    """
    node_keys = materialize(node_keys.select(F.col(node_col).alias("a"), key_col))
    representatives = node_keys.groupBy(key_col).agg(F.min("a").alias("b"))
    edges = materialize(
        spread_join(node_keys, representatives, [key_col]).select("a", "b").distinct()
    )
    node_labels = materialize(connected_components(edges))
    key_labels = spread_join(
        representatives.withColumnRenamed("b", "node"), node_labels, ["node"]
    ).drop("node")
    return SharedComponents(node_labels.withColumnRenamed("node", node_col), key_labels)


def _choose_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node within two hops that has the lowest hash for this iteration."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    node_priority, neighbour_priority = (
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("draw"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("node", "other")
    )
    one_hop = directed_edges.groupBy("other").agg(
        F.min(F.least(node_priority, neighbour_priority)).alias("first")
    )
    two_hops = spread_join(directed_edges, one_hop, ["other"]).groupBy("node")
    return two_hops.agg(F.min("first")["target"].alias("target"))
