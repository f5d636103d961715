"""Graph coarsening, shared by connected components and community detection.

Each step is a mapping from ``node`` to ``target``. Nodes with the same target are contracted into
a single node with the target's ID.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.joins import spread_join


def coarsen(
    edges: DataFrame, mapping: DataFrame, merge_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Remap both endpoints of each edge and order them so that ``a <= b``.

    ``merge_edges`` reduces parallel edges to one. It also runs between the two remappings: the
    first can make all of a hub's edges identical, and identical rows would share a salt in the
    second.
    """
    partially_remapped = merge_edges(_remap_nodes(edges, "a", mapping))
    remapped = _remap_nodes(partially_remapped, "b", mapping, base=edges)
    return merge_edges(
        remapped.withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    )


def compose_node_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Map each original node to its final target, starting from the last (smallest) mapping."""
    *earlier_mappings, composed = mappings
    for mapping in reversed(earlier_mappings):
        composed = _remap_nodes(mapping, "target", composed)
    return composed


def _remap_nodes(
    df: DataFrame, column: str, mapping: DataFrame, base: DataFrame | None = None
) -> DataFrame:
    lookup = mapping.select(
        F.col("node").alias(column), F.col("target").alias("moved_to")
    )
    joined = spread_join(df, lookup, [column], "left", base=base)
    return joined.withColumn(column, F.coalesce("moved_to", column)).select(*df.columns)
