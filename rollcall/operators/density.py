"""Density-based clustering (DBSCAN) of geographic locations, with exact neighbour counts.

Dense regions avoid pairwise comparison. Locations with identical coordinates become one weighted
point, and a bounding box that lies entirely within a point's radius is counted in aggregate. Only
boxes that cross the radius boundary are subdivided. Clusters are then built by connecting grid
cells small enough that all points in a cell are neighbours.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.geo import (
    AXES,
    chord_length_m,
    cube,
    get_grid_cells_in_range,
    great_circle_distance_m,
    to_cartesian,
)
from rollcall.operators.components import connected_components
from rollcall.operators.joins import pair_join, spread_join
from rollcall.stores.scratch import materialize

_SPLIT_FACTOR = 4

# Boxes within this margin of the radius boundary fall back to the exact distance formula.
_MARGIN_M = 1e-4

_POINT_COLUMNS = ("point", "lat", "lon", *AXES)


def cluster_by_density(
    locations: DataFrame, radius_m: float, min_neighbours: int, leaf_points: int = 32
) -> DataFrame:
    """Cluster ``locations``, which have a unique ``id`` plus ``lat`` and ``lon`` columns.

    Returns ``id``, ``neighbours`` (a count that includes the location itself), ``kind`` and
    ``cluster``. A "core" location has at least ``min_neighbours``, an "edge" (border) location has
    a core neighbour, and the rest are "lone" (noise). A cluster's ID is its lowest core ``id``, and
    a border location takes the lowest cluster ID among its core neighbours.
    """
    locations = materialize(locations)
    cell_size_m = (chord_length_m(radius_m) - _MARGIN_M) / math.sqrt(3)
    points = materialize(
        locations.groupBy("lat", "lon")
        .agg(F.min("id").alias("point"), F.count("*").alias("weight"))
        .withColumns(to_cartesian())
    )
    neighbours = _find_weighted_neighbours(
        points, radius_m, cell_size_m, max(leaf_points, min_neighbours)
    )
    neighbour_counts = neighbours.groupBy("point").agg(
        F.sum("weight").alias("neighbours")
    )
    points = materialize(
        points.join(neighbour_counts, "point").withColumn("cell", cube(cell_size_m))
    )

    is_core = F.col("neighbours") >= min_neighbours
    core_points = points.filter(is_core).select("point", "cell")
    core_cells_in_range = materialize(
        spread_join(neighbours, core_points.toDF("other", "node"), ["other"])
        .select("point", "node")
        .distinct()
    )
    cell_edges = core_cells_in_range.join(core_points, "point").selectExpr(
        "cell AS a", "node AS b"
    )
    cell_clusters = _assign_cluster_ids(core_points, materialize(cell_edges.distinct()))
    point_clusters = (
        spread_join(core_cells_in_range, cell_clusters, ["node"])
        .groupBy("point")
        .agg(F.min("cluster").alias("cluster"))
    )

    kind = (
        F.when(is_core, "core")
        .when(F.col("cluster").isNotNull(), "edge")
        .otherwise("lone")
    )
    labelled = spread_join(
        locations, points.join(point_clusters, "point", "left"), ["lat", "lon"]
    )
    return labelled.select("id", "neighbours", kind.alias("kind"), "cluster")


def _assign_cluster_ids(core_points: DataFrame, cell_edges: DataFrame) -> DataFrame:
    """Label each core cell (``node``) with the lowest core point ID in its ``cluster``."""
    cells = core_points.groupBy(F.col("cell").alias("node")).agg(
        F.min("point").alias("lowest")
    )
    labelled = materialize(cells.join(connected_components(cell_edges), "node"))
    cluster_ids = labelled.groupBy("component").agg(F.min("lowest").alias("cluster"))
    return spread_join(labelled, cluster_ids, ["component"]).select("node", "cluster")


def _find_weighted_neighbours(
    points: DataFrame, radius_m: float, cell_size_m: float, leaf_points: int
) -> DataFrame:
    """Return ``point``, ``other`` and ``weight``, counting each location in a point's radius once.

    ``other`` represents a whole box only within a cell of more than ``leaf_points`` points. All
    points in such a cell are core points, so any of them can be the representative.
    """
    chord_m = chord_length_m(radius_m)
    side_m = cell_size_m
    nearby_cells = get_grid_cells_in_range(chord_m + _MARGIN_M, _SPLIT_FACTOR * side_m)
    frontier = points.select(*_POINT_COLUMNS, F.explode(nearby_cells).alias("parent"))
    can_aggregate = F.col("size") == 1
    results = []
    while True:
        min_distance, max_distance = _distances_to_box()
        is_leaf = (F.col("size") <= leaf_points) | F.lit(side_m < _MARGIN_M)
        fully_in_range = max_distance < chord_m - _MARGIN_M
        action = (
            F.when(
                fully_in_range & (can_aggregate | (F.col("size") > leaf_points)),
                "count",
            )
            .when(is_leaf, "compare")
            .otherwise("open")
        )
        candidates = materialize(
            pair_join(frontier, _compute_bounding_boxes(points, side_m), ["parent"])
            .filter(min_distance <= chord_m + _MARGIN_M)
            .select(*_POINT_COLUMNS, "box", "other", "weight", action.alias("action"))
        )
        results.append(
            candidates.filter("action = 'count'").select("point", "other", "weight")
        )
        results.append(
            _compare_leaf_points(
                candidates.filter("action = 'compare'"), points, side_m, radius_m
            )
        )
        frontier = candidates.filter("action = 'open'").select(
            *_POINT_COLUMNS, F.col("box").alias("parent")
        )
        if frontier.isEmpty():
            return materialize(reduce(DataFrame.unionByName, results))
        side_m = side_m / _SPLIT_FACTOR
        can_aggregate = F.lit(True)


def _compute_bounding_boxes(points: DataFrame, side_m: float) -> DataFrame:
    """Compute the bounding box, point totals and parent of each grid cell of side ``side_m``."""
    return points.groupBy(
        cube(_SPLIT_FACTOR * side_m).alias("parent"), cube(side_m).alias("box")
    ).agg(
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min("point").alias("other"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _distances_to_box() -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a point to a bounding box."""
    axis_offsets = [
        (F.expr(f"low_{axis} - {axis}"), F.expr(f"{axis} - high_{axis}"))
        for axis in AXES
    ]
    min_squared = sum(
        F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in axis_offsets
    )
    max_squared = sum(F.least(below, above) ** 2 for below, above in axis_offsets)
    return F.sqrt(min_squared), F.sqrt(max_squared)


def _compare_leaf_points(
    candidates: DataFrame, points: DataFrame, side_m: float, radius_m: float
) -> DataFrame:
    """Find each point's neighbours in its candidate leaf boxes by exact great-circle distance."""
    box_points = points.select(cube(side_m), "point", "weight", "lat", "lon").toDF(
        "box", "other", "weight", "other_lat", "other_lon"
    )
    pairs = spread_join(
        candidates.select("point", "lat", "lon", "box"), box_points, ["box"]
    )
    within_radius = (
        great_circle_distance_m("lat", "lon", "other_lat", "other_lon") <= radius_m
    )
    return pairs.filter(within_radius).select("point", "other", "weight")
