"""Geospatial functions using a spherical Earth model.

Proximity search uses an Earth-centered 3D grid of cubic cells. Unlike a latitude/longitude grid,
it needs no special handling at the antimeridian or the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

AXES = ("x", "y", "z")


def great_circle_distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in meters between two points given in degrees."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin(F.radians(F.col(end) - F.col(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lon_a, lon_b)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def to_cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert coordinates to Earth-centered ``x``, ``y`` and ``z`` columns, in meters."""
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": xy_radius * F.cos(F.radians(lon)),
        "y": xy_radius * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }


def cube(cell_size_m: float) -> Column:
    """Return the grid cell containing the point ``(x, y, z)``."""
    return F.struct(*(F.floor(F.col(axis) / cell_size_m).alias(axis) for axis in AXES))


def get_grid_cells_in_range(radius_m: float, cell_size_m: float) -> Column:
    """Return the 1 to 8 cells that may contain points within ``radius_m`` of ``(x, y, z)``."""
    if cell_size_m < 2 * radius_m:
        raise ValueError("a cube must be at least twice as wide as the reach")

    def get_corner_cell(corner: Column) -> Column:
        offsets = [
            (2 * F.bit_get(corner, F.lit(bit)) - 1) * radius_m
            for bit in range(len(AXES))
        ]
        return F.struct(
            *(
                F.floor((F.col(axis) + offset) / cell_size_m).alias(axis)
                for axis, offset in zip(AXES, offsets)
            )
        )

    return F.array_distinct(
        F.transform(F.sequence(F.lit(0), F.lit(7)), get_corner_cell)
    )
