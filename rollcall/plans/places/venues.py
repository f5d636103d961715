"""Venue analytics: heatmaps, duplicate detection and spatial clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.values import (
    floor_tenths,
    has_valid_coordinates,
    response_equals,
)
from rollcall.operators.archive import get_geolocated_venues
from rollcall.operators.density import cluster_by_density
from rollcall.operators.lookalikes import find_fuzzy_match_pairs
from rollcall.sources.tables import read_table


def venue_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yes responses by venue location on a 0.1-degree grid."""
    yes_responses = read_table(spark, data_dir, "rsvp_archive").filter(
        response_equals("yes") & has_valid_coordinates()
    )
    events = yes_responses.groupBy("lat", "lon", "venue_id", "event_id").count()
    axes = ("lat", "lon")
    count = F.col("count")
    means = (
        F.sum(F.col(axis).try_cast("double") * count) / F.sum(count) for axis in axes
    )
    return events.groupBy(
        *(floor_tenths(axis).alias(f"cell_{axis}") for axis in axes)
    ).agg(
        F.sum("count").alias("yes_count"),
        F.count_distinct("venue_id").alias("venue_count"),
        F.count_distinct("event_id").alias("event_count"),
        *(mean.alias(f"mean_{axis}") for axis, mean in zip(axes, means)),
    )


def venue_duplicates(
    spark: SparkSession, data_dir: str, radius_m: float = 100
) -> DataFrame:
    """Find duplicate venues within ``radius_m`` by fuzzy name match, ignoring case and spaces."""
    venues = get_geolocated_venues(
        read_table(spark, data_dir, "rsvp_archive"), "venue_name"
    )
    normalized_name = F.replace(F.lower("venue_name"), F.lit(" "))
    points = venues.select(
        F.col("venue_id").alias("id"), normalized_name.alias("name"), "lat", "lon"
    )
    pairs = find_fuzzy_match_pairs(points.filter("name != ''"), radius_m)
    return pairs.withColumnsRenamed({"id_a": "venue_id_a", "id_b": "venue_id_b"})


def venue_hotspots(
    spark: SparkSession, data_dir: str, radius_m: float = 300, min_neighbours: int = 4
) -> DataFrame:
    """Find venue hotspots of arbitrary shape using density-based clustering."""
    venues = get_geolocated_venues(read_table(spark, data_dir, "rsvp_archive"))
    points = venues.withColumnRenamed("venue_id", "id")
    clustered = cluster_by_density(points, radius_m, min_neighbours)
    return clustered.withColumnsRenamed({"id": "venue_id", "cluster": "hotspot_id"})
