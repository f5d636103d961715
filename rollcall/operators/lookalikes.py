"""Fuzzy matching of places by geographic distance and name edit distance."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.geo import (
    cube,
    get_grid_cells_in_range,
    great_circle_distance_m,
    to_cartesian,
)
from rollcall.operators.joins import pair_join, spread_join
from rollcall.stores.scratch import materialize

MAX_EDITS = 2

# More segments make signatures more selective but require more of them per name. A grid cell
# gets one more segment each time its place count grows by this factor.
_SEGMENT_COUNTS = range(3, 9)
_DENSITY_FACTOR = 4

_SIGNATURES_PER_TASK = 100_000


def find_fuzzy_match_pairs(
    places: DataFrame, radius_m: float, crowded_from: int = 256
) -> DataFrame:
    """Find all pairs within ``radius_m`` whose names are at most ``MAX_EDITS`` edits apart.

    ``places`` has a unique ``id``, a ``name``, ``lat`` and ``lon``. Returns ``id_a``, ``id_b``,
    ``distance_m`` and ``name_edits``, with ``id_a < id_b``.

    Candidates are blocked by 3D grid cell. In cells with at least ``crowded_from`` places, they
    must also share a name signature, which names within the edit limit always do.
    """
    cell_size_m = 4 * radius_m
    places = materialize(
        places.withColumns(to_cartesian()).withColumn("cube", cube(cell_size_m))
    )
    dense_cubes = _find_dense_cubes(places, crowded_from)

    # Join each pair in the cell of its longer name, so that name's many signatures are built once.
    replicated = places.withColumn(
        "cube", F.explode(get_grid_cells_in_range(radius_m, cell_size_m))
    )
    longer_side = materialize(
        _add_signatures(places, dense_cubes, "_a", as_longer=True)
    )
    shorter_side = _add_signatures(replicated, dense_cubes, "_b", as_longer=False)
    candidates = pair_join(shorter_side, longer_side, ["signature"]).filter(
        "length(name_a) > length(name_b) OR (length(name_a) = length(name_b) AND id_a < id_b)"
    )
    scored = candidates.select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        great_circle_distance_m("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_m"),
        F.levenshtein("name_a", "name_b", MAX_EDITS).alias("name_edits"),
    )
    return scored.filter(
        (F.col("distance_m") <= radius_m) & (F.col("name_edits") >= 0)
    ).distinct()


def _find_dense_cubes(places: DataFrame, crowded_from: int) -> DataFrame:
    """Return each dense ``cube`` and the number of ``segments`` to split its names into."""
    dense_cubes = places.groupBy("cube").count().filter(F.col("count") >= crowded_from)
    extra_segments = F.floor(
        F.log(float(_DENSITY_FACTOR), F.col("count") / max(crowded_from, 1))
    )
    num_segments = F.least(
        _SEGMENT_COUNTS[0] + extra_segments, F.lit(_SEGMENT_COUNTS[-1])
    ).cast("int")
    return materialize(dense_cubes.select("cube", num_segments.alias("segments")))


def _add_signatures(
    places: DataFrame, dense_cubes: DataFrame, suffix: str, as_longer: bool
) -> DataFrame:
    """Return one row per place and ``signature``, hashing only the cube outside ``dense_cubes``."""
    variant_lookup = F.expr(
        _array_sql(
            [_build_edit_variants(count, as_longer) for count in _SEGMENT_COUNTS]
        )
    )
    variants = F.get(variant_lookup, F.col("segments") - _SEGMENT_COUNTS[0])
    name_signatures = F.array_distinct(F.transform(variants, _name_signature))
    signatures = F.coalesce(name_signatures, F.array(F.xxhash64("cube")))

    # Repartition explicitly: Spark sizes tasks by input bytes, not by the exploded row count.
    joined = spread_join(places, dense_cubes, ["cube"], "left")
    signature_count = (
        joined.agg(F.sum(F.coalesce(F.array_size(variants), F.lit(1)))).first()[0] or 1
    )
    return joined.repartition(
        math.ceil(signature_count / _SIGNATURES_PER_TASK), "id"
    ).select(
        F.explode_outer(signatures).alias("signature"),
        *(F.col(name).alias(name + suffix) for name in ("id", "name", "lat", "lon")),
    )


def _build_edit_variants(num_segments: int, as_longer: bool) -> list[list[int]]:
    """List each segment pair with the possible effects of edits that do not shorten the name.

    A variant holds the two segment indexes, the total length increase, and the shift of the text
    between the segments. Non-adjacent segments take one edit each. Two edits in one segment are
    covered by an adjacent pair.
    """
    length_deltas = (-1, 0, 1) if as_longer else (0,)
    variants = {
        (
            first,
            second,
            first_delta + second_delta,
            first_delta if second > first + 1 else 0,
        )
        for first, second in itertools.combinations(range(num_segments), 2)
        for first_delta, second_delta in itertools.product(length_deltas, repeat=2)
        if first_delta + second_delta >= 0
    }
    return sorted(map(list, variants))


def _name_signature(variant: Column) -> Column:
    """Hash ``cube`` together with ``name`` after removing two of its ``segments``.

    Two edits affect at most two segments of the shorter name. The longer name yields the same
    signature when split at the same boundaries, adjusted for the variant's length delta and shift.
    """
    first, second, length_delta, shift = (variant[index] for index in range(4))
    base_length = F.length("name") - length_delta
    num_segments = F.col("segments")

    def slice_segments(
        start: Column | int, end: Column, offset: Column | int
    ) -> Column:
        start_pos, end_pos = (
            F.floor(base_length * index / num_segments).cast("int")
            for index in (start, end)
        )
        return F.substr("name", start_pos + offset + 1, end_pos - start_pos)

    head = slice_segments(0, first, 0)
    middle = slice_segments(first + 1, second, shift)
    tail = slice_segments(second + 1, num_segments, length_delta)
    return F.xxhash64("cube", base_length, first, second, head, middle, tail)


def _array_sql(values: list | int) -> str:
    if isinstance(values, int):
        return str(values)
    return f"array({', '.join(map(_array_sql, values))})"
