"""Test spatial and similarity searches against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from rollcall.functions.geo import EARTH_RADIUS_M
from rollcall.operators.density import cluster_by_density
from rollcall.operators.itemsets import find_frequent_itemsets
from rollcall.operators.lookalikes import find_fuzzy_match_pairs
from rollcall.operators.similarity import find_similar_sets
from rollcall.plans.topics.interests import approx_similar_groups
from rollcall.sql_text import load_statement
from tests.support import records, run_sql, to_sorted_tuples


def haversine_distances(positions):
    lat, lon = np.radians(positions).T
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def generate_points(rng, count, lat, lon, stddev_deg):
    return [
        (
            min(rng.gauss(lat, stddev_deg), 90.0),
            (rng.gauss(lon, stddev_deg) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def test_density_clusters_are_exact_in_dense_areas_and_at_pole_and_antimeridian(spark):
    rng = random.Random(2)
    positions = [
        *generate_points(rng, 400, 48.0, 11.0, 0.002),
        *generate_points(rng, 300, -17.0, 180.0, 0.02),
        *generate_points(rng, 40, 90.0, 0.0, 0.004),
        *[(5.0, 5.0)] * 4,
    ]
    is_neighbour = haversine_distances(positions) <= 300
    is_core = is_neighbour.sum(axis=1) >= 4
    num_points = len(positions)
    labels = np.where(is_core, np.arange(num_points), num_points)
    for _ in range(60):
        labels = np.where(is_neighbour & is_core, labels, num_points).min(axis=1)
    point_types = np.where(
        is_core, "core", np.where(labels < num_points, "edge", "lone")
    )
    expected = [
        (
            n,
            is_neighbour[n].sum(),
            point_types[n],
            labels[n] if labels[n] < num_points else None,
        )
        for n in range(num_points)
    ]

    rows = [(n, *position) for n, position in enumerate(positions)]
    places_df = spark.createDataFrame(rows, "id int, lat double, lon double")
    assert set(point_types) == {"core", "edge", "lone"}
    assert (
        to_sorted_tuples(cluster_by_density(places_df, 300, 4, leaf_points=4))
        == expected
    )


@pytest.mark.parametrize("crowded_from", [1, 40])
def test_name_signature_blocking_finds_all_fuzzy_matches(spark, crowded_from):
    rng = random.Random(4)

    def misspell(name):
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(name) + 1)
            replacement = rng.choice(["", "a", "é", "\U0001f3b2"])
            name = name[:index] + replacement + name[index + rng.randrange(2) :]
        return name or "x"

    positions = generate_points(rng, 300, 10.0, 180.0, 0.0007)
    base_names = ["ab", "library", "theoldboathouseé" * 2]
    names = [misspell(rng.choice(base_names)) for _ in positions]
    distances = haversine_distances(positions)
    expected = [
        (a, b, pytest.approx(distances[a, b]), edits)
        for a, b in itertools.combinations(range(len(names)), 2)
        if distances[a, b] <= 100 and (edits := edit_distance(names[a], names[b])) <= 2
    ]
    rows = [(n, name, *positions[n]) for n, name in enumerate(names)]
    places_df = spark.createDataFrame(
        rows, "id int, name string, lat double, lon double"
    )
    assert (
        to_sorted_tuples(find_fuzzy_match_pairs(places_df, 100, crowded_from))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_fuzzy_matching_finds_all_matches_across_block_sizes(spark):
    """The names and typos are synthetic."""
    rng = random.Random(5)

    def misspell(name):
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", "x", "é"])
                + name[index + rng.randrange(2) :]
            )
        return name

    rows = []
    for block_id, size in enumerate(
        [3] * 400 + [12] * 60 + [50] * 12 + [200] * 3 + [600, 1_100]
    ):
        names = [
            "".join(rng.choices("abcdefgh", k=rng.randint(1, 24))) for _ in range(size)
        ]
        for n in range(size):
            rows.append((len(rows), misspell(names[n // 20]), 10.0, block_id / 10))
    places_df = spark.createDataFrame(
        rows, "id int, name string, lat double, lon double"
    )
    expected_df = spark.sql(
        """SELECT a.id AS id_a, b.id AS id_b, 0D, levenshtein(a.name, b.name)
        FROM {places} a JOIN {places} b ON a.lon = b.lon AND a.id < b.id
        WHERE levenshtein(a.name, b.name) <= 2""",
        places=places_df,
    )
    assert to_sorted_tuples(
        find_fuzzy_match_pairs(places_df, 100, crowded_from=1)
    ) == to_sorted_tuples(expected_df)


def test_frequent_itemsets_avoid_expanding_large_baskets(spark):
    """The two large baskets contain 20 billion triples each, of which only one is frequent."""
    baskets = [
        (0, list(range(5_000))),
        (1, list(range(5_000))),
        (2, [7, 8, 4_999]),
        (3, [1, 2]),
    ]
    baskets_df = spark.createDataFrame(baskets, "basket int, items array<int>")
    itemsets_df = find_frequent_itemsets(baskets_df, 3)
    assert to_sorted_tuples(itemsets_df) == [
        (1, 2, None, 3),
        (7, 8, 4_999, 3),
        (7, 8, None, 3),
        (7, 4_999, None, 3),
        (8, 4_999, None, 3),
    ]


def assert_near_optimal(matches, sets):
    def jaccard(a, b):
        return len(sets[a] & sets[b]) / len(sets[a] | sets[b])

    exact_top_k = {
        a: sorted(
            similarity for b in sets if b != a and (similarity := jaccard(a, b)) >= 0.5
        )[-5:]
        for a in sets
    }
    assert len({(a, b) for a, b, _ in matches}) == len(matches)
    assert all(
        a != b and similarity == jaccard(a, b) >= 0.5 for a, b, similarity in matches
    )
    assert Counter(a for a, _, _ in matches) == Counter(
        {a: len(scores) for a, scores in exact_top_k.items()}
    )
    assert sum(similarity for _, _, similarity in matches) >= 0.95 * sum(
        map(sum, exact_top_k.values())
    )


@pytest.mark.usefixtures("as_if_large")
def test_similar_sets_with_many_duplicates_and_near_duplicates(spark):
    rng = random.Random(6)
    sets = [{"a", "b", "c"}] * 300 + [{*"defghijk", f"own{n}"} for n in range(200)]
    for vocab_size in (14, 40):
        words = [str(word) for word in range(vocab_size)]
        sets += [set(rng.sample(words, rng.randint(1, 7))) for _ in range(400)]
    rows = [(n, sorted(items)) for n, items in enumerate(sets)]
    matches_df = find_similar_sets(
        spark.createDataFrame(rows, "id int, items array<string>"), 5, 0.5
    )
    assert_near_optimal(to_sorted_tuples(matches_df), dict(enumerate(sets)))


def test_popular_item_in_small_sets_does_not_cause_join_explosion(spark):
    """Self-joining all 60,000 sets on the popular item would produce 3.6 billion rows."""
    sets_df = spark.range(60_000).selectExpr(
        "id", "array('popular', string(id DIV 2)) AS items"
    )
    assert find_similar_sets(sets_df, 5, 0.5, sortings=1).count() == 60_000


def test_similar_groups_are_near_optimal(spark, large_data):
    groups = records(run_sql(load_statement("latest_groups"), large_data))
    group_topics = {
        group["group_id"]: set(group["topics"]) for group in groups if group["topics"]
    }
    assert_near_optimal(
        to_sorted_tuples(approx_similar_groups(spark, large_data)), group_topics
    )
