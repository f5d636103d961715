"""Tests for pivot-index deduplication and KD-tree search, checked against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from rollcall.llm.jobs import nearest_embeddings, read_corpus_table
from rollcall.llm.kd_search import EUCLIDEAN, INNER_PRODUCT, KdTree, Metric, top_k
from rollcall.llm.pivot_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpus import connected_component_labels, add_conflicting_columns
from tests.support import to_sorted_tuples

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_vectors_df(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return add_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def vectors_with_cosines(rng, points, cosines):
    """Generate unit vectors with the given cosine similarities to the unit vectors ``points``."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosines[:, None] * points + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_recall_is_high_near_threshold_and_within_dominant_cluster(spark):
    rng = np.random.default_rng(11)
    base_vectors = rng.normal(size=(1_000, 64))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    neighbours = vectors_with_cosines(
        rng, base_vectors, rng.uniform(0.978, 0.984, 1_000)
    )
    cluster = vectors_with_cosines(
        rng, np.tile(base_vectors[0], (1_000, 1)), rng.uniform(0.985, 0.996, 1_000)
    )
    unit_vectors = np.vstack([base_vectors, neighbours, cluster, base_vectors[:50]])
    labels = (np.arange(len(unit_vectors)) // 100 == 19).astype(int)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)

    scaled = unit_vectors * 2.0 ** rng.integers(-600, 600, (len(unit_vectors), 1))
    scaled[-50:] = scaled[:50]
    df = make_vectors_df(
        spark, list(zip(range(len(unit_vectors)), scaled.tolist(), labels.tolist()))
    )
    actual = np.array(
        to_sorted_tuples(
            find_near_duplicate_vectors(df, 0.98, PivotIndex(block_rows=200))
        )
    )
    degrees = actual[:, 1]
    expected_degrees = adjacency.sum(axis=1)
    assert (degrees <= expected_degrees).all()
    assert degrees[1:1_000].sum() >= 0.99 * expected_degrees[1:1_000].sum()
    assert degrees[2_000:3_000].sum() >= 0.99 * expected_degrees[2_000:3_000].sum()
    component_ids = connected_component_labels(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert np.mean(actual[:, 2] == list(component_ids.values())) >= 0.99
    assert (actual[:, 3] == (actual[:, 0] == actual[:, 2])).all()


def test_invalid_vectors_are_isolated_and_chains_form_one_component(spark):
    chain = [(10 + n, [math.cos(0.15 * n), math.sin(0.15 * n)], 1) for n in range(4)]
    edge_cases = [
        *INVALID_VECTORS,
        [0.0, 0.0],
        [],
        *INVALID_VECTORS,
        [0.0, 0.0],
        [],
        [1.0, 0.0, 0.0],
    ]
    isolated = [(100 + n, vector, 1) for n, vector in enumerate(edge_cases)]
    isolated += [(1, [1.0, 0.0], None), (2, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    duplicate_id_rows = [(5, [0.0, -1.0], 1), (5, [-0.0, -1.0], 1), (5, [-1.0, 0.0], 1)]
    expected = [
        (10, 1, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 1, 10, False),
    ]
    expected += [(5, degree, 5, True) for degree in (1, 1, 0)]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated]
    actual = find_near_duplicate_vectors(
        make_vectors_df(spark, chain + isolated + duplicate_id_rows)
    )
    assert Counter(to_sorted_tuples(actual)) == Counter(expected)


def best(points, queries, k, score):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-score(query, point), i) for i, point in points if i != query_id
        )
        results += [
            (query_id, rank, i, -value) for rank, (value, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def pad_vector(vector):
    return np.pad(vector, (0, 3 - len(vector)))


@pytest.mark.parametrize(
    ("metric", "score"),
    [
        (INNER_PRODUCT, lambda a, b: pad_vector(a) @ pad_vector(b)),
        (EUCLIDEAN, lambda a, b: -np.square(pad_vector(a) - pad_vector(b)).sum()),
    ],
)
def test_top_k_matches_brute_force_over_three_rounds_with_many_ties(
    spark, metric, score
):
    grid = np.random.default_rng(12).integers(-3, 4, (600, 3)).astype(float).tolist()
    points = [
        *enumerate(grid),
        (0, grid[0]),
        (700, []),
        (710, [9.0]),
        (720, [0.0, 0.0, 0.0]),
    ]
    rows = [
        *points,
        *((800, vector) for vector in INVALID_VECTORS),
        (None, [9.0, 9.0, 9.0]),
    ]
    df = make_vectors_df(spark, [(*row, None) for row in rows])
    actual = top_k(
        df, df.filter("vec_id % 10 = 0"), 4, metric, shard_values=90, leaf_rows=4
    )
    assert to_sorted_tuples(actual) == best(
        points, [row for row in points if row[0] % 10 == 0], 4, score
    )


def test_bounding_boxes_and_score_lower_bound_prune_most_leaves():
    rng, pair_counts = np.random.default_rng(13), []

    def count_and_score(queries, points):
        pair_counts.append(len(queries) * len(points))
        return EUCLIDEAN.scores(queries, points)

    counting_metric = Metric(count_and_score, EUCLIDEAN.bounds)
    tree = KdTree(rng.random((8_192, 3)), np.arange(8_192), 16)
    queries = rng.random((50, 3))
    scores, _ = tree.search(
        queries, np.full(50, -1), np.full(50, -np.inf), 5, counting_metric, party=1
    )
    baseline_pairs = sum(pair_counts)
    tree.search(queries, np.full(50, -1), scores[:, 0], 5, counting_metric, party=1)
    assert sum(pair_counts) - baseline_pairs < baseline_pairs < 0.02 * 50 * 8_192


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    two_row_df = make_vectors_df(spark, [(1, [1.0], 0), (2, [-2.0], 0)])
    empty_df = make_vectors_df(spark, [])
    assert to_sorted_tuples(top_k(two_row_df, two_row_df)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert (
        top_k(empty_df, two_row_df).count() == top_k(two_row_df, empty_df).count() == 0
    )
    assert find_near_duplicate_vectors(empty_df).count() == 0


def test_search_job_matches_brute_force(spark, large_data):
    rows = read_corpus_table(spark, large_data, "embeddings").collect()
    points = [
        (row.vec_id, np.floor(256 * np.array(row.embedding)).astype(int))
        for row in rows
    ]
    expected = best(points, [row for row in points if row[0] % 50 == 0], 5, np.dot)
    assert to_sorted_tuples(nearest_embeddings(spark, large_data)) == expected
