"""Test graph operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from rollcall.operators.bipartite import find_k_core_edges, page_rank
from rollcall.operators.communities import detect_communities
from rollcall.operators.components import connected_components
from rollcall.operators.overlap import find_overlapping_sets
from rollcall.plans.audience.network import group_communities, group_influence_rank
from rollcall.sql_text import load_statement
from tests.support import records, run_sql, to_sorted_tuples


def group_nodes_by_label(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return sorted(map(sorted, nodes_by_label.values()))


def test_connected_components_on_long_chain_and_star(spark):
    chain = list(itertools.pairwise(range(150)))
    star = [(500, leaf) for leaf in range(200, 400)]
    edges_df = spark.createDataFrame([*chain, *star, *star, (900, 900)], "a int, b int")
    assert group_nodes_by_label(connected_components(edges_df).collect()) == [
        list(range(150)),
        [*range(200, 400), 500],
        [900],
    ]


def exact_page_rank(edges):
    nodes = {node for member, group in edges for node in [("m", member), ("g", group)]}
    node_index = {node: index for index, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for member, group in edges:
        adjacency[node_index["m", member], node_index["g", group]] = 1
    adjacency += adjacency.T
    transition_matrix = adjacency / adjacency.sum(axis=0)
    teleport = np.full(len(node_index), 0.15 / len(node_index))
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition_matrix, teleport
    )
    return {
        node_id: scores[n] for (kind, node_id), n in node_index.items() if kind == "g"
    }


def test_page_rank_is_within_tolerance_on_skewed_graph(spark):
    hub_group_edges = [(member, 0) for member in range(600)]
    chain_edges = [
        (599 + step, step + offset) for step in range(30) for offset in (0, 1)
    ]
    hub_member_edges = [(0, group) for group in range(100, 200)]
    edges = sorted({*hub_group_edges, *chain_edges, *hub_member_edges, (9_000, 9_000)})
    ranks_df = page_rank(
        spark.createDataFrame(edges, "m int, g int"), "g", "m", tolerance=0.002
    )
    scores = dict(ranks_df.select("g", "score").collect())
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.002)


@pytest.mark.usefixtures("as_if_large")
def test_influence_rank_distinguishes_members_and_groups_with_same_id(
    spark, awkward_data
):
    edges = to_sorted_tuples(run_sql(load_statement("memberships"), awkward_data))
    ranks = to_sorted_tuples(group_influence_rank(spark, awkward_data))
    assert {group: count for group, count, _ in ranks} == Counter(
        group for _, group in edges
    )
    scores = {group: score for group, _, score in ranks}
    assert scores == pytest.approx(exact_page_rank(edges), rel=0.01)


def test_k_core_peeling_removes_all_non_core_edges(spark):
    core_edges = list(itertools.product(range(3), range(3)))
    non_core_edges = [
        (member, member + step) for member in range(10, 18) for step in range(3)
    ]
    edges_df = spark.createDataFrame(
        [*core_edges, *non_core_edges, (0, 10)], "member int, event int"
    )
    assert to_sorted_tuples(find_k_core_edges(edges_df, 3)) == core_edges


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(3, Fraction(1, 10)), (1, Fraction(1, 3))]
)
@pytest.mark.parametrize("widespread", [1, 16])
def test_overlapping_sets_match_brute_force(spark, min_shared, min_jaccard, widespread):
    rng = random.Random(5)
    sets = {
        set_id: {-1, -2}
        | {int(rng.expovariate(1 / 60)) for _ in range(rng.choice([1, 4, 20, 150]))}
        for set_id in range(80)
    }
    set_items_df = spark.createDataFrame(
        [(s, item) for s in sets for item in sets[s]], "s int, item int"
    )
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared)
        for a, b in itertools.combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and shared >= min_jaccard * len(sets[a] | sets[b])
    ]
    overlaps_df = find_overlapping_sets(
        set_items_df, "s", "item", min_shared, min_jaccard, widespread
    )
    assert to_sorted_tuples(overlaps_df) == expected


def test_items_in_every_set_do_not_cause_join_explosion(spark):
    """Self-joining 200,000 sets on the two common items would produce 40 billion rows."""
    set_items_df = spark.range(200_000).selectExpr(
        "id", "explode(array(-1, -2, id DIV 2)) AS item"
    )
    assert (
        find_overlapping_sets(set_items_df, "id", "item", min_shared=3).count()
        == 100_000
    )


def modularity(edges, labels):
    total_degree = 2 * sum(weight for _, _, weight in edges)
    degrees = Counter()
    for a, b, weight in edges:
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
    internal_degree = sum(
        2 * weight for a, b, weight in edges if labels[a] == labels[b]
    )
    return internal_degree / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees.values()
    )


@pytest.mark.usefixtures("as_if_large")
def test_community_detection_recovers_ring_of_cliques(spark):
    cliques = [list(range(start, start + 4)) for start in range(0, 20, 4)]
    edges = [
        (a, b, 3) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(clique[0], (clique[0] + 5) % 20, 1) for clique in cliques]
    communities_df = detect_communities(
        spark.createDataFrame(edges, "a int, b int, weight int")
    )
    assert group_nodes_by_label(communities_df.collect()) == cliques


def test_group_communities_have_higher_modularity_than_city_baseline(spark, large_data):
    overlaps = to_sorted_tuples(run_sql(load_statement("shared_members"), large_data))
    edges = [(a, b, weight) for a, b, _, _, weight in overlaps if weight >= 2]
    groups = records(run_sql(load_statement("latest_groups"), large_data))
    cities = {group["group_id"]: group["group_city"] for group in groups}

    actual = to_sorted_tuples(group_communities(spark, large_data))
    labels = {group: community for group, community, _ in actual}
    assert set(labels) == {node for a, b, _ in edges for node in (a, b)}
    communities = group_nodes_by_label(labels.items())
    assert actual == sorted(
        (group, nodes[0], len(nodes)) for nodes in communities for group in nodes
    )
    assert modularity(edges, labels) > modularity(edges, cities)

    total_degree = 2 * sum(weight for *_, weight in edges)
    degrees = Counter()
    pair_weights = Counter()
    for a, b, weight in edges:
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
        pair_weights[frozenset([labels[a], labels[b]])] += weight
    merge_candidates = (
        (weight, *pair) for pair, weight in pair_weights.items() if len(pair) == 2
    )
    assert all(
        weight * total_degree <= degrees[a] * degrees[b]
        for weight, a, b in merge_candidates
    )
