"""Tests for graph operators against brute-force reference implementations."""

from collections import Counter
from itertools import pairwise
from random import Random

from fundflow.operators import graph
from tests.support import (
    assert_same_rows,
    expected_components,
    make_df,
    collect_sorted_rows,
)

EDGE_SCHEMA = "src long, dst long, weight double"


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *[(1_050, leaf) for leaf in range(1_000, 1_100)],
        *[(rng.randint(-90, -1), rng.randint(-90, -1)) for _ in range(60)],
    ]
    expected = [
        (node, component_id)
        for node, component_id in expected_components(edges).items()
        if node != component_id
    ]
    assert collect_sorted_rows(
        graph.connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ) == sorted(expected)


def test_shortest_paths_on_long_cycle_with_shortcuts(spark):
    edges = [*pairwise([*range(40), 0]), (3, 9), (20, 11), (50, 50), (50, 0), (0, 1)]
    expected = []
    for start in {src for src, _ in edges}:
        visited, frontier, depth = set(), {start}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, depth = visited | frontier, depth + 1
            expected += [(start, node, depth) for node in frontier]
    assert collect_sorted_rows(
        graph.shortest_paths(make_df(spark, EDGE_SCHEMA, edges))
    ) == sorted(expected)


def test_weighted_walks_traverse_cycles_up_to_max_steps(spark):
    walks_df = graph.weighted_walks(
        make_df(spark, EDGE_SCHEMA, [(1, 2, 0.5), (2, 1, 0.25), (2, 3, 2.0)]),
        max_steps=3,
    )
    assert collect_sorted_rows(walks_df.filter("src = 1")) == [
        (1, 1, 1.125, 0),
        (1, 2, 0.5625, 1),
        (1, 3, 1.0, 2),
    ]


def test_page_rank_is_unchanged_by_splitting_high_degree_nodes(spark):
    edges = [
        *[(0, node, float(node)) for node in range(1, 30)],
        (1, 2, 5.0),
        (2, 1, 1.0),
        (40, 41, 1.0),
    ]
    bidirectional_edges = [*edges, *[(dst, src, weight) for src, dst, weight in edges]]
    weighted_degree = Counter()
    for src, _, weight in bidirectional_edges:
        weighted_degree[src] += weight
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(5):
        contributions = [
            (dst, scores[src] * weight / weighted_degree[src])
            for src, dst, weight in bidirectional_edges
        ]
        scores = {
            node: 0.2 / len(scores)
            + 0.8
            * sum(contribution for dst, contribution in contributions if dst == node)
            for node in scores
        }

    ranks_df = graph.page_rank(
        make_df(spark, EDGE_SCHEMA, edges), iterations=5, damping=0.8, edges_per_block=4
    )
    assert_same_rows(collect_sorted_rows(ranks_df), scores.items())
