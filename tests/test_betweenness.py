"""Tests for betweenness centrality against hand-computed values and a reference implementation."""

import random

import pytest

from linkloom.operators.betweenness import betweenness
from tests.support import plain_graph
from tests.support.compare import assert_rows


def test_diamond_splits_betweenness_across_shortest_paths(graph_of):
    pairs = [(1, 2), (1, 2), (1, 3), (2, 4), (3, 4), (4, 4), (4, 5), (6, None)]
    # Vertices 2 and 3 each lie on half of the shortest paths 1 -> 4 and 1 -> 5. Vertex 4 lies on
    # all paths from 1, 2 and 3 to 5. Scores are normalized by 20 ordered pairs.
    expected = [(1, 0.0), (2, 1 / 20), (3, 1 / 20), (4, 3 / 20), (5, 0.0), (6, 0.0)]
    assert_rows(betweenness(graph_of(pairs), 8, 0.1), expected)


@pytest.mark.parametrize("pairs", [[], [(1, None)], [(1, 2), (2, 1)]])
def test_betweenness_is_zero_with_fewer_than_three_vertices(graph_of, pairs):
    expected = [(vertex, 0.0) for vertex in plain_graph.out_lists(pairs)]
    assert_rows(betweenness(graph_of(pairs), 2, 0.1), expected)


def test_zero_tolerance_samples_all_sources(graph_of, split_everything):
    rng = random.Random(0)
    pairs = [
        (page, target) for page in range(140) for target in (0, rng.randrange(140))
    ]
    pairs += [(0, page) for page in range(0, 140, 2)]
    expected = plain_graph.betweenness(plain_graph.out_lists(pairs))
    assert_rows(betweenness(graph_of(pairs), 70, 0), expected.items())
