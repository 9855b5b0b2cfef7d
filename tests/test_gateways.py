"""Tests for gateway pages (dominators) against a brute-force vertex-removal reference."""

import random
from itertools import pairwise

import pytest

from linkloom.operators import gateways
from tests.support import plain_graph
from tests.support.compare import assert_rows
from tests.support.warehouse import SITE


@pytest.fixture
def from_zero(graph_of, table):
    return lambda pairs: gateways.gateway_pages(
        graph_of(pairs), table([(0,)], "vertex_id bigint")
    )


def test_dominators_of_diamond_with_tail(from_zero):
    diamond = [(0, 1), (1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (5, 0)]
    irrelevant_edges = [(4, 5), (5, 5), (9, 5), (None, 4), (8, None)]
    expected = [(0, None, 5), (1, 0, 4), (2, 1, 0), (3, 1, 0), (4, 1, 1), (5, 4, 0)]
    assert_rows(from_zero(diamond + irrelevant_edges), expected)


@pytest.mark.parametrize(
    ("pairs", "expected"), [([(1, 2)], []), ([(0, None)], [(0, None, 0)])]
)
def test_missing_or_isolated_start_vertex(from_zero, pairs, expected):
    assert_rows(from_zero(pairs), expected)


def test_dominators_of_random_subgraphs_match_reference(from_zero, split_everything):
    rng, pairs = random.Random(1), []
    for root in range(1, 800, 20):
        pages = range(root, root + 20)
        pairs += [(0, root), *((rng.randrange(root, page), page) for page in pages[1:])]
        pairs += [tuple(rng.sample(pages, 2)) for _ in range(rng.randrange(16))]
    assert_rows(
        from_zero(pairs), plain_graph.dominators(plain_graph.out_lists(pairs), 0)
    )


def test_long_chains_converge_in_few_iterations(from_zero, monkeypatch):
    calls, original = [], gateways.describe_tree
    monkeypatch.setattr(
        gateways, "describe_tree", lambda tree: calls.append(1) or original(tree)
    )
    two_way = [
        *pairwise([0, *range(1, 300), 0]),
        *((page, page + 300) for page in range(1, 300)),
    ]
    one_way = pairwise([0, *range(1000, 1200), 1050])
    skip_chain = [
        (page, page - step) for page in range(2200, 2002, -1) for step in (1, 2)
    ]
    pairs = [
        *two_way,
        *(pair[::-1] for pair in two_way),
        *one_way,
        (0, 2200),
        *skip_chain,
    ]
    assert_rows(
        from_zero(pairs), plain_graph.dominators(plain_graph.out_lists(pairs), 0)
    )
    assert len(calls) <= 10
