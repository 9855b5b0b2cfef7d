"""Tests for graph operators on adversarial topologies."""

import random
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from linkloom import scratch
from linkloom.operators import (
    communities,
    components,
    embeddings,
    spam,
    suggestions,
    traversal,
)
from linkloom.sources.tables import SCHEMAS
from tests.support import plain_graph
from tests.support.compare import assert_rows, rows
from tests.support.warehouse import at


@pytest.fixture
def steps(monkeypatch):
    """Record the observed metric names of each materialized DataFrame, one entry per job step."""
    calls, original = [], scratch._observed

    def record_call(df, metrics):
        calls.append(metrics.keys())
        return original(df, metrics)

    monkeypatch.setattr(scratch, "_observed", record_call)
    return calls


def make_pagination_edges(pages):
    return [*pairwise(pages), *pairwise(reversed(pages))]


HUB_EDGES = [
    pair for page in range(2000, 2400) for pair in ((page, 1000), (1000, page + 400))
]


@pytest.mark.parametrize(
    ("pairs", "most"),
    [
        ([*make_pagination_edges(range(300)), (100, 120)], 20),
        ([*pairwise(range(150)), *HUB_EDGES], 25),
        ([*pairwise(range(150)), *HUB_EDGES, (70, 2000), (2400, 120)], 25),
    ],
)
def test_click_depth_on_long_chain_takes_few_steps(graph_of, table, steps, pairs, most):
    actual_df = traversal.click_depth(
        graph_of(pairs), table([(0,)], "vertex_id bigint")
    )
    adjacency = plain_graph.out_lists(pairs)
    depths = plain_graph.depths(adjacency, 0)

    def find_parent(vertex, sources):
        return min(
            (src for src in sources if depths.get(src, -9) + 1 == depths.get(vertex)),
            default=None,
        )

    expected = [
        (v, depths.get(v), find_parent(v, sources))
        for v, sources in plain_graph.reverse(adjacency).items()
    ]
    assert_rows(actual_df, expected)
    assert sum("front" in metric_names for metric_names in steps) < most


def test_bow_tie_regions_with_long_chains_and_disconnected_hub(graph_of, table):
    regions = {
        "core": [0, 1],
        "in": range(100, 160),
        "out": range(200, 260),
        "tube": [10, 11],
        "tendril": [20, 21, 22],
        "disconnected": {vertex for pair in HUB_EDGES for vertex in pair},
    }
    pairs = [
        *pairwise([*regions["in"], 0, 1, 0, *regions["out"]]),
        *pairwise([100, 10, 11, 259]),
    ]
    pairs += [(100, 20), (21, 259), (22, 20), *HUB_EDGES]
    actual_df = traversal.bow_tie_regions(
        graph_of(pairs), table([(0,)], "vertex_id bigint")
    )
    assert_rows(
        actual_df,
        [(vertex, region) for region in regions for vertex in regions[region]],
    )


def test_strong_components_of_pagination_chains_take_logarithmic_steps(graph_of, steps):
    step_counts = []
    for length in (30, 900):
        groups = [
            range(6),
            *(range(start, start + length) for start in (1000, 2000, 3000, 4000)),
        ]
        pairs = [
            *permutations(groups[0], 2),
            *(pair for g in groups[1:] for pair in make_pagination_edges(g)),
        ]
        pairs += [
            (upstream[-1], downstream[0]) for upstream, downstream in pairwise(groups)
        ]
        expected = [
            (v, group[0], len(group), group is groups[-1])
            for group in groups
            for v in group
        ]
        assert_rows(components.strong_components(graph_of(pairs)), expected)
        step_counts.append(len(steps) - sum(step_counts))
    assert step_counts[1] < 2 * step_counts[0]


def test_strong_components_of_chained_cycles(graph_of):
    cycles = [range(start, end) for start, end in pairwise([0, 2, 5, 6, 70, 72])]
    pairs = [pair for cycle in cycles for pair in pairwise([*cycle, cycle[0]])]
    pairs += [
        (upstream[-1], downstream[0]) for upstream, downstream in pairwise(cycles)
    ]
    expected = [
        (v, cycle[0], len(cycle), cycle is cycles[-1])
        for cycle in cycles
        for v in cycle
    ]
    assert_rows(components.strong_components(graph_of(pairs)), expected)


def test_shared_hub_does_not_merge_communities(graph_of):
    cliques = [range(start, start + 8) for start in (10, 20, 30, 40)]
    pairs = [pair for clique in cliques for pair in combinations([*clique, 99], 2)]
    actual_df = communities.detect_communities(graph_of(pairs)).filter(
        "vertex_id != 99"
    )
    expected = [(vertex, clique[0]) for clique in cliques for vertex in clique]
    assert_rows(actual_df.drop("community_size"), expected)


def test_embeddings_predict_held_out_links(graph_of):
    rng = random.Random(6)
    pairs = [
        (v, v // 20 * 20 + rng.randrange(20)) for v in range(400) for _ in range(4)
    ]
    held_out = set(pairs[::10])
    train_links = [
        pair for pair in pairs if pair not in held_out and pair[::-1] not in held_out
    ]
    menu_links = [(vertex, 999) for vertex in range(400)]
    embedding_rows = rows(
        embeddings.page_embeddings(graph_of(train_links + menu_links))
    )
    vectors = {vertex: np.array(vector) for vertex, vector in embedding_rows}
    is_closer = [
        vectors[a] @ (vectors[b] - vectors[rng.randrange(400)]) > 0 for a, b in held_out
    ]
    assert np.mean(is_closer) >= 0.9


def test_spam_scores_detect_unlabeled_link_farms_without_label_leakage(graph_of, table):
    rng, cutoff = random.Random(2), at(3, 22)
    link_farms = [range(start, start + 5) for start in range(100, 140, 5)]
    pairs = [pair for farm in link_farms for pair in permutations(farm, 2)]
    pairs += [(page, rng.randrange(100)) for page in range(100) for _ in range(4)]
    train_reviews = [(vertex, vertex >= 100, at(3, 1)) for vertex in range(50, 120)]
    mislabeled_reviews = [(vertex, vertex < 100, cutoff) for vertex in range(140)]

    def compute_scores(reviews):
        df = spam.spam_scores(
            graph_of(pairs), table(reviews, SCHEMAS["spam_reviews"]), cutoff
        )
        return dict(rows(df.drop("is_training")))

    scores = compute_scores(train_reviews)
    assert min(scores[v] for v in range(120, 140)) > max(scores[v] for v in range(50))
    assert compute_scores(train_reviews + mislabeled_reviews * 2) == pytest.approx(
        scores, rel=1e-9
    )


def test_suggestions_through_hub_match_exhaustive_search(table):
    rng = random.Random(4)
    rates = {(0, dst): rng.choice([0.1, 0.2, 0.3]) for dst in range(1, 60)}
    rates |= {(src, rng.randrange(src)): 0.25 for src in range(1, 60) for _ in range(4)}
    adjacency = plain_graph.out_lists(list(rates))
    edge_rates_df = table(
        [
            (s, d, len(adjacency[s]), len(adjacency[d]), 0.0, rate)
            for (s, d), rate in rates.items()
        ],
        "src bigint, dst bigint, src_out_degree bigint, dst_out_degree bigint, "
        "answer_rate double, copy_rate double",
    )
    expected = []
    for src, neighbors in adjacency.items():
        paths = sorted(
            (-rates[via, dst], dst) for via in neighbors for dst in adjacency[via]
        )
        candidates = dict.fromkeys(
            dst for _, dst in paths if dst not in (src, *neighbors)
        )
        expected += [
            (src, position, dst) for position, dst in zip((1, 2, 3), candidates)
        ]
    actual_df = suggestions.top_new_links(edge_rates_df, length=3).filter("score > 0")
    assert_rows(actual_df.drop("score"), expected)
