"""Tests that graph jobs return correct results without shuffling a row per edge per iteration."""

from collections import Counter

import pytest

from linkloom import settings
from linkloom.jobs import restartable
from linkloom.operators import communities
from linkloom.operators.betweenness import betweenness
from linkloom.operators.gateways import gateway_pages
from linkloom.operators.hits import hits
from linkloom.operators.rank_variants import topic_rank, trust_and_distrust
from linkloom.operators.ranking import ranks_until_stable, rank_within_tolerance
from linkloom.operators.suggestions import top_new_links
from linkloom.operators.traversal import bow_tie_regions, click_depth
from tests.support import plain_graph
from tests.support.compare import assert_rows, rows
from tests.support.traffic import shuffled, make_random_edges

EDGES = make_random_edges()
ADJACENCY_LISTS = plain_graph.out_lists(EDGES)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    overrides = {
        settings.ROWS_PER_TASK_KEY: "2500",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings.overridden(spark, overrides):
        yield


def test_batched_betweenness_limits_shuffle_rows(spark, graph_of):
    edges = make_random_edges(pages=120, links=20)
    expected = plain_graph.betweenness(plain_graph.out_lists(edges))
    with settings.overridden(spark, {settings.ROWS_PER_TASK_KEY: "40"}), shuffled(
        spark
    ) as metrics:
        assert_rows(betweenness(graph_of(edges), 120, 0), expected.items())
    assert metrics.rows < 10 * len(edges)


def test_rank_within_tolerance_shuffles_packed_deltas(spark, graph_of):
    with shuffled(spark) as metrics:
        actual = dict(rows(rank_within_tolerance(graph_of(EDGES), 1e-9)))
    assert actual == pytest.approx(plain_graph.pagerank(ADJACENCY_LISTS, 60), rel=1e-9)
    assert metrics.rows < 3 * len(EDGES)


def test_ranks_until_stable_shuffles_arrays(spark, graph_of):
    with shuffled(spark) as metrics:
        actual = rows(ranks_until_stable(graph_of(EDGES), 1e-12))
    expected = plain_graph.pagerank(ADJACENCY_LISTS, actual[0][2])
    assert {vertex: rank for vertex, rank, _ in actual} == pytest.approx(
        expected, rel=1e-9
    )
    assert metrics.rows < 3 * len(EDGES)


def test_gateways_skip_tree_traversal_for_pages_linked_from_two_branches(
    spark, graph_of, table
):
    with shuffled(spark) as metrics:
        result_df = gateway_pages(graph_of(EDGES), table([(0,)], "vertex_id bigint"))
        assert_rows(result_df, plain_graph.dominators(ADJACENCY_LISTS, 0))
    assert metrics.rows < 10 * len(EDGES)


def test_block_based_bfs_traverses_long_chain(graph_of, table):
    edges = [*EDGES, *((page, page + 1) for page in range(399, 450))]
    result_df = click_depth(graph_of(edges), table([(0,)], "vertex_id bigint")).drop(
        "parent_id"
    )
    assert_rows(result_df, plain_graph.depths(plain_graph.out_lists(edges), 0).items())


def test_hubs_and_authorities_share_edge_layout(spark, graph_of):
    authorities, hubs = plain_graph.hits(ADJACENCY_LISTS, 10)
    with shuffled(spark) as metrics:
        assert_rows(
            hits(graph_of(EDGES)),
            [(v, authorities[v], hubs[v]) for v in ADJACENCY_LISTS],
        )
    assert metrics.rows < 3 * len(EDGES)


def test_community_contraction_processes_each_undirected_edge_once(spark, table):
    undirected_edges = [(a, b) for a, b in EDGES if a < b]
    edges = [
        *((a, b, 1) for a, b in undirected_edges),
        *((b, a, 1) for a, b in undirected_edges),
        (5, 5, 6),
    ]
    labels_df = table(
        [(vertex, vertex % 3) for vertex in ADJACENCY_LISTS],
        "vertex_id bigint, label bigint",
    )
    expected = Counter()
    for src, dst, weight in edges:
        expected[src % 3, dst % 3] += weight
    with shuffled(spark) as metrics:
        result_df = communities._contract_edges(
            table(edges, "src bigint, dst bigint, weight int"), labels_df
        )
        assert_rows(result_df, [(*pair, weight) for pair, weight in expected.items()])
    assert metrics.rows < 3 * len(undirected_edges)


def test_suggestions_shuffle_target_lists_instead_of_paths(spark, table):
    copy_rates = {(src, dst): (src * dst % 97 + 1) / 100 for src, dst in EDGES}
    rated_edges_df = table(
        [(src, dst, 25, 25, 0.0, rate) for (src, dst), rate in copy_rates.items()],
        "src bigint, dst bigint, src_out_degree bigint, dst_out_degree bigint, "
        "answer_rate double, copy_rate double",
    )
    expected = []
    for src, neighbors in ADJACENCY_LISTS.items():
        paths = (
            (-copy_rates[via, dst], dst)
            for via in neighbors
            for dst in ADJACENCY_LISTS[via]
        )
        negated_rate, dst = min(
            path for path in paths if path[1] not in (src, *neighbors)
        )
        expected.append((src, 1, dst, -negated_rate))
    with shuffled(spark) as metrics:
        assert_rows(top_new_links(rated_edges_df, length=1), expected)
    assert metrics.rows < 25 * len(EDGES)


def test_hits_resumes_from_snapshot_with_single_edge_layout(spark, graph_of, tmp_path):
    authorities, hubs = plain_graph.hits(ADJACENCY_LISTS, 4)
    restartable.hits_with_snapshots(graph_of(EDGES), str(tmp_path), 1)
    with shuffled(spark) as metrics:
        result_df = restartable.hits_with_snapshots(graph_of(EDGES), str(tmp_path), 4)
        assert_rows(result_df, [(v, authorities[v], hubs[v]) for v in ADJACENCY_LISTS])
    assert metrics.rows < 3 * len(EDGES)


def test_trust_and_distrust_are_shuffled_as_arrays(spark, graph_of, table):
    seed_dfs = (table([(page,)], "vertex_id bigint") for page in (1, 2))
    with shuffled(spark) as metrics:
        _, trust, distrust = zip(*rows(trust_and_distrust(graph_of(EDGES), *seed_dfs)))
    assert (sum(trust), sum(distrust)) == pytest.approx((1, 1))
    assert metrics.rows < 10 * len(EDGES)


def test_array_based_topic_rank_matches_row_based_result(spark, graph_of, table):
    graph = graph_of([*EDGES, (1, 400), (401, None)])
    seeds = [(topic, page) for topic in range(40) for page in (topic, 401)]
    seeds_df = table(seeds, "topic int, vertex_id bigint")
    expected = rows(topic_rank(graph, seeds_df).filter("topic < 6"))
    with shuffled(spark) as metrics:
        assert_rows(topic_rank(graph, seeds_df.filter("topic < 6")), expected)
    assert metrics.rows < 6 * len(EDGES)


def test_bow_tie_traversals_share_edge_layout(spark, graph_of, table):
    graph = graph_of([*EDGES, (400, 1), (2, 401)])
    with shuffled(spark) as metrics:
        result_df = bow_tie_regions(graph, table([(0,)], "vertex_id bigint"))
        assert_rows(
            result_df,
            [
                *((vertex, "core") for vertex in ADJACENCY_LISTS),
                (400, "in"),
                (401, "out"),
            ],
        )
    assert metrics.rows < 5 * len(EDGES)


def test_pagerank_resumes_from_snapshot_using_arrays(spark, graph_of, tmp_path):
    restartable.rank_with_snapshots(graph_of(EDGES), str(tmp_path), 1)
    with shuffled(spark) as metrics:
        result_df = restartable.rank_with_snapshots(
            graph_of(EDGES), str(tmp_path), 10
        ).read()
    expected = plain_graph.pagerank(ADJACENCY_LISTS, 10)
    assert_rows(result_df.select("vertex_id", "rank_score"), expected.items())
    assert metrics.rows < 3 * len(EDGES)


def test_resumed_pagerank_shuffles_fewer_rows_than_vertices(spark, graph_of, tmp_path):
    edges = [*EDGES, *EDGES[:500], (1, 400), (401, None)]
    restartable.rank_with_snapshots(graph_of(edges), str(tmp_path), 1)
    low_sample_rate_conf = {settings.ROWS_PER_TASK_KEY: "100000"}
    with settings.overridden(spark, low_sample_rate_conf), shuffled(spark) as metrics:
        result_df = restartable.rank_with_snapshots(
            graph_of(edges), str(tmp_path), 2
        ).read()
    expected = plain_graph.pagerank(plain_graph.out_lists(edges), 2)
    assert_rows(result_df.select("vertex_id", "rank_score"), expected.items())
    assert metrics.rows < len(expected)
