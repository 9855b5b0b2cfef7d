"""Tests for message passing between vertex blocks: exact sums, shuffle volume and cleanup."""

from collections import Counter

import numpy as np
import pytest

from linkloom import loops
from linkloom.operators import embeddings, hits
from linkloom.operators.blocks import blocked, block_metric
from linkloom.operators.graph import Graph
from linkloom.operators.rank_variants import topic_rank
from linkloom.scratch import checkpoint
from tests.support import plain_graph
from tests.support.compare import assert_rows, rows
from tests.support.traffic import shuffled, make_random_edges


@pytest.mark.parametrize("name", ["{}", "string({})", "named_struct('id', {})"])
def test_forward_and_backward_sums_are_exact_on_skewed_graph(
    table, split_everything, name
):
    links = [
        (*pair, v % 3 + 1)
        for v in range(2, 200)
        for pair in ((0, v), (v, 1), (v, v // 2 + 1))
    ]
    edges = table(links, "a bigint, b bigint, weight int").selectExpr(
        f"{name.format('a')} AS src", f"{name.format('b')} AS dst", "weight"
    )
    numbers = table([(number,) for number in range(201)], "number bigint")

    def send(block):
        for backward in (False, True):
            block.send(block.column("number").to_numpy() + 1.0, int(backward), backward)

    def receive(block):
        columns = {
            col_name: block.column(col_name) for col_name in ("vertex_id", "number")
        }
        block.keep(
            "sums", **columns, forward=block.receive(0), backward=block.receive(1, True)
        )

    vertices = numbers.selectExpr(f"{name.format('number')} AS vertex_id", "number")
    with blocked(Graph(edges).merged_edges(), vertices) as blocks:
        messages_df = checkpoint(blocks.step(blocks.start(send), receive)).frame
    forward, backward = Counter(), Counter()
    for src, dst, weight in links:
        forward[dst] += weight * (src + 1)
        backward[src] += weight * (dst + 1)
    actual_df = blocks.rows(
        messages_df, "sums", "number bigint, forward double, backward double"
    )
    expected = [(v, float(forward[v]), float(backward[v])) for v in range(201)]
    assert_rows(actual_df.drop("vertex_id"), expected)


def test_embeddings_match_formula_and_clean_up_shuffle_files(spark, graph_of):
    def get_shuffle_file_sizes():
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        files = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            disk_manager.getAllFiles()
        )
        return {file.getName(): file.length() for file in files}

    pairs = [*make_random_edges(), (400, None)]
    initial = dict(
        rows(embeddings.page_embeddings(graph_of(pairs), dimensions=30, steps=0))
    )
    before = get_shuffle_file_sizes()
    with shuffled(spark) as shuffle_metrics:
        actual = dict(rows(embeddings.page_embeddings(graph_of(pairs), dimensions=30)))
    bytes_left = sum(
        size for name, size in get_shuffle_file_sizes().items() if name not in before
    )
    assert bytes_left < shuffle_metrics.bytes / 2
    adjacency = np.eye(401)
    for vertex, neighbors in plain_graph.neighbors(
        plain_graph.out_lists(pairs)
    ).items():
        adjacency[vertex, list(neighbors)] = 1
    propagation = np.linalg.matrix_power(
        adjacency / adjacency.sum(axis=0), embeddings.STEPS
    )
    expected = propagation @ np.array([initial[vertex] for vertex in range(401)])
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.array([actual[vertex] for vertex in range(401)]) == pytest.approx(
        expected, abs=1e-6
    )


def test_block_layout_packs_duplicate_edges_and_adds_missing_vertices(
    spark, graph_of, table
):
    pairs = [*make_random_edges(), *make_random_edges()[:500], (400, None)]
    schema = "vertex_id bigint, authority_score double, hub_score double"
    scores_df = table(
        [(1, 0.25, 0.5), (1, 0.75, 0.5), (2, None, None), (400, 2.0, 2.0)], schema
    )
    authorities, hubs = plain_graph.hits(plain_graph.out_lists(pairs), 1)
    with shuffled(spark) as shuffle_metrics:
        actual_df = hits.hits_step(graph_of(pairs), scores_df)
        assert_rows(actual_df, [(v, authorities[v], hubs[v]) for v in range(400)])
    assert shuffle_metrics.rows < len(pairs) / 10


def test_duplicate_edges_do_not_skew_blocks(graph_of, split_everything):
    graph = graph_of([(1, 2)] * 1000)

    def count_edges(block):
        edge_groups = (
            group for side in (0, 1) for group in block._wires(side).values()
        )
        return {"wires": sum(len(vertices) for vertices, *_ in edge_groups)}

    with blocked(graph.edges(), graph.vertices()) as blocks:
        counts = rows(
            checkpoint(blocks.start(count_edges)).frame.select(block_metric("wires"))
        )
    assert max(counts)[0] < 50
    assert_rows(hits.hits(graph, iterations=1), [(1, None, 1000.0), (2, 1000.0, None)])


def test_edges_share_channel_of_higher_degree_endpoint(graph_of):
    pairs = [pair for page in range(2, 200) for pair in ((0, page), (page + 200, 1))]
    graph = graph_of(pairs)

    def count_channels(block):
        return {"channels": sum(group[1][-1] + 1 for group in block._wires(0).values())}

    with blocked(graph.edges(), graph.vertices()) as blocks:
        counts = rows(
            checkpoint(blocks.start(count_channels)).frame.select(
                block_metric("channels")
            )
        )
    assert sum(count for (count,) in counts) <= 2 * blocks.count


def test_topic_rank_limits_message_checkpoints(graph_of, table, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        loops, "checkpoint", lambda df: checkpoints.append(df) or checkpoint(df)
    )
    seeds_df = table([("a", 1)], "topic string, vertex_id bigint")
    rank = 1.0
    for _ in range(10):
        rank = 1 - 0.85 * rank
    assert_rows(
        topic_rank(graph_of([(1, 2)] * 2), seeds_df),
        [("a", 1, rank), ("a", 2, 1 - rank)],
    )
    assert len(checkpoints) == 2
    assert_rows(topic_rank(graph_of([(1, None)]), seeds_df, 1), [("a", 1, 1.0)])
