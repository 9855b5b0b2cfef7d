"""Tests for embedding deduplication by cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linkloom import scratch
from linkloom.llm import neighbor_graph, queries, vector_blocks
from linkloom.llm.embedding_dedup import mark_similar_vectors
from linkloom.llm.neighbor_graph import NNDescentConfig
from linkloom.llm.recall_audit import AuditConfig, compute_ground_truth
from tests.llm import brute_force
from tests.support.compare import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
NODES_SCHEMA = "node bigint, vector array<double>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_clustered_vectors(*sizes_and_spreads):
    rng = np.random.default_rng(0)
    clusters = [
        rng.normal(size=32) + spread * rng.normal(size=(size, 32))
        for size, spread in sizes_and_spreads
    ]
    return list(enumerate(rng.permutation(np.concatenate(clusters)).tolist()))


@pytest.fixture
def narrow_start(monkeypatch):
    """Shrink the initial candidate window and split long neighbor lists into several tiles."""
    monkeypatch.setattr(neighbor_graph, "_ORDER_WINDOW", 2)
    monkeypatch.setattr(vector_blocks, "_BAND_NODES", 40)


def test_report_matches_brute_force(spark, corpus, stored):
    expected = brute_force.embedding_duplicates(
        stored("embeddings", "vec_id", "embedding")
    )
    result = queries.embedding_dedup(spark, corpus)
    assert_rows(result.select(RESULT_COLUMNS), expected)
    assert result.select("audited_recall", "audited_links").distinct().collect() == [
        (None, 0)
    ]


def test_report_matches_brute_force_with_near_duplicates(spark, stored, tmp_path):
    originals = np.array([vector for (vector,) in stored("embeddings", "embedding")])
    near_duplicates = np.repeat(originals[:100], 3, axis=0)
    near_duplicates += np.random.default_rng(0).normal(
        scale=0.22 * originals.std(), size=near_duplicates.shape
    )
    vectors = list(enumerate(np.concatenate([originals, near_duplicates]).tolist()))
    arrow_table = pa.table(list(zip(*vectors)), ["vec_id", "embedding"])
    pq.write_table(arrow_table, tmp_path / "embeddings.parquet")
    expected = list(brute_force.embedding_duplicates(vectors))
    result = queries.embedding_dedup(spark, str(tmp_path))
    assert_rows(result.select(RESULT_COLUMNS), expected)
    assert 500 < result.first().audited_links == sum(row[1] for row in expected)


def test_handles_exact_duplicates_pairs_and_clusters_of_varying_density(table):
    vectors = make_clustered_vectors(
        (500, 0), (600, 0.13), (300, 0.24), (800, 100), *[(2, 0.22)] * 200
    )
    result = mark_similar_vectors(table(vectors, VECTORS_SCHEMA))
    assert_rows(
        result.select(RESULT_COLUMNS), brute_force.embedding_duplicates(vectors)
    )
    assert result.first().audited_recall == 1


def test_nn_descent_finds_all_neighbors_from_short_initial_lists(table, narrow_start):
    vectors = make_clustered_vectors((50, 0.05))
    config = NNDescentConfig(list_length=2, start_orders=1, max_starts=1)
    result = mark_similar_vectors(table(vectors, VECTORS_SCHEMA), config)
    assert_rows(
        result.select(RESULT_COLUMNS), brute_force.embedding_duplicates(vectors)
    )


def test_oversized_neighbor_lists_are_collapsed_and_counted_in_tiles(
    table, narrow_start
):
    vectors = make_clustered_vectors((150, 0.17), (3, 0))
    vectors += [(vec_id + 1000, vector) for vec_id, vector in vectors[:20]]
    result = mark_similar_vectors(
        table(vectors, VECTORS_SCHEMA), NNDescentConfig(max_list_length=16)
    )
    assert_rows(
        result.select(RESULT_COLUMNS), brute_force.embedding_duplicates(vectors)
    )


def test_merges_dense_clusters_connected_by_few_edges(table):
    rng = np.random.default_rng(1)
    centers = np.zeros((600, 32))
    centers[:, 0], centers[:300, 1] = 1, 0.36
    vectors = list(
        enumerate((centers + 0.012 * rng.normal(size=centers.shape)).tolist())
    )
    expected = list(brute_force.embedding_duplicates(vectors))
    assert 0 < sum(n_links - 299 for _, n_links, *_ in expected) < 6000
    assert_rows(
        mark_similar_vectors(table(vectors, VECTORS_SCHEMA)).select(RESULT_COLUMNS),
        expected,
    )


def test_audit_sample_grows_until_it_has_enough_edges(table):
    nodes = table(make_clustered_vectors((1900, 100), *[(2, 0.05)] * 50), NODES_SCHEMA)
    nodes = scratch.materialize(nodes.selectExpr("*", "node AS region", "1L AS copies"))
    ground_truth, is_complete = compute_ground_truth(
        nodes, AuditConfig(part_size=200, enough=30), threshold=0.95, few=64
    )
    assert 30 <= ground_truth.count() < 50 and not is_complete


def test_audit_raises_on_low_recall(table, narrow_start):
    vectors = table(make_clustered_vectors(*[(2, 0.2)] * 300), VECTORS_SCHEMA)
    with pytest.raises(RuntimeError, match="recall of only"):
        mark_similar_vectors(vectors, NNDescentConfig(start_orders=1, max_starts=2))


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors = [
        (vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in vectors]
    vectors += [
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
    ]
    vectors += [
        (4, [1.0, 2.0, 0.0]),
        (None, [-1.0, -2.0]),
        (5, [1.0] * 5000),
        (6, [2.0] * 5000),
    ]
    expected += [
        (4, 0, 4, True),
        (None, 0, None, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert_rows(
        mark_similar_vectors(table(vectors, VECTORS_SCHEMA)).select(RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("cosine", [0.998, 0.965])
def test_large_near_duplicate_cluster_does_not_materialize_all_pairs(
    spark, monkeypatch, cosine
):
    size, rng = 10_000, np.random.default_rng(0)
    matrix = 1 + math.sqrt(1 / cosine - 1) * rng.normal(size=(size, 256))
    arrow_table = pa.table(
        {"node": range(size), "copies": [1] * size, "vector": list(matrix)}
    )
    vectors = scratch.materialize(spark.createDataFrame(arrow_table))
    original_as_parquet = scratch._as_parquet
    row_counts = []

    def spy_as_parquet(df, totals):
        materialized = original_as_parquet(df, totals)
        row_counts.append(materialized.frame.count())
        return materialized

    monkeypatch.setattr(scratch, "_as_parquet", spy_as_parquet)
    result = neighbor_graph.find_similar_vectors(
        vectors, NNDescentConfig(start_miss=0.1)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    match_counts = np.concatenate(
        [(chunk @ matrix.T >= 0.95).sum(axis=1) for chunk in np.split(matrix, 20)]
    )
    assert_rows(result.linked_rows, enumerate((match_counts - 1).tolist()))
    assert (
        result.regions.count() == size
        and result.links.isEmpty()
        and max(row_counts) < 30 * size
    )
