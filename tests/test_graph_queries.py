"""Tests for graph queries with no SQL equivalent, using reference algorithms and held-out data."""

import random

import numpy as np
import pytest

from linkloom.plans import streams
from linkloom.plans.common_sql import host
from tests.support import plain_graph
from tests.support.compare import rows


@pytest.fixture(scope="module")
def lists(duck):
    return plain_graph.out_lists(
        duck.execute("SELECT src, dst FROM link_edges").fetchall()
    )


def sample_vertices(adjacency, sample_size=400):
    return random.Random(1).sample(sorted(adjacency), min(sample_size, len(adjacency)))


def assert_min_pass_rate(checks, min_rate=0.95):
    checks = list(checks)
    assert sum(checks) >= min_rate * len(
        checks
    ), f"only {sum(checks)} of {len(checks)} hold"


def test_stream_rank_refresh_publishes_only_converged_ranks(
    spark, tables, lists, tmp_path
):
    assert len(
        rows(streams.stream_rank_refresh(spark, tables, output=str(tmp_path)))
    ) == len(lists)
    batch_paths = sorted(
        tmp_path.glob("inbox/link_edges/*"), key=lambda path: path.stat().st_mtime_ns
    )
    pairs = []
    for batch_path, version_path in zip(
        batch_paths, sorted(tmp_path.glob("ranks/*")), strict=True
    ):
        pairs += rows(spark.read.parquet(str(batch_path)).select("src", "dst"))
        ranks = dict(rows(spark.read.parquet(str(version_path))))
        expected_ranks = plain_graph.pagerank(plain_graph.out_lists(pairs), 120)
        assert ranks == pytest.approx(expected_ranks, rel=0.01)
        assert not ranks or sum(ranks.values()) == pytest.approx(1, abs=1e-9)


def stopping_probabilities(adjacency):
    """Yield each sampled start vertex with its exact random-walk stopping probabilities."""
    index = {vertex: i for i, vertex in enumerate(adjacency)}
    degree = np.array([len(targets) for targets in adjacency.values()], int)
    src = np.repeat(np.arange(len(adjacency)), degree)
    dst = np.array(
        [index[target] for targets in adjacency.values() for target in targets], int
    )
    for start in sample_vertices(adjacency):
        mass = np.zeros(len(adjacency))
        stop_probs = np.zeros(len(adjacency))
        mass[index[start]] = 1
        for _ in range(50):
            stop_probs += np.where(degree > 0, 0.15, 1) * mass
            mass = np.bincount(dst, (0.85 * mass / degree.clip(1))[src], len(adjacency))
        yield start, dict(zip(adjacency, stop_probs))
