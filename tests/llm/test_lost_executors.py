"""Tests that results are unaffected by executor loss."""

import random

import pytest

import corpus_pipeline
from linkloom import scratch
from linkloom.llm import queries
from linkloom.llm.embedding_dedup import mark_similar_vectors
from linkloom.llm.tables import read_table
from tests.support.compare import assert_rows, rows


@pytest.fixture
def survives(spark, monkeypatch):
    """Compare a job with a rerun that drops cached blocks and shuffle outputs before each step."""
    spark_env = spark.sparkContext._jsc.sc().env()
    original_observed = scratch._observed
    losses = []

    def simulate_executor_loss():
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        losses.append(True)

    def observe_after_loss(df, metrics):
        simulate_executor_loss()
        return original_observed(df, metrics)

    def assert_fault_tolerant(job):
        expected = rows(job())
        monkeypatch.setattr(scratch, "_observed", observe_after_loss)
        result_df = job()
        simulate_executor_loss()
        assert_rows(result_df, expected)
        assert expected and len(losses) > 1

    return assert_fault_tolerant


def conversation_trie(spark, corpus):
    return queries.trie_report(read_table(spark, corpus, "conversations"))


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.substring_dedup,
        queries.archived_pages,
        queries.token_alignment,
        conversation_trie,
    ],
)
def test_document_operators_survive_executor_loss(spark, corpus, survives, query):
    survives(lambda: query(spark, corpus))


def test_embedding_dedup_survives_executor_loss(table, survives):
    rng = random.Random(1)
    centers = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(10)]
    vectors = [
        (n, [x + rng.gauss(0, 0.2) for x in centers[n % 10]]) for n in range(200)
    ]
    survives(
        lambda: mark_similar_vectors(
            table(vectors, "vec_id bigint, embedding array<float>")
        )
    )
