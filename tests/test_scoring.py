"""Tests for PageRank and HITS on a graph with known scores."""

import pytest

from linkloom.operators import hits, ranking
from linkloom.operators.ranking import RankOptions
from tests.support.five_pages import AUTHORITIES, HUBS, PAIRS, RANKS, collect_by_vertex


def test_pagerank(graph_of):
    ranks_df = ranking.surfer_ranks(graph_of(PAIRS))
    assert collect_by_vertex(ranks_df, "rank_score") == pytest.approx(
        RANKS[10], abs=1e-9
    )


def test_pagerank_with_fixed_vertex_count_and_without_isolated_pages(graph_of):
    options = RankOptions(vertex_count=10, keep_isolated=False)
    ranks_df = ranking.surfer_ranks(graph_of(PAIRS), options=options)
    expected = [0.063660606, 0.047994823, 0.150036248, 0.063660606, 0.020499137]
    assert collect_by_vertex(ranks_df, "rank_score") == pytest.approx(
        expected, abs=1e-9
    )


def test_pagerank_recovers_from_lost_cache_and_shuffle_output(spark, graph_of):
    context = spark.sparkContext._jsc.sc()
    with ranking.rank_run(graph_of(PAIRS)) as run:
        run.step()
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            context.env().blockManager().master().removeRdd(rdd_id, True)
        context.env().mapOutputTracker().removeOutputsOnExecutor(
            context.env().executorId()
        )
        run.step()
    assert collect_by_vertex(run.ranks, "rank_score") == pytest.approx(
        RANKS[2], abs=1e-9
    )


@pytest.mark.parametrize(
    "options", [{"damping": 1}, {"damping": -0.1}, {"vertex_count": 0}]
)
def test_rejects_invalid_rank_options(options):
    with pytest.raises(ValueError):
        RankOptions(**options)


@pytest.mark.parametrize("iterations", [1, 10])
def test_hits_updates_hubs_and_authorities_simultaneously(graph_of, iterations):
    scores_df = hits.hits(graph_of(PAIRS), iterations=iterations)
    assert collect_by_vertex(scores_df, "authority_score") == AUTHORITIES[iterations]
    assert collect_by_vertex(scores_df, "hub_score") == HUBS[iterations]
