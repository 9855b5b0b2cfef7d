"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import SparkSession

from linkloom import loops
from linkloom.operators import ranking
from linkloom.plans import crawl, links, reports
from linkloom.session import bind_to_effective_session


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    """Count shuffles in the physical plan, excluding those that populated a cache."""

    def count_exchanges(node):
        children = node.children()
        is_exchange = node.nodeName() == "Exchange"
        return is_exchange + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "query", [crawl.canonicalize_urls, links.resolve_links, links.filter_site_urls]
)
def test_url_queries_avoid_python_udfs_and_shuffles(spark, tables, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, tables))
    )


def test_pages_are_decoded_once_without_shuffle(spark, tables):
    plan = get_physical_plan(crawl.extract_links(spark, tables))
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_filters_do_not_duplicate_url_expressions(spark, tables):
    assert (
        get_physical_plan(links.top_anchor_texts(spark, tables)).count(
            "aggregate(regexp_extract_all"
        )
        == 2
    )


@pytest.mark.parametrize("query", [links.top_anchor_texts, reports.top_backlinks])
def test_top_n_applies_partial_limit_before_shuffle(spark, tables, query):
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(query(spark, tables))
    )


@pytest.mark.parametrize("query", [reports.rank_positions, crawl.index_page_table])
def test_global_ordering_avoids_single_partition(spark, tables, query):
    assert "SinglePartition" not in get_physical_plan(query(spark, tables))


def test_pagerank_iteration_shuffles_only_messages(
    split_everything, graph_of, monkeypatch
):
    shuffle_counts = []
    original_checkpoint = loops.checkpoint

    def checkpoint_spy(df, **aggregates):
        shuffle_counts.append(count_shuffles(bind_to_effective_session(df)))
        return original_checkpoint(df, **aggregates)

    monkeypatch.setattr(loops, "checkpoint", checkpoint_spy)
    ranking.surfer_ranks(graph_of([(n, n * n % 200) for n in range(200)]), iterations=3)
    assert shuffle_counts[1:] == [1, 1]


def test_loop_does_not_modify_caller_session(spark, graph_of):
    original_conf = spark.conf.getAll
    with ranking.rank_run(graph_of([(1, 2)])) as run:
        run.step()
        assert spark.conf.getAll == original_conf == SparkSession.active().conf.getAll
    assert run.ranks.sparkSession is spark
    assert "AdaptiveSparkPlan" in get_physical_plan(run.ranks.sort("rank_score"))
