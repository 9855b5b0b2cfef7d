"""Queries that publish and explain scores."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.top_lists import publish_top_lists
from linkloom.operators import indexing, score_reports
from linkloom.operators.hits import hits
from linkloom.operators.ranking import surfer_ranks
from linkloom.plans.common import DEFAULT_SITE, resolve_output_dir, load_html_page_links
from linkloom.scratch import materialize
from linkloom.settings import TOP_PAGES
from linkloom.sources.tables import Tables


def top_pages(
    spark: SparkSession,
    tables: str,
    *,
    length: int = TOP_PAGES,
    output: str | None = None,
) -> DataFrame:
    """Write the top URLs by each saved score to <output>/top/<metric>."""
    source = Tables(spark, tables)
    top_urls = materialize(
        score_reports.top_pages(source["saved_scores"], source["url_index"], length)
    )
    publish_top_lists(top_urls, f"{resolve_output_dir(spark, output)}/top")
    return top_urls


def rank_page_table(
    spark: SparkSession, tables: str, *, site: str = "", length: int = TOP_PAGES
) -> DataFrame:
    """Return the top-scoring plain HTML pages and link targets, across all hosts by default."""
    links = materialize(load_html_page_links(Tables(spark, tables)))
    index = indexing.assign_ids(indexing.distinct_urls(links))
    graph = indexing.encode_crawl(links, index, site).graph().stored()
    scores = surfer_ranks(graph).join(hits(graph), "vertex_id", "left")
    return score_reports.top_pages(scores, index, length, ignore_noise=True).drop(
        "vertex_id"
    )


def rank_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each ranked page's position, percentile and cumulative share of PageRank."""
    return score_reports.rank_positions(Tables(spark, tables)["saved_scores"])


def rank_movers(spark: SparkSession, tables: str, *, length: int = 100) -> DataFrame:
    """Recompute PageRank and return the largest gains and losses relative to the saved ranks."""
    source = Tables(spark, tables)
    ranks = surfer_ranks(source.graph())
    return score_reports.rank_movers(
        ranks, source["saved_scores"], source["url_index"], length
    )


def metric_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Spearman correlation and top-page overlap for each pair of metrics."""
    return score_reports.metric_agreement(Tables(spark, tables)["saved_scores"])


def top_pages_per_section(
    spark: SparkSession, tables: str, *, site: str = DEFAULT_SITE, length: int = 10
) -> DataFrame:
    """Return the top pages per site section, with the section's page count and PageRank share."""
    source = Tables(spark, tables)
    scores = source["saved_scores"]
    index = source["url_index"]
    return score_reports.top_pages_per_section(scores, index, site, length)


def section_rank_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate edge counts and PageRank flow by source and destination section."""
    source = Tables(spark, tables)
    scores = source["saved_scores"]
    index = source["url_index"]
    return score_reports.section_rank_flow(source.graph(), scores, index)


def top_backlinks(spark: SparkSession, tables: str, *, length: int = 5) -> DataFrame:
    """Return each page's top backlinks by PageRank contribution."""
    source = Tables(spark, tables)
    return score_reports.top_backlinks(source.graph(), source["saved_scores"], length)
