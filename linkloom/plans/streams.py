"""The streaming jobs, backfilled from the warehouse tables. Each returns its final table.

The inbox, checkpoints, quarantined records and tables are written to ``output``. Rerunning a
backfill with the same directory resumes it where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.common import DEFAULT_SITE, resolve_output_dir
from linkloom.sources.tables import Tables
from linkloom.streaming import crawl, discovery, edges, history
from linkloom.streaming.inbox import replay


def stream_link_graph(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    output: str | None = None
) -> DataFrame:
    """Build the site's edge table incrementally, one batch at a time."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "crawl_records"):
        crawl.grow_link_graph(spark, inbox, tables, site, output)
    return crawl.edge_table(spark, output).read()


def link_history(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Track each link's validity intervals, correcting them for late-arriving fetches."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "crawl_records"):
        history.keep_link_history(spark, inbox, tables, output)
    return history.LinkHistory(spark, output).read()


def stream_latest_pages(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest valid fetch of each page into the page store, one batch at a time."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "crawl_records"):
        crawl.keep_latest_pages(spark, inbox, output)
    return crawl.page_store(spark, output).read()


def stream_crawl_health(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Maintain hourly counts of valid and corrupt fetches, correcting them for late records."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "crawl_records"):
        crawl.watch_crawl_health(spark, inbox, output)
    return crawl.health_table(spark, output).read()


def stream_url_discovery(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Queue each unindexed URL when the first link to it arrives."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "raw_anchors"):
        discovery.discover_urls(spark, inbox, tables, output)
    return discovery.url_queue(spark, output).read()


def stream_discovery_lag(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    output: str | None = None
) -> DataFrame:
    """Measure the lag between the first link to a page and its next fetch."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "raw_anchors", "crawl_records"):
        discovery.measure_discovery_lag(spark, inbox, tables, site, output)
    return discovery.lag_table(spark, output).read()


def stream_link_bursts(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Flag the days on which a page has a spike in new backlinks."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "link_edges"):
        edges.flag_link_bursts(spark, inbox, output)
    return edges.read_bursts(spark, output)


def stream_rank_refresh(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Publish approximately converged PageRank scores after each batch of edges."""
    output = resolve_output_dir(spark, output)
    for inbox in replay(Tables(spark, tables), output, "link_edges"):
        edges.keep_ranks_current(spark, inbox, output)
    return edges.rank_table(spark, output).read()
