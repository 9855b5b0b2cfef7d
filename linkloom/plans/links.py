"""Queries on raw anchors and on the URLs and hosts that they connect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from linkloom.operators import indexing, link_reports, urls
from linkloom.plans.common import DEFAULT_SITE
from linkloom.sources.tables import Tables


def resolve_links(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve every raw anchor to a canonical URL, recording any failure reason in ``status``."""
    resolved = urls.resolve_anchors(Tables(spark, tables)["raw_anchors"])
    return resolved.select("fetch_id", "src_url", "href", "dst_url", "status")


def filter_site_urls(
    spark: SparkSession, tables: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Return the indexed URLs that match the site filter, flagging look-alike hosts."""
    return urls.classify_site_urls(Tables(spark, tables)["url_index"], site)


def encode_edges(
    spark: SparkSession, tables: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Encode the site's anchors as edges between vertex ids, counted once per fetch."""
    source = Tables(spark, tables)
    links = urls.filter_valid_anchors(source["raw_anchors"]).select(
        "fetch_id", "src_url", "dst_url"
    )
    edges = indexing.encode_links(links, source["url_index"], site)
    return edges.groupBy("src", "dst").agg(
        count_distinct("fetch_id").alias("edge_count")
    )


def link_funnel_report(
    spark: SparkSession, tables: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Count, per host, the anchors dropped at each stage and those kept in the site's graph."""
    resolved = urls.resolve_anchors(Tables(spark, tables)["raw_anchors"])
    return link_reports.link_funnel(resolved, site)


def host_link_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate page links into weighted edges between hosts."""
    return link_reports.host_link_graph(
        urls.filter_valid_anchors(Tables(spark, tables)["raw_anchors"])
    )


def top_anchor_texts(spark: SparkSession, tables: str, *, length: int = 5) -> DataFrame:
    """Return each page's most common inbound anchor texts, excluding self-links."""
    links = urls.filter_valid_anchors(Tables(spark, tables)["raw_anchors"])
    return link_reports.top_anchor_texts(links, length)
