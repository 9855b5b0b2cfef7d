"""Build the URL-to-vertex-id index and encode link graphs with those ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, some, when

from linkloom.functions.columns import explode_rows
from linkloom.operators.graph import Graph
from linkloom.operators.ordering import number_rows
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.operators.urls import filter_site
from linkloom.scratch import materialize

_MAX_VERTEX_ID = 2**63 - 1


def distinct_urls(links: DataFrame) -> DataFrame:
    """Return every distinct source or target ``url``, across all hosts."""
    return (
        links.select(explode(array("src_url", "dst_url")).alias("url"))
        .dropna()
        .distinct()
    )


def url_referrer_stats(links: DataFrame, referrer_col: str) -> DataFrame:
    """Return every distinct URL with ``is_crawled``, ``linking_pages`` and ``first_referrer``.

    ``referrer_col`` is the column of ``links`` that identifies the linking page.
    """
    url_occurrences = explode_rows(
        {"url": col("src_url"), "referrer": lit(None)},
        {"url": col("dst_url"), "referrer": col(referrer_col)},
    )
    return (
        links.select(url_occurrences)
        .filter(col("url").isNotNull())
        .distinct()
        .groupBy("url")
        .agg(
            some(col("referrer").isNull()).alias("is_crawled"),
            count("referrer").alias("linking_pages"),
            F.min("referrer").alias("first_referrer"),
        )
    )


def assign_ids(urls: DataFrame, start: int = 0) -> DataFrame:
    """Assign consecutive ``vertex_id`` values to distinct URLs, sorted in byte order."""
    return number_rows(urls, ["url"], "vertex_id", start).select(
        "vertex_id", *urls.columns
    )


def new_index_entries(
    index: DataFrame, urls: DataFrame, also_taken: DataFrame | None = None
) -> DataFrame:
    """Assign ids to the distinct URLs missing from ``index``, starting after its maximum id.

    The new ids are also greater than every ``vertex_id`` in ``also_taken``.
    """
    used_ids = index.select("vertex_id")
    if also_taken is not None:
        used_ids = used_ids.union(also_taken.select("vertex_id"))
    max_id = used_ids.agg(F.max("vertex_id")).first()[0]
    if max_id == _MAX_VERTEX_ID:
        raise ValueError(f"No vertex id is left above {max_id}; compact the ids first.")
    return assign_ids(
        urls.join(index, "url", "left_anti"), 0 if max_id is None else max_id + 1
    )


def site_ids(index: DataFrame, site: str) -> DataFrame:
    """Return the ``url, vertex_id`` rows of the index that belong to ``site``."""
    return filter_site(index, "url", site).select("url", "vertex_id")


def encode_links(links: DataFrame, index: DataFrame, site: str) -> DataFrame:
    """Encode ``src_url, dst_url`` as ``src, dst`` ids, dropping off-site and unindexed links."""
    # A cheap substring filter removes most off-site links before the shuffle.
    candidates = links.filter(
        col("src_url").contains(site) & col("dst_url").contains(site)
    )
    url_cols = ("src_url", "dst_url")
    encoded = lookup_endpoints(
        materialize(candidates), site_ids(index, site), key="url", ends=url_cols
    )
    renames = {"src_url_vertex_id": "src", "dst_url_vertex_id": "dst"}
    return encoded.drop(*url_cols).withColumnsRenamed(renames)


@dataclass(frozen=True)
class EncodedCrawl:
    """A crawl filtered to one site and encoded with vertex ids.

    Attributes:
        documents: each ``doc_id`` on the site, with its ``url`` and ``src`` id (null if unindexed).
        links: the links with both endpoints indexed, as ``src`` and ``dst``.
    """

    documents: DataFrame
    links: DataFrame

    def graph(self) -> Graph:
        """Build the link graph, deduplicating edges within each document but not across them."""
        pages = self.documents.selectExpr("src AS vertex_id")
        edges = self.links.select("doc_id", "src", "dst").distinct()
        return Graph.from_links(edges).with_vertices(pages)

    def unindexed_pages(self) -> DataFrame:
        """Return the ``url`` of each unindexed page; the graph omits these and their links."""
        return self.documents.filter(col("src").isNull()).select("url").distinct()


def encode_crawl(
    links: DataFrame, index: DataFrame, site: str, *, is_stored: bool = False
) -> EncodedCrawl:
    """Encode ``explode_page_links`` output like ``encode_links``, with a much smaller shuffle.

    The source URL is looked up once per document instead of being shuffled with every link.
    The on-site links are read twice, so they are materialized first unless ``is_stored`` indicates
    that the input already is.
    """
    dst_url = when(col("dst_url").contains(site), col("dst_url"))
    site_links = filter_site(links, "src_url", site).withColumn("dst_url", dst_url)
    materialized = site_links if is_stored else materialize(site_links)
    site_index = site_ids(index, site)
    documents = materialized.selectExpr("doc_id", "src_url AS url").distinct()
    documents = materialize(
        lookup(documents, site_index.toDF("url", "src"), "url", "left")
    )
    targets = materialized.drop("src_url").filter(col("dst_url").isNotNull())
    encoded = lookup(targets, site_index.toDF("dst_url", "dst"), "dst_url").drop(
        "dst_url"
    )
    sources = documents.select("doc_id", "src").dropna()
    return EncodedCrawl(
        documents, lookup(encoded, sources, "doc_id", keys_from=targets)
    )


def add_vertex_urls(df: DataFrame, index: DataFrame, how: str = "left") -> DataFrame:
    """Join with the index to add the ``url`` of each ``vertex_id``."""
    return df.join(index.select("vertex_id", "url"), "vertex_id", how)
