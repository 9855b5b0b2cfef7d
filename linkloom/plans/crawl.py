"""Queries over crawl records, the URL table and page links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.functions.anchors import ANY_QUOTING_PATTERN
from linkloom.functions.urls import host
from linkloom.jobs.intake import validate_records
from linkloom.operators import crawl, crawl_reports, indexing, search, urls
from linkloom.plans.common import (
    DEFAULT_SITE,
    load_crawled_pages,
    resolve_output_dir,
    load_html_page_links,
    load_scanned_records,
)
from linkloom.scratch import materialize
from linkloom.sources.snapshots import write_table
from linkloom.sources.tables import Tables


def attach_page_urls(
    spark: SparkSession, tables: str, *, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Add a canonical URL and validation status to each crawl record; quarantine invalid ones."""
    source = Tables(spark, tables)
    documents = crawl.document_urls(source["doc_urls"])
    records = materialize(crawl.check_records(source["crawl_records"], documents))
    validate_records(records, resolve_output_dir(spark, output), strict=strict)
    return records.select("doc_id", "fetched_at", "url", "status")


def decode_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Decode every record to HTML, recovering partial content from corrupt payloads."""
    return crawl.decode_pages(Tables(spark, tables)["crawl_records"].drop("batch_no"))


def extract_links(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each record's anchors in document order, flagging mailto links."""
    return crawl.extract_links(decode_pages(spark, tables).drop("decode_status"))


def extract_links_custom_pattern(
    spark: SparkSession, tables: str, *, pattern: str = ANY_QUOTING_PATTERN
) -> DataFrame:
    """Extract links with a custom pattern and show which hrefs the default pattern misses."""
    records = Tables(spark, tables)["crawl_records"].filter(col("doc_id").isNotNull())
    pages = crawl.decode_pages(records.select("doc_id", "payload"))
    return crawl.compare_link_pattern(pages, pattern)


def canonicalize_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Return the canonical URL and host for each row of the URL table, null if invalid."""
    canonical_urls = urls.canonicalize(
        Tables(spark, tables)["doc_urls"], "url", "canonical_url"
    )
    return canonical_urls.drop("url").withColumn("host", host("canonical_url"))


def distinct_page_links(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write each document's deduplicated canonical link targets to <output>/links."""
    links = crawl.deduplicate_links(
        crawl.explode_page_links(load_crawled_pages(Tables(spark, tables)))
    )
    return write_table(links, f"{resolve_output_dir(spark, output)}/links")


def index_page_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build a URL index from plain HTML pages, with the number of pages linking to each URL."""
    referrer_stats = indexing.url_referrer_stats(
        load_html_page_links(Tables(spark, tables)), "doc_id"
    )
    return indexing.assign_ids(referrer_stats.drop("first_referrer"))


def build_search_index(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Write a rank-ordered inverted index of the site's latest pages to <output>/search_index."""
    source = Tables(spark, tables)
    documents = urls.filter_site(crawl.document_urls(source["doc_urls"]), "url", site)
    latest_records = crawl.newest_copies(
        crawl.filter_intact_pages(source["crawl_records"].drop("batch_no"))
    )
    pages = materialize(latest_records.join(documents, "doc_id"))
    index = search.word_index(pages, source["url_index"], source["saved_scores"])
    return write_table(index, f"{resolve_output_dir(spark, output)}/search_index")


def crawl_frontier(
    spark: SparkSession, tables: str, *, site: str = DEFAULT_SITE
) -> DataFrame:
    """Prioritize the site's unfetched URLs by descending referrer count."""
    links = crawl.explode_page_links(load_crawled_pages(Tables(spark, tables)))
    return crawl_reports.crawl_frontier(links, site)


def broken_links(spark: SparkSession, tables: str) -> DataFrame:
    """List links to pages that the crawler attempted but never fetched intact."""
    return crawl_reports.broken_links(load_scanned_records(Tables(spark, tables)))


def duplicate_url_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find the URLs that are registered under more than one document id."""
    return crawl_reports.duplicate_url_groups(Tables(spark, tables)["doc_urls"])


def link_changes_between_fetches(spark: SparkSession, tables: str) -> DataFrame:
    """Count each page's link changes between consecutive fetches to guide recrawl intervals."""
    return crawl_reports.link_changes(load_crawled_pages(Tables(spark, tables)))


def recrawl_schedule(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    prior_days: float = 30.0,
    weekly_fetches: float | None = None,
) -> DataFrame:
    """Compute each page's recrawl frequency from its rank and link change rate."""
    source = Tables(spark, tables)
    pages = urls.filter_site(load_crawled_pages(source), "url", site)
    index = source["url_index"]
    scores = source["saved_scores"]
    return crawl_reports.recrawl_schedule(
        pages, index, scores, prior_days, weekly_fetches
    )
