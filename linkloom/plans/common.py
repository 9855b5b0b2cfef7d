"""Shared helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from linkloom import scratch
from linkloom.operators import crawl
from linkloom.sources.tables import Tables

DEFAULT_SITE = "site.example"


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch directory."""
    return output or scratch.new_scratch_path(spark, "output")


def load_scanned_records(source: Tables) -> DataFrame:
    """Load all crawl records with their URLs, statuses and hrefs."""
    documents = crawl.document_urls(source["doc_urls"])
    return crawl.scan_records(source["crawl_records"].drop("batch_no"), documents)


def load_crawled_pages(source: Tables) -> DataFrame:
    """Load the scanned records that passed validation."""
    return crawl.accepted(load_scanned_records(source))


def load_html_page_links(source: Tables) -> DataFrame:
    """Extract the links from the table of plain HTML pages."""
    return crawl.explode_page_links(
        crawl.scan_html_pages(source["pages"].withColumnRenamed("page_id", "doc_id"))
    )
