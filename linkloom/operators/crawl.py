"""Transform crawl records into links between canonical URLs.

Page content accounts for nearly all of a crawl's size. Pages are decoded and their hrefs extracted
in the task that reads them, so page content is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    every,
    explode,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from linkloom.functions import anchors, payloads
from linkloom.operators.skew import lookup
from linkloom.operators.urls import canonicalize, resolve_hrefs
from linkloom.scratch import materialize

ACCEPTED = "accepted"


def decode_pages(crawl: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``html`` and ``decode_status``: ok, truncated, corrupt or missing.

    Truncated or corrupt pages retain any text that could be recovered.
    """
    schema = StructType([field for field in crawl.schema if field.name != "payload"])
    schema = schema.add("html", "string").add("decode_status", "string")
    return crawl.mapInArrow(payloads.unpack_batches, schema)


def filter_intact_pages(crawl: DataFrame) -> DataFrame:
    """Decode the records that have an id and return those that decoded successfully."""
    pages = decode_pages(crawl.filter(col("doc_id").isNotNull()))
    return pages.filter(col("decode_status") == payloads.OK)


def newest_copies(pages: DataFrame) -> DataFrame:
    """Return the latest ``fetched_at, html`` for each document.

    Null timestamps sort first, and ties are broken by the greatest ``html``.
    """
    latest = pages.groupBy("doc_id").agg(
        F.max(struct("fetched_at", "html")).alias("copy")
    )
    return latest.select("doc_id", "copy.*")


def extract_links(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with one row per anchor: ``link_no, anchor, href, is_mailto``."""
    exploded_anchors = posexplode(anchors.find_anchors("html")).alias(
        "link_no", "anchor"
    )
    anchor = col("anchor")
    return (
        pages.select("*", exploded_anchors)
        .drop("html")
        .withColumns(
            {
                "link_no": col("link_no") + 1,
                "href": anchors.href_of(anchor),
                "is_mailto": anchors.is_mailto(anchor),
            }
        )
    )


def compare_link_pattern(pages: DataFrame, pattern: str) -> DataFrame:
    """Count the matches of ``pattern`` per document and href.

    ``is_extra`` flags hrefs that the default pattern misses. The first group of ``pattern`` must
    capture the href.
    """
    custom_hrefs = regexp_extract_all("html", lit(pattern), 1)
    default_hrefs = transform(anchors.find_anchors("html"), anchors.href_of)
    hrefs_by_pattern = create_map(lit(True), custom_hrefs, lit(False), default_hrefs)
    return (
        pages.select("doc_id", explode(hrefs_by_pattern).alias("is_custom", "hrefs"))
        .select("doc_id", "is_custom", explode("hrefs").alias("href"))
        .groupBy("doc_id", "href")
        .agg(
            count_if("is_custom").alias("match_count"),
            every("is_custom").alias("is_extra"),
        )
        .filter(col("match_count") > 0)
    )


def document_urls(url_table: DataFrame, *, keep_raw: bool = False) -> DataFrame:
    """Return the canonical ``url`` from each document's last valid line.

    Set ``keep_raw`` to include its ``raw_url``.
    """
    lines = url_table.filter(col("doc_id").isNotNull()).withColumnRenamed(
        "url", "raw_url"
    )
    url_columns = ("url", "raw_url") if keep_raw else ("url",)
    return (
        canonicalize(lines, "raw_url", "url")
        .filter(col("url").isNotNull())
        .groupBy("doc_id")
        .agg(*(max_by(name, "line_no").alias(name) for name in url_columns))
    )


def add_payload_metadata(crawl: DataFrame) -> DataFrame:
    """Add the payload metadata that ``attach_urls`` needs after ``payload`` is dropped.

    A record without an id cannot be looked up again, so its payload is kept in ``stray_payload``.
    """
    return crawl.withColumns(
        {
            "has_payload": coalesce(col("payload") != "", lit(False)),
            "stray_payload": when(col("doc_id").isNull(), col("payload")),
        }
    )


def attach_urls(records: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the document's ``url`` and a validation ``status`` to records with payload metadata.

    The status is the first that applies of 'no_id', 'no_payload', 'no_url' and 'accepted'.
    """
    status = (
        when(col("doc_id").isNull(), "no_id")
        .when(~col("has_payload"), "no_payload")
        .when(col("url").isNull(), "no_url")
        .otherwise(ACCEPTED)
    )
    records_with_urls = lookup(
        records, documents.select("doc_id", "url"), "doc_id", "left"
    )
    return records_with_urls.withColumn("status", status).drop("has_payload")


def check_records(crawl: DataFrame, documents: DataFrame) -> DataFrame:
    """Return every record with its ``url`` and ``status``, without decoding payloads."""
    return attach_urls(add_payload_metadata(crawl).drop("payload"), documents)


def scan_records(
    crawl: DataFrame, documents: DataFrame, pattern: str | None = None
) -> DataFrame:
    """Return every record with its ``url``, ``status``, ``decode_status`` and distinct ``hrefs``.

    The scan is materialized, so the crawl is read and decoded once even if the result is reused.
    """
    pages = decode_pages(add_payload_metadata(crawl))
    scanned = pages.withColumn("hrefs", anchors.extract_hrefs("html", pattern)).drop(
        "html"
    )
    return attach_urls(materialize(scanned), documents)


def accepted(records: DataFrame) -> DataFrame:
    """Return the records that have an id, a payload and a valid URL."""
    return records.filter(col("status") == ACCEPTED).drop("status", "stray_payload")


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records, with the rejection reason in ``status``."""
    return records.filter(col("status") != ACCEPTED).drop("hrefs")


def scan_html_pages(pages: DataFrame, pattern: str | None = None) -> DataFrame:
    """Convert plain ``doc_id, url, html`` pages to the format of accepted, scanned records."""
    valid_pages = canonicalize(pages, "url", "url").filter(col("url").isNotNull())
    return valid_pages.withColumn("hrefs", anchors.extract_hrefs("html", pattern)).drop(
        "html"
    )


def explode_page_links(pages: DataFrame, *keep: str) -> DataFrame:
    """Explode each page's hrefs into ``doc_id, src_url, dst_url`` rows with the ``keep`` columns.

    ``dst_url`` is null for an invalid href or a page without hrefs, so no page is dropped.
    """
    hrefs = pages.selectExpr(
        "doc_id", *keep, "url AS src_url", "explode_outer(hrefs) AS href"
    )
    return resolve_hrefs(hrefs).drop("href")


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Return each document's distinct non-null targets across all its fetches."""
    return links.filter(col("dst_url").isNotNull()).distinct()
