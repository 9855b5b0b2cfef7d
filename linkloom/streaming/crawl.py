"""Streaming jobs that process crawl records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex, unix_micros

from linkloom.functions.columns import total, utc_hour
from linkloom.jobs.intake import validate_records
from linkloom.operators import crawl, indexing
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize
from linkloom.sources.tables import Tables
from linkloom.streaming.inbox import consume, read_inbox
from linkloom.streaming.tables import MergeOnReadTable

_EDGE = ["src", "dst"]
_HOUR = ["hour_start", "decode_status"]


def _merge_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy(_EDGE).agg(
        total("doc_count").alias("doc_count"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )


def edge_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the edge table maintained by ``grow_link_graph``.

    Columns: ``src, dst, doc_count, first_seen_at, last_seen_at``.
    """
    return MergeOnReadTable(spark, f"{output}/edges", _EDGE, _merge_edges)


def grow_link_graph(
    spark: SparkSession,
    inbox: str,
    tables: str,
    site: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Update a site's edge table from incoming crawl records; a document counts once per edge."""
    static_tables = Tables(spark, tables)
    doc_urls = materialize(crawl.document_urls(static_tables["doc_urls"]))
    counted_documents = MergeOnReadTable(
        spark, f"{output}/counted_documents", [*_EDGE, "doc_id"]
    )

    def process_batch(records: DataFrame, batch_id: int) -> None:
        scanned_records = crawl.scan_records(records, doc_urls)
        pages = validate_records(
            scanned_records, output, f"records/delivery={batch_id}"
        )
        links = crawl.explode_page_links(pages, "fetched_at")
        doc_edges = materialize(
            indexing.encode_crawl(links, static_tables["url_index"], site)
            .links.groupBy(*_EDGE, "doc_id")
            .agg(
                F.min("fetched_at").alias("first_seen_at"),
                F.max("fetched_at").alias("last_seen_at"),
            )
        )
        new_doc_edges = counted_documents.add_unseen(
            doc_edges.select(*_EDGE, "doc_id"), batch_id
        )
        updates = doc_edges.unionByName(
            new_doc_edges.withColumn("doc_count", lit(1)), allowMissingColumns=True
        )
        edge_table(spark, output).add(updates, batch_id)

    consume(read_inbox(spark, inbox, "crawl_records"), process_batch, output, every)


def page_store(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the ``doc_id, fetched_at, html`` table maintained by ``keep_latest_pages``."""
    return MergeOnReadTable(spark, f"{output}/pages", ["doc_id"], crawl.newest_copies)


def keep_latest_pages(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> None:
    """Upsert the latest valid version of each document, regardless of arrival order.

    Null timestamps sort oldest. Ties are broken by the lexicographically greatest HTML.
    """
    store = page_store(spark, output)

    def process_batch(pages: DataFrame, batch_id: int) -> None:
        # Compare only IDs and timestamps so that superseded pages are never shuffled or stored.
        pages = materialize(pages.select("doc_id", "fetched_at", "html"))
        versions = pages.unionByName(store.earlier(pages, batch_id))
        latest_times = materialize(
            versions.groupBy("doc_id").agg(F.max("fetched_at").alias("newest"))
        )
        store.add(
            lookup(pages, latest_times, "doc_id").filter("fetched_at <=> newest"),
            batch_id,
        )

    consume(
        crawl.filter_intact_pages(read_inbox(spark, inbox, "crawl_records")),
        process_batch,
        output,
        every,
    )


def _merge_hourly_counts(hours: DataFrame) -> DataFrame:
    return hours.groupBy(_HOUR).agg(
        *(total(name).alias(name) for name in ("fetch_count", "doc_count"))
    )


def health_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the hourly metrics table maintained by ``watch_crawl_health``.

    Columns: ``hour_start, decode_status, fetch_count, doc_count``.
    """
    return MergeOnReadTable(spark, f"{output}/health", _HOUR, _merge_hourly_counts)


def watch_crawl_health(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> None:
    """Count valid and corrupt fetches per UTC hour, deduplicating redelivered records."""
    counted_fetches = MergeOnReadTable(spark, f"{output}/counted_fetches", ["fetch"])
    counted_documents = MergeOnReadTable(
        spark, f"{output}/counted_documents", [*_HOUR, "doc_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        new_fetches = counted_fetches.add_unseen(batch_df.drop("doc_id"), batch_id)
        new_docs = counted_documents.add_unseen(
            batch_df.drop("fetch").dropna().distinct(), batch_id
        )
        fetch_counts = new_fetches.selectExpr(
            *_HOUR, "1 AS fetch_count", "0 AS doc_count"
        )
        health_table(spark, output).add(
            fetch_counts.union(new_docs.selectExpr(*_HOUR, "0", "1")), batch_id
        )

    records = read_inbox(spark, inbox, "crawl_records").filter(
        col("fetched_at").isNotNull()
    )
    dedup_key = to_json(
        struct("doc_id", unix_micros("fetched_at"), sha2("payload", 256))
    )
    pages = crawl.decode_pages(records.withColumn("fetch", unhex(sha2(dedup_key, 256))))
    hour_start = utc_hour(col("fetched_at")).alias("hour_start")
    consume(
        pages.select(hour_start, "decode_status", "doc_id", "fetch"),
        process_batch,
        output,
        every,
    )
