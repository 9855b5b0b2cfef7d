"""Streaming jobs that discover new URLs from anchors and measure discovery-to-fetch lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, isnull, struct, unix_micros, when

from linkloom.operators import crawl
from linkloom.operators.skew import lookup
from linkloom.operators.urls import filter_site, filter_valid_anchors
from linkloom.scratch import materialize
from linkloom.sources.tables import Tables
from linkloom.streaming.inbox import consume, read_inbox
from linkloom.streaming.tables import MergeOnReadTable

# A fetch more than this long after a URL's first discovery is not attributed to the link.
MAX_LAG = timedelta(hours=168)

_LAG_COLUMNS = ["url", "first_found_at", "fetched_at", "lag_seconds"]


def url_queue(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the ``url, first_batch_no, referrer`` table that ``discover_urls`` appends to."""
    return MergeOnReadTable(spark, f"{output}/queue", ["url"])


def discover_urls(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Enqueue each unindexed link target exactly once, in the micro-batch where it first appears.

    The index is static: the first run stores a bucketed copy so no micro-batch has to shuffle it.
    """
    indexed_urls = MergeOnReadTable(spark, f"{output}/indexed", ["url"])
    queue = url_queue(spark, output)
    indexed_urls.add(Tables(spark, tables)["url_index"].select("url"), 0)

    def process_batch(links: DataFrame, batch_id: int) -> None:
        first_link = F.min(struct("batch_no", "src_url")).alias("first")
        linked_urls = (
            links.groupBy("dst_url").agg(first_link).select("dst_url", "first.*")
        )
        linked_urls = materialize(linked_urls.toDF("url", "first_batch_no", "referrer"))
        unindexed_urls = linked_urls.join(
            indexed_urls.earlier(linked_urls, 1), "url", "left_anti"
        )
        queue.add_unseen(materialize(unindexed_urls), batch_id)

    links = filter_valid_anchors(read_inbox(spark, inbox, "raw_anchors"))
    consume(
        links.select("dst_url", "batch_no", "src_url"), process_batch, output, every
    )


def _merge_events(events: DataFrame) -> DataFrame:
    """Keep each URL's distinct fetch times and its earliest discovery time."""
    return events.groupBy("url", "fetched_at").agg(F.min("found_at").alias("found_at"))


def _get_first_events(events: DataFrame) -> DataFrame:
    """Return each discovered URL's ``first_found_at`` and its ``next_fetch`` at or after it."""
    discoveries = materialize(
        events.selectExpr("url", "found_at AS first_found_at").dropna()
    )
    next_fetch = expr(
        "min(if(fetched_at >= first_found_at, fetched_at, NULL)) AS next_fetch"
    )
    return (
        lookup(events, discoveries, "url")
        .groupBy("url", "first_found_at")
        .agg(next_fetch)
    )


def _compute_lags(first_events: DataFrame) -> DataFrame:
    lag_micros = unix_micros("next_fetch") - unix_micros("first_found_at")
    within_max_lag = lag_micros <= MAX_LAG // timedelta(microseconds=1)
    fetch_cols = when(within_max_lag, col("next_fetch")), when(
        within_max_lag, floor(lag_micros / 1e6)
    )
    return first_events.select("url", "first_found_at", *fetch_cols).toDF(*_LAG_COLUMNS)


def _merge_lags(lags: DataFrame) -> DataFrame:
    """Keep each URL's row with the earliest discovery, then the earliest fetch (nulls last).

    Late data can only move the discovery, or the fetch that follows it, earlier.
    """
    sort_key = struct(
        "first_found_at", isnull("fetched_at"), "fetched_at", "lag_seconds"
    )
    earliest_rows = lags.groupBy("url").agg(F.min(sort_key).alias("best"))
    return earliest_rows.select("url", "best.*").select(_LAG_COLUMNS)


def lag_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    """Return the lag table maintained by ``measure_discovery_lag``.

    Columns: ``url, first_found_at, fetched_at, lag_seconds``.
    """
    return MergeOnReadTable(spark, f"{output}/lags", ["url"], _merge_lags)


def measure_discovery_lag(
    spark: SparkSession,
    inbox: str,
    tables: str,
    site: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Join the anchor and fetch streams to measure each URL's discovery-to-fetch lag.

    Both streams are aggregated per URL first, because a row-level join would pair every link to
    the home page with every fetch of it. Only the first fetch after discovery can affect the
    result, so later ones are dropped and hot pages add very little state.
    """
    doc_urls = materialize(crawl.document_urls(Tables(spark, tables)["doc_urls"]))
    history = MergeOnReadTable(spark, f"{output}/events", ["url"], _merge_events)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        discoveries = events.filter(col("found_at").isNotNull()).select(
            "url", "found_at"
        )
        fetches = events.filter(col("fetched_at").isNotNull()).drop("url", "found_at")
        fetches = crawl.accepted(crawl.attach_urls(fetches, doc_urls)).select(
            "url", "fetched_at"
        )
        new_events = materialize(
            _merge_events(discoveries.unionByName(fetches, allowMissingColumns=True))
        )
        merged_events = materialize(
            _merge_events(new_events.unionByName(history.earlier(new_events, batch_id)))
        )
        first_events = materialize(_get_first_events(merged_events))
        is_superseded = (
            "coalesce(fetched_at > next_fetch, found_at > first_found_at, false)"
        )
        history.add(
            lookup(new_events, first_events, "url", "left").filter(
                f"NOT {is_superseded}"
            ),
            batch_id,
        )
        lag_table(spark, output).add(_compute_lags(first_events), batch_id)

    links = filter_site(
        filter_valid_anchors(read_inbox(spark, inbox, "raw_anchors")), "dst_url", site
    )
    records = crawl.add_payload_metadata(read_inbox(spark, inbox, "crawl_records"))
    discovery_stream = links.selectExpr("dst_url AS url", "found_at")
    fetch_stream = records.select("doc_id", "fetched_at", "has_payload")
    consume(
        discovery_stream.unionByName(fetch_stream, allowMissingColumns=True),
        process_batch,
        output,
        every,
    )
