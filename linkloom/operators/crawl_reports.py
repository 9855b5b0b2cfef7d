"""Crawler reports: frontier, broken links, duplicate URLs, link changes and recrawl schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    some,
    sqrt,
    unix_micros,
    when,
)

from linkloom.functions import payloads, urls
from linkloom.functions.columns import explode_rows, total
from linkloom.operators import crawl, indexing
from linkloom.operators.ordering import number_rows
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize, materialize_with_totals

_HOURS_PER_WEEK = 168
_MICROS_PER_DAY = 86_400e6


def crawl_frontier(links: DataFrame, site: str) -> DataFrame:
    """Return the site's linked but unfetched URLs; ``position`` ranks them by referrer count."""
    target = when(urls.is_on_site("dst_url", site), col("dst_url"))
    site_links = links.withColumn("dst_url", target)
    uncrawled = (
        indexing.url_referrer_stats(site_links, "src_url")
        .filter(~col("is_crawled"))
        .drop("is_crawled")
    )
    frontier = number_rows(
        uncrawled, [desc("linking_pages"), "url"], "position", start=1
    )
    return frontier.select("position", "url", "linking_pages", "first_referrer")


def broken_links(records: DataFrame) -> DataFrame:
    """Return links whose target failed on every fetch attempt, with its ``failed_fetches`` count.

    Expects all scanned records, because a fetch without a payload also counts as a failure.
    """
    is_intact = col("decode_status") == payloads.OK
    failed_urls = materialize(
        records.groupBy(col("url").alias("dst_url"))
        .agg(count("*").alias("failed_fetches"), some(is_intact).alias("arrived"))
        .filter(~col("arrived"))
        .drop("arrived")
    )
    links = lookup(
        crawl.explode_page_links(crawl.accepted(records)), failed_urls, "dst_url"
    )
    return links.select("src_url", "dst_url", "failed_fetches").distinct()


def duplicate_url_groups(url_table: DataFrame) -> DataFrame:
    """Return URLs shared by multiple documents; ``spellings`` counts their distinct raw URLs."""
    return (
        crawl.document_urls(url_table, keep_raw=True)
        .groupBy("url")
        .agg(
            count("*").alias("doc_count"),
            F.min("doc_id").alias("first_doc_id"),
            count_distinct("raw_url").alias("spellings"),
        )
        .filter(col("doc_count") > 1)
    )


def link_changes(pages: DataFrame) -> DataFrame:
    """Count the targets ``added``, ``removed`` and ``kept`` between a document's intact fetches.

    Fetches are numbered globally and joined to the previous fetch on that number. A window
    partitioned by document would cause skew by putting all home page fetches in one task.
    """
    is_valid = (col("decode_status") == payloads.OK) & col("fetched_at").isNotNull()
    links = crawl.explode_page_links(pages.filter(is_valid), "fetched_at")
    fetch_key = ["doc_id", "fetched_at"]
    targets = materialize(links.select(*fetch_key, "dst_url").distinct())
    fetches = materialize(
        number_rows(targets.select(fetch_key).distinct(), fetch_key, "fetch_no")
    )
    comparison_rows = explode_rows(
        {"fetch_no": col("fetch_no"), "is_current": lit(True)},
        {"fetch_no": col("fetch_no") + 1, "is_current": lit(False)},
    )
    in_current = col("now")
    in_previous = col("before")
    changes = (
        lookup(targets.filter(col("dst_url").isNotNull()), fetches, fetch_key)
        .select("dst_url", comparison_rows)
        .groupBy("fetch_no", "dst_url")
        .agg(some("is_current").alias("now"), some(~col("is_current")).alias("before"))
        .groupBy("fetch_no")
        .agg(
            count_if(~in_previous).alias("added"),
            count_if(~in_current).alias("removed"),
            count_if(in_current & in_previous).alias("kept"),
        )
    )
    previous = fetches.selectExpr(
        "fetch_no + 1 AS fetch_no", "doc_id", "fetched_at AS previous_at"
    )
    return (
        fetches.join(previous, ["fetch_no", "doc_id"])
        .join(changes, "fetch_no", "left")
        .fillna(0, ["added", "removed", "kept"])
        .drop("fetch_no")
    )


def _change_history(pages: DataFrame) -> DataFrame:
    """Aggregate ``change_count`` and ``observed_days`` per ``url`` across all its documents."""
    days = (unix_micros("fetched_at") - unix_micros("previous_at")) / _MICROS_PER_DAY
    changes_by_document = (
        link_changes(pages)
        .groupBy("doc_id")
        .agg(
            count_if(expr("added + removed > 0")).alias("changes"),
            F.sum(days).alias("days"),
        )
    )
    return (
        pages.select("doc_id", "url")
        .distinct()
        .join(changes_by_document, "doc_id", "left")
        .groupBy("url")
        .agg(
            total("changes").alias("change_count"), total("days").alias("observed_days")
        )
    )


def recrawl_schedule(
    pages: DataFrame,
    index: DataFrame,
    scores: DataFrame,
    prior_days: float,
    weekly_fetches: float | None = None,
) -> DataFrame:
    """Compute the recrawl ``interval_hours`` for each URL in the accepted, scanned ``pages``.

    The daily ``change_rate`` is smoothed with a prior of one change in ``prior_days``. The
    ``weekly_fetches`` budget (default: one per page) is allocated in proportion to
    ``sqrt(rank_score * change_rate)``. Pages without a positive saved rank default to the minimum
    positive rank, or 1 if there is none.
    """
    if prior_days <= 0 or (weekly_fetches is not None and weekly_fetches <= 0):
        raise ValueError("prior_days and weekly_fetches must be positive.")
    positive_scores = scores.filter(col("rank_score") > 0)
    min_rank = positive_scores.agg(F.min("rank_score")).first()[0] or 1.0
    rate = (col("change_count") + 1) / (col("observed_days") + prior_days)
    weight = sqrt("rank_score") * sqrt("change_rate")
    page_stats, totals = materialize_with_totals(
        _change_history(pages)
        .join(indexing.add_vertex_urls(positive_scores, index, "inner"), "url", "left")
        .fillna({"rank_score": min_rank})
        .select(
            "url",
            "rank_score",
            "change_count",
            "observed_days",
            rate.alias("change_rate"),
        ),
        pages=count("*"),
        claims=total(weight),
    )
    allocated_fetches = (weekly_fetches or totals["pages"]) * weight / totals["claims"]
    return page_stats.withColumn("interval_hours", _HOURS_PER_WEEK / allocated_fetches)
