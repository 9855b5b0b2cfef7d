"""Link reports: drop-off funnel, host graph, anchor texts, backlink changes and degrees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    regexp_replace,
    some,
    trim,
    when,
)

from linkloom.functions import urls
from linkloom.functions.columns import explode_rows, total, with_computed_once
from linkloom.operators.graph import Graph
from linkloom.operators.ordering import top_rows_per_group


def link_funnel(resolved_anchors: DataFrame, site: str) -> DataFrame:
    """Count ``anchors`` per source ``host``, broken down by the stage that filters them out.

    Takes the output of ``resolve_anchors``. Rows without a valid page are grouped under host ''.
    """
    links = resolved_anchors.groupBy("fetch_id", "src_url", "dst_url", "status").count()
    anchor_count = col("count")
    is_ok = col("status") == "ok"
    is_internal = urls.is_on_site("src_url", site) & urls.is_on_site("dst_url", site)
    return links.groupBy(coalesce(urls.host("src_url"), lit("")).alias("host")).agg(
        F.sum(anchor_count).alias("anchors"),
        *(
            total(when(col("status") == status, anchor_count)).alias(status)
            for status in ("bad_page", "mailto", "invalid")
        ),
        total(when(is_ok, anchor_count - 1)).alias("repeated"),
        count_if(is_ok & ~is_internal).alias("off_site"),
        count_if(is_ok & is_internal).alias("on_site"),
    )


def host_link_graph(links: DataFrame) -> DataFrame:
    """Count the distinct cross-host links, source pages and target pages for each host pair."""
    cross_host_links = (
        links.select("src_url", "dst_url")
        .filter(urls.host("src_url") != urls.host("dst_url"))
        .distinct()
    )
    host_cols = urls.host("src_url").alias("src_host"), urls.host("dst_url").alias(
        "dst_host"
    )
    return cross_host_links.groupBy(*host_cols).agg(
        count("*").alias("link_count"),
        count_distinct("src_url").alias("source_pages"),
        count_distinct("dst_url").alias("target_pages"),
    )


def top_anchor_texts(links: DataFrame, limit: int) -> DataFrame:
    """Return the top anchor texts for each ``dst_url``, by number of distinct linking pages.

    Case and whitespace are normalized, and self-links are excluded.
    """
    normalized_text = trim(regexp_replace(lower("link_text"), r"[ \t\r\n]+", " "))
    counts = (
        links.filter(col("src_url") != col("dst_url"))
        .transform(with_computed_once, phrase=normalized_text)
        .filter(col("phrase") != "")
        .groupBy("dst_url", "phrase")
        .agg(count_distinct("src_url").alias("linking_pages"))
    )
    ranked = top_rows_per_group(
        counts, ["dst_url"], [desc("linking_pages"), "phrase"], limit
    )
    return ranked.select("dst_url", "position", "phrase", "linking_pages")


def backlink_changes(previous: Graph, current: Graph) -> DataFrame:
    """Count the sources ``gained``, ``lost`` and ``kept`` per vertex whose backlinks changed."""
    in_previous = col("was")
    in_current = col("now")
    return (
        previous.links.withColumn("is_old", lit(True))
        .union(current.links.withColumn("is_old", lit(False)))
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(some("is_old").alias("was"), some(~col("is_old")).alias("now"))
        .groupBy(col("dst").alias("vertex_id"))
        .agg(
            count_if(~in_previous).alias("gained"),
            count_if(~in_current).alias("lost"),
            count_if(in_previous & in_current).alias("kept"),
        )
        .filter(col("gained") + col("lost") > 0)
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Count vertices by ``direction`` and degree, with the fraction having at least that degree."""
    rows = ({"direction": lit(d), "degree": col(f"{d}_degree")} for d in ("in", "out"))
    counts = (
        graph.degrees()
        .select(explode_rows(*rows))
        .groupBy("direction", "degree")
        .count()
    )
    # A graph with E edges has at most sqrt(2 E) distinct degrees, so window partitions stay small.
    window = Window.partitionBy("direction")
    tail_share = F.sum("count").over(window.orderBy(desc("degree"))) / F.sum(
        "count"
    ).over(window)
    return counts.withColumn("tail_share", tail_share).withColumnRenamed(
        "count", "vertex_count"
    )
