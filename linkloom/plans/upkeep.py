"""Queries that maintain the index, the graph and the scores.

The warehouse tables are never modified. The first run copies a table into a versioned table under
``output``, and every run publishes a new version of that copy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linkloom.jobs.intake import validate_records, quarantine
from linkloom.jobs.site_update import SiteUpdate
from linkloom.operators import crawl, indexing, upkeep
from linkloom.operators.graph import Graph
from linkloom.operators.ranking import RankOptions, surfer_ranks
from linkloom.plans.common import (
    DEFAULT_SITE,
    load_crawled_pages,
    resolve_output_dir,
    load_scanned_records,
)
from linkloom.scratch import materialize
from linkloom.settings import HISTORIC_VERTEX_COUNT, STATE_FILES
from linkloom.sources.snapshots import VersionedFileSets, VersionedTable, write_table
from linkloom.sources.tables import Tables


def merge_url_index(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Append the crawl's new URLs to <output>/url_index; existing ids never change.

    ``is_new`` flags the URLs that are missing from the warehouse index.
    """
    source = Tables(spark, tables)
    target_table = VersionedTable(
        spark, f"{resolve_output_dir(spark, output)}/url_index"
    )
    index = target_table.read_or(source["url_index"].withColumn("is_new", lit(False)))
    crawl_urls = indexing.distinct_urls(
        crawl.explode_page_links(load_crawled_pages(source))
    )
    new_entries = indexing.new_index_entries(index, crawl_urls).withColumn(
        "is_new", lit(True)
    )
    return (
        index
        if new_entries.isEmpty()
        else target_table.publish(index.unionByName(new_entries))
    )


def merge_recrawled_edges(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Replace the out-links of each successfully recrawled page in <output>/edges."""
    source = Tables(spark, tables)
    target_table = VersionedTable(spark, f"{resolve_output_dir(spark, output)}/edges")
    logged_edges = (
        source.graph().merged_edges().withColumnRenamed("weight", "edge_count")
    )
    edges = target_table.read_or(logged_edges.withColumn("is_recrawled", lit(False)))
    graph = Graph.from_links(edges, weight="edge_count")
    pages = load_crawled_pages(source)
    return target_table.publish(
        upkeep.merge_recrawl(graph, pages, source["url_index"], site)
    )


def update_site_ranking(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    vertex_count: int = HISTORIC_VERTEX_COUNT,
    keep_isolated: bool = False,
    files: int = STATE_FILES,
    output: str | None = None,
) -> DataFrame:
    """Merge the crawl into the index and graph; publish both and all scores to <output>/version=<n>."""
    source = Tables(spark, tables)
    options = RankOptions(vertex_count=vertex_count, keep_isolated=keep_isolated)
    update = SiteUpdate(site, options, files=files)
    with VersionedFileSets(
        spark, resolve_output_dir(spark, output)
    ).next() as version_dir:
        pages = validate_records(load_scanned_records(source), version_dir)
        return update.write(pages, source["url_index"], source.graph(), version_dir)


def refresh_saved_ranks(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Warm-start PageRank on the current graph from <output>/scores and upsert the results there."""
    source = Tables(spark, tables)
    target_table = VersionedTable(spark, f"{resolve_output_dir(spark, output)}/scores")
    scores = target_table.read_or(
        source["saved_scores"].withColumn("action", lit("kept"))
    )
    return target_table.publish(
        upkeep.upsert_ranks(scores, surfer_ranks(source.graph(), scores))
    )


def compact_vertex_ids(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Write <output>/url_index without unused URLs, and <output>/edges remapped to its dense ids."""
    source = Tables(spark, tables)
    output = resolve_output_dir(spark, output)
    compacted = upkeep.compact_index(source.graph(), source["url_index"])
    index = write_table(compacted, f"{output}/url_index")
    edges = materialize(upkeep.renumber_edges(source.graph(), index))
    has_null_endpoint = col("src").isNull() | col("dst").isNull()
    quarantine(edges.filter(has_null_endpoint), output, "edges")
    return write_table(edges.filter(~has_null_endpoint), f"{output}/edges")


def audit_graph_tables(
    spark: SparkSession,
    tables: str,
    *,
    site: str = DEFAULT_SITE,
    output: str | None = None,
) -> DataFrame:
    """Count inconsistencies across edges, index and scores; write details to <output>/findings."""
    source = Tables(spark, tables)
    index = source["url_index"]
    scores = source["saved_scores"]
    findings = upkeep.audit_findings(source.graph(), index, scores, site)
    return upkeep.audit_summary(
        write_table(findings, f"{resolve_output_dir(spark, output)}/findings")
    )
