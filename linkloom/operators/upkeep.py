"""Incremental updates and consistency checks for the stored index, graph and score table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, some, when

from linkloom.functions import payloads, urls
from linkloom.functions.columns import explode_rows, total
from linkloom.operators import crawl, indexing
from linkloom.operators.graph import Graph
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize

EDGE_CHECKS = ("null_end_rows", "repeated_edges", "self_links")
VERTEX_CHECKS = (
    "unindexed_vertices",
    "off_site_vertices",
    "unused_site_urls",
    "unranked_vertices",
    "stale_scores",
)


def _replace_out_edges(
    graph: Graph, pages: DataFrame, index: DataFrame, site: str
) -> tuple[DataFrame, DataFrame]:
    """Return the merged edges and the ``src`` of each successfully decoded page."""
    encoded = indexing.encode_crawl(crawl.explode_page_links(pages), index, site)
    valid_docs = (
        pages.filter(col("decode_status") == payloads.OK).select("doc_id").distinct()
    )
    recrawled = materialize(
        encoded.documents.join(valid_docs, "doc_id").select("src").distinct()
    )
    new_edges = lookup(encoded.graph().stored().edges(), recrawled, "src", "left_semi")
    retained_edges = lookup(graph.edges(), recrawled, "src", "left_anti")
    edges = (
        new_edges.withColumn("is_recrawled", lit(True))
        .unionByName(retained_edges.withColumn("is_recrawled", lit(False)))
        .groupBy("src", "dst")
        .agg(
            F.sum("weight").alias("edge_count"),
            some("is_recrawled").alias("is_recrawled"),
        )
    )
    return edges, recrawled


def merge_recrawl(
    graph: Graph, pages: DataFrame, index: DataFrame, site: str
) -> DataFrame:
    """Replace the out-edges of every successfully decoded page, keeping all other edges.

    ``pages`` are accepted, scanned records. Returns ``src, dst, edge_count, is_recrawled``.
    """
    edges, _ = _replace_out_edges(graph, pages, index, site)
    return edges


def recrawled_graph(
    graph: Graph, pages: DataFrame, index: DataFrame, site: str
) -> Graph:
    """Build the ``merge_recrawl`` graph, keeping existing and recrawled pages even if isolated."""
    edges, recrawled = _replace_out_edges(graph, pages, index, site)
    return Graph.from_links(edges, "edge_count").with_vertices(
        graph.vertices().union(recrawled)
    )


def upsert_ranks(scores: DataFrame, ranks: DataFrame) -> DataFrame:
    """Upsert ranks into a score table; ``action`` is 'updated', 'inserted' or 'kept'."""
    existing = scores.withColumn("was_saved", lit(True))
    updates = ranks.select("vertex_id", col("rank_score").alias("new_score"))
    action = (
        when(col("new_score").isNull(), "kept")
        .when(col("was_saved"), "updated")
        .otherwise("inserted")
    )
    return existing.join(updates, "vertex_id", "full").select(
        "vertex_id",
        coalesce("new_score", "rank_score").alias("rank_score"),
        "authority_score",
        "hub_score",
        action.alias("action"),
    )


def compact_index(graph: Graph, index: DataFrame) -> DataFrame:
    """Assign contiguous ids to the indexed URLs used by the graph, keeping each ``old_id``."""
    used_urls = index.join(graph.vertices(), "vertex_id", "left_semi")
    return indexing.assign_ids(
        used_urls.select("url", col("vertex_id").alias("old_id"))
    )


def renumber_edges(graph: Graph, compacted_index: DataFrame) -> DataFrame:
    """Return each distinct edge with its new and old ids; unindexed vertices get a null new id."""
    id_mapping = compacted_index.select("old_id", col("vertex_id").alias("new"))
    edges = lookup_endpoints(
        materialize(graph.merged_edges()), id_mapping, "left", key="old_id"
    )
    renumbered = edges.select("src_new", "dst_new", "src", "dst", "weight")
    return renumbered.toDF("src", "dst", "old_src", "old_dst", "edge_count")


def _audit_edges(graph: Graph) -> DataFrame:
    edges = graph.merged().links
    row_count = col("weight")
    has_null_endpoint = col("src").isNull() | col("dst").isNull()
    counts = edges.withColumns(
        {
            "null_end_rows": when(has_null_endpoint, row_count),
            "repeated_edges": when(~has_null_endpoint, row_count - 1),
            "self_links": when(col("src") == col("dst"), row_count),
        }
    )
    return counts.unpivot(["src", "dst"], EDGE_CHECKS, "check_name", "found")


def _audit_vertices(
    graph: Graph, index: DataFrame, scores: DataFrame, site: str
) -> DataFrame:
    # Each flag is null for ids missing from its source table.
    tables = (
        graph.vertices().withColumn("in_graph", lit(True)),
        index.select("vertex_id", urls.is_on_site("url", site).alias("on_site")),
        scores.select("vertex_id", col("rank_score").isNotNull().alias("ranked")),
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    flags = combined.groupBy("vertex_id").agg(
        *(F.max(name).alias(name) for name in ("in_graph", "on_site", "ranked"))
    )
    in_graph = col("in_graph").isNotNull()
    on_site = col("on_site")
    ranked = col("ranked")
    checks = {
        "unindexed_vertices": in_graph & on_site.isNull(),
        "off_site_vertices": in_graph & ~on_site,
        "unused_site_urls": ~in_graph & on_site,
        "unranked_vertices": in_graph & ~ranked.eqNullSafe(True),
        "stale_scores": ~in_graph & ranked.isNotNull(),
    }
    counts = flags.withColumns(
        {name: check.cast("bigint") for name, check in checks.items()}
    )
    return counts.unpivot("vertex_id", VERTEX_CHECKS, "check_name", "found")


def audit_findings(
    graph: Graph, index: DataFrame, scores: DataFrame, site: str
) -> DataFrame:
    """Return each edge or vertex that fails a check, with its violation count in ``found``."""
    vertex_findings = _audit_vertices(graph, index, scores, site)
    findings = _audit_edges(graph).unionByName(
        vertex_findings, allowMissingColumns=True
    )
    return findings.select("check_name", "vertex_id", "src", "dst", "found").filter(
        "found > 0"
    )


def audit_summary(findings: DataFrame) -> DataFrame:
    """Return one row per check with its violation count in ``found``, including zero counts."""
    check_name = col("check_name")
    violation_count = col("found")
    rows = (
        {
            "check_name": lit(name),
            "found": total(when(check_name == name, violation_count)),
        }
        for name in EDGE_CHECKS + VERTEX_CHECKS
    )
    return findings.agg(explode_rows(*rows))
