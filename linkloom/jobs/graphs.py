"""Jobs that build the URL index and the adjacency files."""

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.intake import validate_lines, links_of_crawl_files, quarantine
from linkloom.operators import indexing
from linkloom.operators.adjacency import AdjacencyLists
from linkloom.operators.graph import Graph
from linkloom.operators.lines import LineLayout
from linkloom.sources import text


def export_adjacency(graph: Graph, path: str, files: int | None = None) -> DataFrame:
    """Write a graph as adjacency files and read them back as ``vertex_id, neighbors, degree``."""
    text.write_adjacency(AdjacencyLists(graph).targets(), path, files)
    return text.read_neighbor_lists(graph.spark, path)


def build_url_index(
    spark: SparkSession,
    crawl: str,
    urls: str,
    output: str,
    *,
    strict: bool = False,
    pattern: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Assign a vertex id to every crawled or linked URL and write them to <output>/url_index."""
    links = links_of_crawl_files(spark, crawl, urls, output, strict, pattern)
    path = f"{output}/url_index"
    text.write_url_index(
        indexing.assign_ids(indexing.distinct_urls(links)), path, files
    )
    return text.read_url_index(spark, path)


def build_link_graph(
    spark: SparkSession,
    crawl: str,
    urls: str,
    index: str,
    site: str,
    output: str,
    *,
    strict: bool = False,
    pattern: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the links between a site's indexed pages to <output>/adjacency.

    Site pages missing from the index are written to <output>/quarantine/unindexed_pages.
    """
    links = links_of_crawl_files(spark, crawl, urls, output, strict, pattern)
    encoded = indexing.encode_crawl(links, text.read_url_index(spark, index), site)
    quarantine(encoded.unindexed_pages(), output, "unindexed_pages")
    return export_adjacency(encoded.graph().stored(), f"{output}/adjacency", files)


def build_reverse_graph(
    spark: SparkSession,
    adjacency: str,
    output: str,
    *,
    strict: bool = False,
    files: int | None = None,
) -> DataFrame:
    """Write each page's backlinks to <output>/reverse_adjacency."""
    lines = validate_lines(
        text.read_parsed(spark, adjacency, LineLayout.ADJACENCY), output, strict=strict
    )
    backlinks = Graph.from_lists(lines).reversed()
    return export_adjacency(backlinks, f"{output}/reverse_adjacency", files)
