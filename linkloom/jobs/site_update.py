"""Merge a new crawl into a site's index and graph, and publish all scores atomically.

Each run writes a new ``<output>/version=<n>`` directory and marks it complete as its last step.
Readers use the latest complete version, so an interrupted run never exposes partial results.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linkloom.jobs.intake import validate_lines, validate_records, scan_crawl_files
from linkloom.jobs.top_lists import publish_top_lists
from linkloom.operators import indexing, upkeep
from linkloom.operators.adjacency import AdjacencyLists
from linkloom.operators.crawl import explode_page_links
from linkloom.operators.graph import Graph, explode_endpoints
from linkloom.operators.hits import SCORES, hits
from linkloom.operators.lines import LineLayout
from linkloom.operators.ranking import RankOptions, surfer_ranks
from linkloom.operators.score_reports import top_pages
from linkloom.overlap import run_concurrently
from linkloom.scratch import materialize
from linkloom.settings import HISTORIC_VERTEX_COUNT, ITERATIONS, STATE_FILES, TOP_PAGES
from linkloom.sources import text
from linkloom.sources.snapshots import VersionedFileSets, write_table


@dataclass(frozen=True)
class SiteUpdate:
    """Configuration and processing steps for a site update."""

    site: str
    options: RankOptions
    iterations: int = ITERATIONS
    files: int = STATE_FILES
    length: int = TOP_PAGES

    def write(
        self, pages: DataFrame, index: DataFrame, graph: Graph, folder: str
    ) -> DataFrame:
        """Merge ``pages`` into the index and graph, recompute scores, and write to ``folder``.

        ``pages`` must already be scanned and validated. Returns every ranked vertex with its
        ``url``, its scores, and an ``is_new`` flag for newly assigned ids.
        """
        discovered_urls = indexing.distinct_urls(explode_page_links(pages))
        added = indexing.new_index_entries(
            index, discovered_urls, also_taken=explode_endpoints(graph.links)
        )
        old = index.withColumn("is_new", lit(False))
        new = added.withColumn("is_new", lit(True))
        index = materialize(old.unionByName(new))
        graph = upkeep.recrawled_graph(graph, pages, index, self.site).stored()
        scores, (out_lists, in_lists), _ = run_concurrently(
            graph.spark,
            partial(self._write_scores, graph, index, f"{folder}/scores"),
            partial(_write_graph, graph, f"{folder}/adjacency"),
            partial(text.write_url_index, index, f"{folder}/url_index"),
        )
        top = materialize(
            top_pages(scores.drop("url"), index, self.length, ignore_noise=True)
        )
        write_hits_state = partial(text.write_hits_state, scores, files=self.files)
        run_concurrently(
            graph.spark,
            partial(
                text.write_rank_state, scores, out_lists, f"{folder}/rank", self.files
            ),
            partial(
                write_hits_state, "authority_score", in_lists, f"{folder}/authority"
            ),
            partial(write_hits_state, "hub_score", out_lists, f"{folder}/hub"),
            partial(publish_top_lists, top, f"{folder}/top"),
        )
        return scores

    def _write_scores(self, graph: Graph, index: DataFrame, path: str) -> DataFrame:
        ranks, hits_scores = run_concurrently(
            graph.spark,
            partial(surfer_ranks, graph, None, self.iterations, self.options),
            partial(hits, graph, None, self.iterations),
        )
        scores = ranks.join(hits_scores, "vertex_id", "left").join(
            index, "vertex_id", "left"
        )
        scores = scores.select("vertex_id", "url", "is_new", "rank_score", *SCORES)
        return write_table(scores.fillna({"is_new": False}), path)


def _write_graph(graph: Graph, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the adjacency files and return the outgoing and incoming adjacency lists."""
    adjacency_lists = AdjacencyLists(graph)
    text.write_adjacency(adjacency_lists.targets(), path)
    return text.read_neighbor_lists(graph.spark, path), adjacency_lists.sources()


def update_site_ranking(
    spark: SparkSession,
    crawl: str,
    urls: str,
    index: str,
    adjacency: str,
    site: str,
    output: str,
    *,
    vertex_count: int = HISTORIC_VERTEX_COUNT,
    keep_isolated: bool = False,
    iterations: int = ITERATIONS,
    files: int = STATE_FILES,
    length: int = TOP_PAGES,
    strict: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """Merge a crawl into an index and a graph, and publish them with all scores and top lists.

    Links are replaced for pages that were fetched intact, and new URLs are assigned new ids. The
    ``url_index`` and ``adjacency`` in <output>/version=<n> can be the input to the next update.
    """
    options = RankOptions(vertex_count=vertex_count, keep_isolated=keep_isolated)
    update = SiteUpdate(site, options, iterations, files, length)
    with VersionedFileSets(spark, output).next() as folder:
        pages = validate_records(
            scan_crawl_files(spark, crawl, urls, pattern), folder, strict=strict
        )
        lines = text.read_parsed(spark, adjacency, LineLayout.ADJACENCY)
        graph = Graph.from_lists(validate_lines(lines, folder, strict=strict))
        return update.write(pages, text.read_url_index(spark, index), graph, folder)
