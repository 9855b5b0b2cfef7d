"""End-to-end pipeline from a raw crawl to a site's top-ranked pages."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linkloom.jobs.intake import links_of_crawl_files
from linkloom.jobs.stages import StageRunner, fingerprint
from linkloom.operators import indexing
from linkloom.operators.adjacency import AdjacencyLists
from linkloom.operators.graph import Graph
from linkloom.operators.hits import hits
from linkloom.operators.ranking import RankOptions, surfer_ranks
from linkloom.operators.score_reports import METRICS, top_pages
from linkloom.overlap import run_concurrently
from linkloom.settings import DAMPING, ITERATIONS, TOP_PAGES
from linkloom.sources import text
from linkloom.sources.snapshots import write_table


def publish_top_lists(top: DataFrame, folder: str) -> None:
    """Write the output of ``top_pages`` to ``<folder>/<metric>``, one URL file per metric."""

    def write_metric(metric: str) -> None:
        text.write_top_list(top.filter(col("metric") == metric), f"{folder}/{metric}")

    run_concurrently(
        top.sparkSession, *(partial(write_metric, metric) for metric in METRICS)
    )


def _run_index_stage(stages: StageRunner, links: DataFrame) -> DataFrame:
    def write_index(path: str) -> None:
        text.write_url_index(indexing.assign_ids(indexing.distinct_urls(links)), path)

    return text.read_url_index(links.sparkSession, stages.run("url_index", write_index))


def _run_adjacency_stages(stages: StageRunner, graph: Graph) -> list[DataFrame]:
    get_adjacency = cache(partial(AdjacencyLists, graph))

    def run_stage(
        name: str, get_lists: Callable[[AdjacencyLists], DataFrame]
    ) -> DataFrame:
        folder = stages.run(
            name, lambda path: text.write_adjacency(get_lists(get_adjacency()), path)
        )
        return text.read_neighbor_lists(graph.spark, folder)

    return [
        run_stage("adjacency", AdjacencyLists.targets),
        run_stage("reverse_adjacency", AdjacencyLists.sources),
    ]


def _run_score_stages(
    stages: StageRunner, graph: Graph, iterations: int, options: RankOptions
) -> DataFrame:
    compute_pagerank = partial(surfer_ranks, graph, None, iterations, options)
    (out_lists, in_lists), ranks, hits_scores = run_concurrently(
        graph.spark,
        partial(_run_adjacency_stages, stages, graph),
        partial(stages.table, "tables/ranks", compute_pagerank),
        partial(
            stages.table,
            "tables/hubs_authorities",
            partial(hits, graph, None, iterations),
        ),
    )
    writers = {
        "rank": partial(text.write_rank_state, ranks, out_lists),
        "authority": partial(
            text.write_hits_state, hits_scores, "authority_score", in_lists
        ),
        "hub": partial(text.write_hits_state, hits_scores, "hub_score", out_lists),
    }
    run_concurrently(
        graph.spark,
        *(partial(stages.run, name, writer) for name, writer in writers.items()),
    )
    return ranks.join(hits_scores, "vertex_id", "left")


def rank_site(
    spark: SparkSession,
    crawl: str,
    urls: str,
    site: str,
    output: str,
    *,
    length: int = TOP_PAGES,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    vertex_count: int | None = None,
    keep_isolated: bool = True,
    strict: bool = False,
    pattern: str | None = None,
) -> DataFrame:
    """Write a site's top pages by PageRank, authority and hub score to <output>/top/<metric>.

    Also writes the links, the URL index, both adjacency lists and the final scores. When rerun with
    the same input and options, the job skips completed stages.
    """
    options = RankOptions(damping, vertex_count, keep_isolated)
    run_id = fingerprint(
        spark, (crawl, urls), (site, iterations, options, strict, pattern)
    )
    stages = StageRunner(spark, output, run_id)
    extract_links = partial(
        links_of_crawl_files, spark, crawl, urls, output, strict, pattern
    )
    links = stages.table("tables/links", extract_links)
    index = _run_index_stage(stages, links)
    encode = partial(indexing.encode_crawl, links, index, site, is_stored=True)
    edges = stages.table("tables/edges", lambda: encode().graph().links)
    scores = _run_score_stages(stages, Graph(edges), iterations, options)
    top = write_table(
        top_pages(scores, index, length, ignore_noise=True), f"{output}/tables/top"
    )
    publish_top_lists(top, f"{output}/top")
    return top
