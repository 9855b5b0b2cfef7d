"""PageRank and HITS jobs that read a graph from text files and write state files per iteration.

Iterations are numbered from 0, and the output of any iteration can be the input to a later run.
A failed iteration aborts the job and leaves the output of earlier iterations intact.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.intake import validate_lines
from linkloom.loops import iteration_numbers
from linkloom.operators.adjacency import AdjacencyLists
from linkloom.operators.graph import Graph
from linkloom.operators.hits import hits_run
from linkloom.operators.lines import LineLayout, saved_scores
from linkloom.operators.ranking import RankOptions, rank_run
from linkloom.operators.routing import pinned
from linkloom.overlap import in_background
from linkloom.settings import DAMPING, ITERATIONS
from linkloom.sources import text


def _run_and_write_pagerank(
    graph: Graph,
    initial_ranks: DataFrame | None,
    output: str,
    iterations: int,
    options: RankOptions,
    files: int | None,
) -> DataFrame:
    # Serialize adjacency lists once and co-partition them with the ranks so writes avoid a shuffle.
    out_lists = AdjacencyLists(graph).targets()
    with (
        rank_run(graph, initial_ranks, options) as run,
        pinned(out_lists, ["vertex_id"]) as partitioned_lists,
        in_background(graph.spark) as submit,
    ):
        for iteration in iteration_numbers(iterations):
            run.step()
            path = f"{output}/ranks/iteration={iteration}"
            submit(
                partial(
                    text.write_rank_state, run.ranks, partitioned_lists, path, files
                )
            )
    start_scores = run.start.selectExpr("vertex_id", "rank_score AS start_score")
    return start_scores.join(run.ranks, "vertex_id")


def rank_pages(
    spark: SparkSession,
    adjacency: str,
    output: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    vertex_count: int | None = None,
    keep_isolated: bool = True,
    strict: bool = False,
    files: int | None = None,
) -> DataFrame:
    """Run PageRank on adjacency files and write the ranks to <output>/ranks/iteration=<n>."""
    lines = validate_lines(
        text.read_parsed(spark, adjacency, LineLayout.ADJACENCY), output, strict=strict
    )
    options = RankOptions(damping, vertex_count, keep_isolated)
    return _run_and_write_pagerank(
        Graph.from_lists(lines), None, output, iterations, options, files
    )


def resume_rank(
    spark: SparkSession,
    state: str,
    output: str,
    *,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    vertex_count: int | None = None,
    keep_isolated: bool = True,
    strict: bool = False,
    files: int | None = None,
) -> DataFrame:
    """Resume PageRank from state files; pages without a saved rank are initialized to 1/N."""
    lines = validate_lines(
        text.read_parsed(spark, state, LineLayout.RANK_STATE), output, strict=strict
    )
    initial_ranks = saved_scores(lines, "rank_score")
    options = RankOptions(damping, vertex_count, keep_isolated)
    return _run_and_write_pagerank(
        Graph.from_lists(lines), initial_ranks, output, iterations, options, files
    )


def _run_and_write_hits(
    graph: Graph,
    initial_scores: DataFrame | None,
    output: str,
    iterations: int,
    files: int | None,
) -> DataFrame:
    def write_state(
        scores: DataFrame, iteration: int, metric: str, neighbors: DataFrame
    ) -> None:
        path = f"{output}/{metric}/iteration={iteration}"
        text.write_hits_state(scores, f"{metric}_score", neighbors, path, files)

    adjacency_lists = AdjacencyLists(graph)
    in_lists = adjacency_lists.sources()
    out_lists = adjacency_lists.targets()
    with (
        hits_run(graph, initial_scores) as run,
        pinned(in_lists, ["vertex_id"]) as authority_lists,
        pinned(out_lists, ["vertex_id"]) as hub_lists,
        in_background(graph.spark) as submit,
    ):
        for iteration in iteration_numbers(iterations):
            run.step()
            submit(
                partial(
                    write_state, run.scores, iteration, "authority", authority_lists
                ),
                partial(write_state, run.scores, iteration, "hub", hub_lists),
            )
    return run.scores


def score_hubs_authorities(
    spark: SparkSession,
    adjacency: str,
    output: str,
    *,
    iterations: int = ITERATIONS,
    strict: bool = False,
    files: int | None = None,
) -> DataFrame:
    """Run HITS on adjacency files and write scores to <output>/{hub,authority}/iteration=<n>."""
    lines = validate_lines(
        text.read_parsed(spark, adjacency, LineLayout.ADJACENCY), output, strict=strict
    )
    return _run_and_write_hits(Graph.from_lists(lines), None, output, iterations, files)


def resume_hubs_authorities(
    spark: SparkSession,
    hub_state: str,
    authority_state: str,
    output: str,
    *,
    iterations: int = ITERATIONS,
    strict: bool = False,
    files: int | None = None,
) -> DataFrame:
    """Resume HITS from hub and authority state files; missing scores are initialized to 1.

    Edges are read from the hub state only, so both scores are always computed on the same graph.
    """
    hubs, authorities = (
        validate_lines(
            text.read_parsed(spark, path, LineLayout.HITS_STATE), output, name, strict
        )
        for name, path in (
            ("hub_lines", hub_state),
            ("authority_lines", authority_state),
        )
    )
    initial_scores = saved_scores(authorities, "authority_score").join(
        saved_scores(hubs, "hub_score"), "vertex_id", "full"
    )
    return _run_and_write_hits(
        Graph.from_lists(hubs), initial_scores, output, iterations, files
    )
