"""Resumable scoring runs that snapshot every iteration and skip completed ones on restart.

A run is identified by its directory: call again with the same graph, options and directory to
resume or extend it. A directory that belongs to a different run raises ``ValueError``.
"""

import hashlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from linkloom.operators.graph import Graph
from linkloom.operators.hits import SCORES, hits_run
from linkloom.operators.ranking import (
    DEFAULT_RANK_OPTIONS,
    RankOptions,
    prepare_warm_start,
    rank_run,
)
from linkloom.overlap import in_background
from linkloom.settings import ITERATIONS
from linkloom.sources import folders
from linkloom.sources.snapshots import Snapshots

_RUN_MARKER = "_RUN_"


def _ensure_run_marker(folder: str, graph: Graph, options: object) -> None:
    """Write a marker file fingerprinting the graph and options; raise if a different one exists."""
    row_hash = xxhash64("src", "dst", "weight", isnull("src")).cast("decimal(38)")
    checksum = graph.links.agg(count("*"), F.sum(row_hash)).first()
    marker = (
        _RUN_MARKER
        + hashlib.sha256(repr([*checksum, options]).encode()).hexdigest()[:16]
    )
    names = folders.list_child_names(graph.spark, folder)
    if any(name.startswith(_RUN_MARKER) and name != marker for name in names):
        raise ValueError(
            f"{folder} holds a run on another graph or with other options."
        )
    folders.touch(graph.spark, f"{folder}/{marker}")


def rank_with_snapshots(
    graph: Graph,
    folder: str,
    iterations: int = ITERATIONS,
    options: RankOptions = DEFAULT_RANK_OPTIONS,
) -> Snapshots:
    """Run or resume PageRank until ``folder`` contains ``iterations`` snapshots.

    Each snapshot stores ``vertex_id, rank_score``, plus ``out_degree`` to avoid recomputing it on
    restart.
    """
    _ensure_run_marker(folder, graph, options)
    snapshots = Snapshots(graph.spark, folder)
    start = snapshots.first_missing()
    if start < iterations:
        initial_ranks = (
            prepare_warm_start(snapshots.read(start - 1), options) if start else None
        )
        with rank_run(graph, initial_ranks, options) as run, in_background(
            graph.spark
        ) as submit:
            for iteration in range(start, iterations):
                run.step()
                submit(partial(snapshots.write, iteration, run.ranks))
    return snapshots


def hits_with_snapshots(
    graph: Graph, folder: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Run or resume HITS in ``folder`` up to ``iterations`` and return the final scores.

    An iteration is complete only when both its hub and authority snapshots are fully written.
    """
    _ensure_run_marker(folder, graph, SCORES)
    snapshots = {
        score_col: Snapshots(graph.spark, f"{folder}/{score_col}")
        for score_col in SCORES
    }

    def read_scores(iteration: int) -> DataFrame:
        authorities, hubs = (store.read(iteration) for store in snapshots.values())
        return authorities.join(hubs, "vertex_id", "full")

    def write_scores(scores: DataFrame, iteration: int, score_col: str) -> None:
        snapshots[score_col].write(
            iteration, scores.select("vertex_id", score_col).dropna()
        )

    start = min(store.first_missing() for store in snapshots.values())
    if start < iterations:
        initial_scores = read_scores(start - 1) if start else None
        with hits_run(graph, initial_scores) as run, in_background(
            graph.spark
        ) as submit:
            for iteration in range(start, iterations):
                run.step()
                submit(
                    *(
                        partial(write_scores, run.scores, iteration, col)
                        for col in SCORES
                    )
                )
    return read_scores(iterations - 1)
