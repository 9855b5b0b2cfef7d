"""HITS scores: good hubs link to good authorities, and good authorities are linked from good hubs.

``hits`` updates both scores simultaneously from the previous iteration without normalizing, so its
first iteration yields the in- and out-degrees. ``normalized_hits`` follows Kleinberg (JACM, 1999).
"""

import math
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from linkloom.functions.columns import total
from linkloom.loops import STEPS_PER_CHECKPOINT, LoopState, iteration_numbers
from linkloom.operators.blocks import SENT, Block, BlockGraph, blocked, filter_by_kind
from linkloom.operators.graph import Graph, add_reverse_edges
from linkloom.operators.routing import EdgeRouter, routed
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize
from linkloom.settings import ITERATIONS

SCORES = ("authority_score", "hub_score")

_TO_AUTHORITIES, _TO_HUBS = range(2)

# A score grows by at most a factor of the squared edge count per iteration, so rescaling at this
# interval keeps even the sum of squared scores far from overflowing a double.
_RESCALE_INTERVAL = 3


def hits_step(graph: Graph, saved: DataFrame | None = None) -> DataFrame:
    """Run one HITS iteration from ``saved`` scores; null or missing scores default to 1.

    Isolated vertices are omitted. The authority score is null for a vertex without incoming edges,
    and the hub score is null for a vertex without outgoing edges.
    """
    if saved is not None:
        sums = (F.sum(score).alias(score) for score in SCORES)
        saved = saved.fillna(1.0, list(SCORES)).groupBy("vertex_id").agg(*sums)
    return hits(graph, saved, iterations=1)


def _send_scores(block: Block) -> None:
    authorities, hubs = (
        block.column(score).fill_null(1.0).to_numpy() for score in SCORES
    )
    block.send(hubs, _TO_AUTHORITIES)
    block.send(authorities, _TO_HUBS, backward=True)


def _exchange_scores(block: Block, keep: bool) -> None:
    authorities = block.receive(_TO_AUTHORITIES)
    hubs = block.receive(_TO_HUBS, backward=True)
    block.send(hubs, _TO_AUTHORITIES)
    block.send(authorities, _TO_HUBS, backward=True)
    if keep:
        has_in = block.can_receive()
        has_out = block.can_receive(backward=True)
        has_edges = pa.array(has_in | has_out)
        block.keep(
            "scores",
            vertex_id=block.column("vertex_id").filter(has_edges),
            authority_score=pa.array(authorities, mask=~has_in).filter(has_edges),
            hub_score=pa.array(hubs, mask=~has_out).filter(has_edges),
        )


class HitsRun:
    """Runs ``hits_step`` iterations over edges that are partitioned once; see ``hits_run``."""

    def __init__(self, blocks: BlockGraph):
        self._blocks = blocks
        self._state = LoopState(blocks.start(_send_scores))

    @property
    def scores(self) -> DataFrame:
        """The scores from the latest step, which remain readable while the next step runs."""
        schema = ", ".join(f"{score} double" for score in SCORES)
        return self._blocks.rows(self._state.frame, "scores", schema)

    def step(self, iterations: int = 1) -> None:
        """Run the given number of iterations in one query plan and checkpoint the result."""
        messages = self._state.frame
        for remaining in reversed(range(iterations)):
            messages = self._blocks.step(
                filter_by_kind(messages, SENT),
                partial(_exchange_scores, keep=not remaining),
            )
        self._state.advance(messages)


@contextmanager
def hits_run(graph: Graph, saved: DataFrame | None = None) -> Iterator[HitsRun]:
    """Yield a ``HitsRun`` initialized from ``saved`` scores where available, and 1 otherwise."""
    # Blocks derive their vertices from the edges, so only vertices with saved scores need a row.
    initial_scores = (
        graph.vertices().limit(0).withColumns(dict.fromkeys(SCORES, lit(1.0)))
    )
    if saved is not None:
        vertex_id = col("vertex_id").try_cast(
            initial_scores.schema.toNullable()["vertex_id"].dataType
        )
        scores = saved.select(
            vertex_id, *(col(score).cast("double") for score in SCORES)
        )
        initial_scores = (
            scores.toDF(*initial_scores.columns)
            .dropna(subset="vertex_id")
            .fillna(1.0, list(SCORES))
        )
    with blocked(graph.edges(), initial_scores) as blocks:
        yield HitsRun(blocks)


def hits(
    graph: Graph, saved: DataFrame | None = None, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute ``authority_score`` and ``hub_score`` with a fixed number of ``hits_step`` rounds."""
    with hits_run(graph, saved) as run:
        for completed in iteration_numbers(iterations)[::STEPS_PER_CHECKPOINT]:
            run.step(min(STEPS_PER_CHECKPOINT, iterations - completed))
    return run.scores


def _push(router: EdgeRouter, scores: DataFrame) -> DataFrame:
    weighted_sums = router.send(scores).groupBy("dst").agg(expr("sum(score * weight)"))
    return weighted_sums.toDF("vertex_id", "score")


def _checkpoint_and_normalize(state: LoopState, scores: DataFrame) -> DataFrame:
    state.advance(scores, squares=total(col("score") ** 2))
    l2_norm = math.sqrt(state.totals["squares"]) or 1.0
    return state.frame.withColumn("score", col("score") / l2_norm)


def normalized_hits(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Compute L2-normalized HITS scores, updating hubs from the new authority scores.

    A score is 0 if no edges contribute to it. Scaling commutes with the updates, so normalization
    is deferred until the state is checkpointed.
    """
    edges = materialize(graph.merged_edges())
    in_degrees = edges.groupBy("dst").agg(F.sum("weight").cast("double"))
    authorities = in_degrees.toDF("vertex_id", "score")
    state = LoopState(authorities)
    with routed(edges) as forward, routed(Graph(edges).reversed().links) as backward:
        for completed in iteration_numbers(iterations)[1:]:
            if completed % _RESCALE_INTERVAL == 0:
                authorities = _checkpoint_and_normalize(state, authorities)
            authorities = _push(forward, _push(backward, authorities))
        authorities = _checkpoint_and_normalize(state, authorities)
        hubs = _checkpoint_and_normalize(
            LoopState(authorities), _push(backward, authorities)
        )
    return (
        graph.vertices()
        .join(authorities.toDF("vertex_id", "authority_score"), "vertex_id", "left")
        .join(hubs.toDF("vertex_id", "hub_score"), "vertex_id", "left")
        .fillna(0.0, list(SCORES))
    )


def topic_hits(
    graph: Graph, roots: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Run ``hits`` per topic on the subgraph induced by its ``roots`` and their neighbors.

    All subgraphs are processed together as one graph whose vertices are (topic, id) pairs.
    """
    roots = roots.select("topic", "vertex_id").dropna().distinct()
    neighbors = lookup(
        add_reverse_edges(graph.edges()), roots.toDF("topic", "src"), "src"
    )
    topics_by_vertex = materialize(
        roots.union(neighbors.select("topic", "dst"))
        .groupBy("vertex_id")
        .agg(collect_set("topic").alias("topics"))
    )
    shared_topic = explode(array_intersect("src_topics", "dst_topics"))
    endpoints = (
        struct("topic", col(c).alias("vertex_id")).alias(c) for c in ("src", "dst")
    )
    edges = lookup_endpoints(graph.edges(), topics_by_vertex).withColumn(
        "topic", shared_topic
    )
    subgraphs = Graph(materialize(edges.select(*endpoints, "weight")))
    return hits(subgraphs, iterations=iterations).select("vertex_id.*", *SCORES)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
