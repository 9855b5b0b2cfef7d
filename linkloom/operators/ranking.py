"""PageRank: the stationary distribution of a random walk over the link graph.

With damping ``d``, ``N`` vertices and dangling mass ``M`` (rank of vertices without out-edges)::

    rank(v) = (1 - d) / N + d * (M / N + sum of rank(u) / out_degree(u) over the edges u -> v)
"""

import math
import sys
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, when

from linkloom.functions.columns import total
from linkloom.loops import LoopState, iteration_numbers
from linkloom.operators.blocks import (
    SENT,
    Block,
    BlockGraph,
    blocked,
    filter_by_kind,
    block_metric,
)
from linkloom.operators.graph import Graph
from linkloom.operators.routing import with_self_loops
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize_with_totals
from linkloom.settings import DAMPING, ITERATIONS

_ITERATIONS_PER_CHECK = 6


@dataclass(frozen=True)
class RankOptions:
    """PageRank parameters.

    Attributes:
        damping: the probability of following a link instead of teleporting.
        vertex_count: a fixed N that overrides the graph's vertex count.
        keep_isolated: if false, isolated vertices count toward the first iteration's
            dangling mass and are then dropped. Ranks then sum to less than 1.
    """

    damping: float = DAMPING
    vertex_count: int | None = None
    keep_isolated: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping must be at least 0 and less than 1, not {self.damping}"
            )
        if self.vertex_count is not None and self.vertex_count < 1:
            raise ValueError(f"vertex_count must be positive, not {self.vertex_count}")


DEFAULT_RANK_OPTIONS = RankOptions()


class InitialRankState(NamedTuple):
    """The initial ranks of a run, and the totals that its first iteration needs."""

    ranks: DataFrame
    vertex_count: int
    dangling_mass: float


SavedRanks = DataFrame | InitialRankState | None


class IterationMetrics(NamedTuple):
    """Convergence metrics for one PageRank iteration."""

    dangling_mass: float
    total_change: float
    max_change: float
    total_rank: float


def _is_dangling() -> Column:
    return col("out_degree") == 0


def _with_saved_ranks(graph: Graph, saved: DataFrame | None) -> DataFrame:
    if saved is None:
        return graph.degrees().withColumn("rank_score", lit(None).cast("double"))
    return graph.degrees().join(
        saved.select("vertex_id", "rank_score"), "vertex_id", "left"
    )


def _mass(condition: Column, vertex_count: Column) -> Column:
    """Sum the ranks of the vertices matching ``condition``, using 1/N for missing ranks."""
    unranked = count_if(condition & col("rank_score").isNull())
    return total(when(condition, col("rank_score"))) + unranked / greatest(
        vertex_count, lit(1)
    )


def dangling_mass(graph: Graph, saved: DataFrame | None = None) -> DataFrame:
    """Return one row with the count and rank mass of dangling vertices and of all vertices."""
    count = F.count("*")
    return _with_saved_ranks(graph, saved).agg(
        count.alias("vertex_count"),
        count_if(_is_dangling()).alias("dangling_count"),
        _mass(_is_dangling(), count).alias("dangling_mass"),
        _mass(lit(True), count).alias("total_mass"),
    )


def prepare_warm_start(
    ranks: DataFrame, options: RankOptions = DEFAULT_RANK_OPTIONS
) -> SavedRanks:
    """Prepare saved ``RankRun.ranks`` for resuming a run with the same graph and options.

    If they include every vertex with its ``out_degree``, the degrees need not be recomputed.
    """
    if not options.keep_isolated or "out_degree" not in ranks.columns:
        return ranks
    count, mass = ranks.agg(F.count("*"), _mass(_is_dangling(), F.count("*"))).first()
    return InitialRankState(ranks, options.vertex_count or max(count, 1), mass)


def _initialize_ranks(
    graph: Graph, saved: SavedRanks, options: RankOptions
) -> InitialRankState:
    """Initialize each vertex to its ``saved`` rank, or 1/N if missing, without normalizing."""
    if isinstance(saved, InitialRankState):
        return saved
    count = F.count("*") if options.vertex_count is None else lit(options.vertex_count)
    ranks, totals = materialize_with_totals(
        _with_saved_ranks(graph, saved),
        vertices=F.count("*"),
        mass=_mass(_is_dangling(), count),
    )
    vertex_count = options.vertex_count or max(totals["vertices"], 1)
    if not options.keep_isolated:
        ranks = ranks.filter("out_degree + in_degree > 0")
    ranks = ranks.select("vertex_id", "rank_score", "out_degree")
    return InitialRankState(
        ranks.fillna({"rank_score": 1 / vertex_count}), vertex_count, totals["mass"]
    )


class _RankUpdate:
    """Aggregates rank messages from edges and self-loops into ``base + damping * incoming``."""

    def __init__(self, damping: float):
        self._damping = damping
        self._received = (
            expr(
                "coalesce(sum(weight * rank_score / greatest(out_degree, 1)), 0) AS incoming"
            ),
            expr("max(if(src = dst, rank_score, NULL)) AS old_score"),
            expr("max(if(src = dst, out_degree, NULL)) AS out_degree"),
        )

    def __call__(self, messages: DataFrame, base: float) -> DataFrame:
        rank_score = f"{base:.17e} + {self._damping:.17e} * incoming AS rank_score"
        received = messages.groupBy("dst").agg(*self._received)
        return received.selectExpr(
            "dst AS vertex_id", rank_score, "out_degree", "old_score", "incoming"
        )


def _teleport_rank(mass: float, vertex_count: int, damping: float) -> float:
    return (1 - damping + damping * mass) / vertex_count


def rank_step(
    graph: Graph, saved: SavedRanks = None, options: RankOptions = DEFAULT_RANK_OPTIONS
) -> DataFrame:
    """Run one iteration and return each vertex's ``old_score``, ``incoming`` and ``rank_score``."""
    ranks, vertex_count, mass = _initialize_ranks(graph, saved, options)
    src_ranks = ranks.withColumnRenamed("vertex_id", "src")
    messages = lookup(with_self_loops(graph.edges(), ranks), src_ranks, "src")
    updated = _RankUpdate(options.damping)(
        messages, _teleport_rank(mass, vertex_count, options.damping)
    )
    return updated.select("vertex_id", "old_score", "incoming", "rank_score")


def _rank_per_edge(block: Block, ranks: np.ndarray) -> np.ndarray:
    return ranks / np.fmax(block.column("out_degree").to_numpy().astype(float), 1)


def _send_ranks(block: Block, ranks: np.ndarray | None = None) -> None:
    """Store ``ranks`` (default: the initial ranks) as block state and send them along out-edges."""
    ranks = (
        block.column("rank_score").to_numpy().astype(float) if ranks is None else ranks
    )
    vertex_id = block.column("vertex_id")
    out_degree = block.column("out_degree")
    block.keep("ranks", vertex_id=vertex_id, rank_score=ranks, out_degree=out_degree)
    block.send(_rank_per_edge(block, ranks))


def _iterate(base: float, damping: float, block: Block) -> dict[str, float]:
    ranks = base + damping * block.receive()
    abs_deltas = np.abs(ranks - block.kept("ranks")[1])
    _send_ranks(block, ranks)
    return {
        "next_mass": ranks[block.column("out_degree").to_numpy() == 0].sum(),
        "total_change": abs_deltas.sum(),
        "max_change": abs_deltas.max(),
        "total_rank": ranks.sum(),
    }


def _read_stored_ranks(
    blocks: BlockGraph, messages: DataFrame, start: DataFrame
) -> DataFrame:
    degree_type = dict(start.dtypes)["out_degree"]
    return blocks.rows(
        messages, "ranks", f"rank_score double, out_degree {degree_type}"
    )


class RankRun:
    """A PageRank computation that advances one iteration at a time; see ``rank_run``.

    Each iteration costs one shuffle and one checkpoint, which also sums the next dangling mass.
    """

    def __init__(self, start: InitialRankState, blocks: BlockGraph, damping: float):
        self.start, self._vertex_count, self._mass = start
        self._blocks, self._damping = blocks, damping
        self._state = LoopState(blocks.start(_send_ranks))
        self._totals = {
            "next_mass": F.sum(block_metric("next_mass")),
            "total_change": F.sum(block_metric("total_change")),
            "max_change": F.max(block_metric("max_change")),
            "total_rank": F.sum(block_metric("total_rank")),
        }

    @property
    def ranks(self) -> DataFrame:
        """The current ``vertex_id, rank_score, out_degree``; stays valid during the next step."""
        if not self._state.totals:
            return self.start
        return _read_stored_ranks(self._blocks, self._state.frame, self.start)

    def step(self) -> IterationMetrics:
        """Run one iteration."""
        base = _teleport_rank(self._mass, self._vertex_count, self._damping)
        messages = self._blocks.step(
            self._state.frame, partial(_iterate, base, self._damping)
        )
        self._state.advance(messages, **self._totals)
        totals = {name: value or 0.0 for name, value in self._state.totals.items()}
        previous_mass, self._mass = self._mass, totals.pop("next_mass")
        return IterationMetrics(previous_mass, **totals)


def _build_block_graph(
    graph: Graph, ranks: DataFrame
) -> AbstractContextManager[BlockGraph]:
    return blocked(graph.edges().filter("weight != 0"), ranks)


@contextmanager
def rank_run(
    graph: Graph, saved: SavedRanks = None, options: RankOptions = DEFAULT_RANK_OPTIONS
) -> Iterator[RankRun]:
    """Yield a ``RankRun`` with each vertex initialized to its ``saved`` rank, or 1/N if missing."""
    initial_state = _initialize_ranks(graph, saved, options)
    with _build_block_graph(graph, initial_state.ranks) as blocks:
        yield RankRun(initial_state, blocks, options.damping)


def surfer_ranks(
    graph: Graph,
    saved: DataFrame | None = None,
    iterations: int = ITERATIONS,
    options: RankOptions = DEFAULT_RANK_OPTIONS,
) -> DataFrame:
    """Return each vertex's ``rank_score`` after a fixed number of PageRank iterations."""
    with rank_run(graph, saved, options) as run:
        for _ in iteration_numbers(iterations):
            run.step()
    return run.ranks.drop("out_degree")


def ranks_until_stable(
    graph: Graph, tolerance: float, options: RankOptions = DEFAULT_RANK_OPTIONS
) -> DataFrame:
    """Run PageRank until the L1 change is below ``tolerance``, and add an ``iterations`` column."""
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, not {tolerance}")
    with rank_run(graph, options=options) as run:
        iterations = 1
        while run.step().total_change >= tolerance:
            iterations += 1
    return run.ranks.select(
        "vertex_id", "rank_score", lit(iterations).alias("iterations")
    )


def convergence_report(
    graph: Graph,
    iterations: int = ITERATIONS,
    options: RankOptions = DEFAULT_RANK_OPTIONS,
) -> DataFrame:
    """Return one row of ``IterationMetrics`` per ``iteration``, numbered from 0."""
    with rank_run(graph, options=options) as run:
        rows = [{"iteration": i, **run.step()._asdict()} for i in range(iterations)]
    fields = [
        ("iteration", pa.int32()),
        *((name, pa.float64()) for name in IterationMetrics._fields),
    ]
    return graph.spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(fields)))


def _propagate_deltas(
    damping: float, grain: float, block: Block, base: float | None = None
) -> dict[str, float] | None:
    """Run one iteration that sends only rank deltas, accumulating them until a convergence check.

    The first iteration receives full ranks and needs ``base`` to compute the initial delta.
    """
    delta = damping * block.receive()
    if base is not None:
        delta += base - block.column("rank_score").to_numpy().astype(float)
    block.send(_rank_per_edge(block, delta), grain=grain)
    accumulated_delta = (
        delta + block.kept("moved")[0] if block.parts("moved") else delta
    )
    if not block.parts("ranks"):
        return block.keep("moved", moved=np.rint(accumulated_delta / grain) * grain)
    ranks = block.kept("ranks")[1] + accumulated_delta
    vertex_id = block.column("vertex_id")
    out_degree = block.column("out_degree")
    block.keep("ranks", vertex_id=vertex_id, rank_score=ranks, out_degree=out_degree)
    return {"change": np.abs(delta).max(), "rank": ranks.sum()}


def rank_within_tolerance(
    graph: Graph,
    rel_tol: float,
    saved: DataFrame | None = None,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ranks that sum to 1, each within relative error ``rel_tol`` of its converged value.

    The dangling mass only scales the solution, so it is held fixed and iterations can be chained
    without an action in between. Once no rank changes by more than c times the teleport rank, the
    relative error of every rank is at most c. ``saved`` ranks provide a warm start.

    Only deltas are shuffled, quantized to ten digits below the convergence threshold. Smaller
    deltas compress better, so late iterations on a large graph are cheap.
    """
    if rel_tol <= 0:
        raise ValueError(f"error must be positive, not {rel_tol}")
    ranks, vertex_count, mass = _initialize_ranks(graph, saved, RankOptions(damping))
    base = _teleport_rank(mass, vertex_count, damping)
    # Normalizing to a sum of 1 can double the error.
    max_delta = base * rel_tol / (2 + rel_tol)
    step_fn = partial(
        _propagate_deltas, damping, 2.0 ** math.floor(math.log2(max_delta) - 33)
    )
    totals = {
        "change": F.max(block_metric("change")),
        "rank": F.sum(block_metric("rank")),
    }
    with _build_block_graph(graph, ranks) as blocks:
        state = LoopState(blocks.start(_send_ranks))
        while not state.totals or (state.totals["change"] or 0) > max_delta:
            first_step_fn = step_fn if state.totals else partial(step_fn, base=base)
            messages = blocks.step(filter_by_kind(state.frame, SENT), first_step_fn)
            for _ in range(_ITERATIONS_PER_CHECK - 2):
                messages = blocks.step(messages, step_fn)
            state.advance(
                blocks.step(
                    messages.union(filter_by_kind(state.frame, "ranks")), step_fn
                ),
                **totals,
            )
    rank_score = (col("rank_score") / lit(state.totals["rank"])).alias("rank_score")
    return _read_stored_ranks(blocks, state.frame, ranks).select(
        "vertex_id", rank_score
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
