"""Shortest paths and reachability from a set of source pages."""

import sys
from functools import partial, reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, least, lit, some, when

from linkloom import settings
from linkloom.loops import LoopState
from linkloom.operators.blocks import Block, blocked, filter_by_kind, block_metric
from linkloom.operators.graph import Graph, explode_endpoints, add_reverse_edges
from linkloom.operators.routing import EdgeRouter, routed
from linkloom.operators.shortcuts import Shortcuts
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize

# Iterations between pruning passes. Most of a web graph lies within a few hops, so pruning edges
# into visited vertices pays off early. The long phase is used when no shortcuts could be added.
_SHORT_PHASE, _LONG_PHASE = 5, 12

_FORWARD, _BACKWARD, _EITHER_WAY = range(3)

# Large graphs use block-partitioned BFS up to this depth, and shortcut edges beyond it.
_NEAR_DEPTH, _LEVELS_PER_CHECK = 36, 6


def _relax_edges(router: EdgeRouter, depths: DataFrame) -> DataFrame:
    """Relax the out-edges of updated vertices, flagging new or reduced depths with ``is_new``."""
    messages = router.send(depths.filter("is_new"))
    candidates = messages.selectExpr(
        "dst AS vertex_id", "search", "depth + hops AS offer"
    )
    return (
        depths.drop("is_new")
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("vertex_id", "search")
        .agg(
            F.min("depth").alias("before"),
            F.min(least("depth", "offer")).alias("depth"),
        )
        .selectExpr("vertex_id", "search", "depth", "NOT depth <=> before AS is_new")
    )


def shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run several shortest-path searches; return ``vertex_id, search, depth`` for reached vertices.

    ``edges`` holds distinct ``search, src, dst`` rows and ``sources`` holds ``search, vertex_id``.
    Every few iterations, vertices whose depth is final are pruned along with their in-edges.
    Shortcut edges are added to the sparse remainder, so the number of iterations is logarithmic in
    the length of a chain.
    """
    state = LoopState(
        sources.selectExpr("vertex_id", "search", "0 AS depth", "true AS is_new")
    )
    depths = state.frame
    shortcuts = Shortcuts(edges)
    settled = []
    phase_length = _SHORT_PHASE
    while True:
        with routed(shortcuts.paths, within=["search"]) as router:
            for _ in range(phase_length):
                state.advance(
                    _relax_edges(router, depths),
                    front=expr("min(if(is_new, depth, NULL))"),
                )
                depths, frontier_depth = state.frame, state.totals["front"]
                if frontier_depth is None:
                    return reduce(DataFrame.unionByName, settled, depths).drop("is_new")
        is_final = (col("depth") <= frontier_depth) & ~col("is_new")
        settled.append(materialize(depths.filter(is_final)))
        visited = depths.filter(col("depth") <= frontier_depth + 1).selectExpr(
            "vertex_id AS dst", "search"
        )
        shortcuts.paths = materialize(
            lookup(shortcuts.paths, visited, ["dst", "search"], "left_anti")
        )
        depths = depths.filter(~is_final)
        phase_length = _SHORT_PHASE if shortcuts.extend() else _LONG_PHASE


def _expand_frontier(searches: list[int], level: int, block: Block) -> dict[str, int]:
    """Set the depth of newly reached vertices to ``level``; unvisited vertices have depth -1."""
    frontier_size = 0
    for search in searches:
        if level:
            (depth,) = block.kept("depths", search)
            is_new = (block.receive(search, search == _BACKWARD) > 0) & (depth < 0)
        else:
            depth = -1
            is_new = block.column("is_start").to_numpy()
        block.keep(
            "depths", search, depth=np.where(is_new, level, depth).astype(np.int32)
        )
        if is_new.any():
            block.send(is_new.astype(float), search, search == _BACKWARD)
        frontier_size += is_new.sum()
    return {"front": frontier_size}


def _emit_vertex_depths(block: Block) -> None:
    for search in block.parts("depths"):
        (depth,), search_ids = block.kept("depths", search), np.full(
            block.size, search, np.int32
        )
        block.keep(
            "named",
            search,
            vertex_id=block.column("vertex_id"),
            search=search_ids,
            depth=depth,
        )


def _bounded_distances(
    edges: DataFrame, start: DataFrame, searches: list[int]
) -> tuple[DataFrame, bool]:
    """Return the distances up to ``_NEAR_DEPTH`` and whether the search is complete."""
    endpoints = explode_endpoints(edges).withColumn("is_start", lit(False))
    flagged = endpoints.union(start.select("vertex_id", lit(True)).dropna())
    vertices = flagged.groupBy("vertex_id").agg(F.max("is_start").alias("is_start"))
    with blocked(edges.select("src", "dst"), vertices) as blocks:
        state = LoopState(blocks.start(partial(_expand_frontier, searches, 0)))
        for first_level in range(1, _NEAR_DEPTH, _LEVELS_PER_CHECK):
            messages = state.frame
            for level in range(first_level, first_level + _LEVELS_PER_CHECK):
                messages = blocks.step(
                    messages, partial(_expand_frontier, searches, level)
                )
            state.advance(messages, front=F.sum(block_metric("front")))
            if is_complete := not state.totals["front"]:
                break
        state.advance(
            blocks.step(filter_by_kind(state.frame, "depths"), _emit_vertex_depths)
        )
        depths = blocks.rows(state.frame, "named", "search int, depth int")
        return materialize(depths.filter("depth >= 0")), is_complete


def _distances_from(
    edges: DataFrame, start: DataFrame, searches: list[int]
) -> DataFrame:
    """Compute shortest distances from ``start``: forward, backward or both.

    ``edges`` must be distinct and materialized.
    """
    search_edges = _bidirectional_search_edges(edges).filter(
        col("search").isin(searches)
    )
    if edges.count() <= settings.get_rows_per_task(edges.sparkSession):
        return shortest_distances(
            search_edges, start.withColumn("search", explode(lit(searches)))
        )
    near_depths, is_complete = _bounded_distances(edges, start, searches)
    if is_complete:
        return near_depths
    visited = near_depths.selectExpr("vertex_id AS dst", "search")
    remaining_edges = materialize(
        lookup(search_edges, visited, ["dst", "search"], "left_anti")
    )
    far_depths = shortest_distances(
        remaining_edges, near_depths.filter(col("depth") == _NEAR_DEPTH)
    ).filter("depth > 0")
    return near_depths.unionByName(
        far_depths.withColumn("depth", col("depth") + _NEAR_DEPTH)
    )


def click_depth(graph: Graph, start: DataFrame) -> DataFrame:
    """Return each vertex's ``depth`` from ``start`` and smallest shortest-path ``parent_id``."""
    edges = materialize(graph.simple_edges())
    depths = materialize(
        _distances_from(edges, start, [_FORWARD]).select("vertex_id", "depth")
    )
    parents = (
        lookup(edges, depths.toDF("src", "depth"), "src")
        .groupBy(col("dst").alias("vertex_id"), (col("depth") + 1).alias("depth"))
        .agg(F.min("src").alias("parent_id"))
    )
    reached = depths.join(parents, ["vertex_id", "depth"], "left")
    return graph.vertices().join(reached, "vertex_id", "left")


def _reachability_flags(depths: DataFrame, **searches: int) -> DataFrame:
    """Return one row per reached vertex, with a boolean column for each named search."""
    flags = (
        some(col("search") == search_id).alias(name)
        for name, search_id in searches.items()
    )
    return materialize(depths.groupBy("vertex_id").agg(*flags))


def _bidirectional_search_edges(edges: DataFrame) -> DataFrame:
    return add_reverse_edges(edges, search=(lit(_FORWARD), lit(_BACKWARD)))


def bidirectional_reachability(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Return vertices with a path ``from_start``, ``to_start`` or both, over distinct ``edges``."""
    depths = _distances_from(edges, start, [_FORWARD, _BACKWARD])
    return _reachability_flags(depths, from_start=_FORWARD, to_start=_BACKWARD)


def _classify_fringe(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Flag how vertices outside ``reached`` (the core, in and out regions) connect to it.

    The flags are ``from_in`` (forward), ``to_out`` (backward) and ``joined`` (weakly connected).
    """
    # Paths to these vertices leave the reached set once and never re-enter it.
    fringe_edges = lookup(
        _bidirectional_search_edges(edges),
        reached.selectExpr("vertex_id AS dst"),
        "dst",
        "left_anti",
    )
    search_ids = explode(array("search", lit(_EITHER_WAY)))
    fringe_edges = materialize(fringe_edges.withColumn("search", search_ids).distinct())
    sources = fringe_edges.selectExpr("search", "src AS vertex_id").distinct()
    boundary_vertices = sources.join(reached, "vertex_id", "left_semi")
    depths = shortest_distances(fringe_edges, boundary_vertices)
    return _reachability_flags(
        depths, from_in=_FORWARD, to_out=_BACKWARD, joined=_EITHER_WAY
    )


def bow_tie_regions(graph: Graph, homepage: DataFrame) -> DataFrame:
    """Assign each vertex a bow-tie ``region`` relative to the ``homepage`` vertex.

    The regions follow Broder et al. (2000): 'core' reaches the homepage and is reachable from it,
    'in' only reaches it, 'out' is only reachable from it, a 'tube' leads from 'in' to 'out', a
    'tendril' is connected in any other way, and the rest is 'disconnected'.
    """
    edges = materialize(graph.simple_edges())
    reached = bidirectional_reachability(edges, homepage)
    region = (
        when(col("from_start") & col("to_start"), "core")
        .when(col("to_start"), "in")
        .when(col("from_start"), "out")
        .when(col("from_in") & col("to_out"), "tube")
        .when(col("joined"), "tendril")
        .otherwise("disconnected")
    )
    return (
        graph.vertices()
        .join(reached, "vertex_id", "left")
        .join(_classify_fringe(edges, reached), "vertex_id", "left")
        .select("vertex_id", region.alias("region"))
    )


# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
