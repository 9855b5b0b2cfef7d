"""Betweenness centrality: the fraction of shortest paths between other vertices through a vertex.

Implements Brandes' algorithm (2001) with source sampling (Brandes and Pich, 2007). A batch of
breadth-first searches (BFS) advances one level per step, counting shortest paths to each vertex.
A backward pass then accumulates each vertex's dependency, starting from the deepest level.
The sample is doubled until its two halves agree; sampling every source gives the exact result.
Only one batch is on disk at a time, regardless of sample size.
"""

import math
import sys
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, xxhash64

from linkloom import scratch
from linkloom.functions.columns import total
from linkloom.operators.blocks import (
    SENT,
    Block,
    BlockGraph,
    block_capacity,
    blocked,
    filter_by_kind,
    block_metric,
    sum_by_key,
)
from linkloom.operators.graph import Graph
from linkloom.operators.ordering import number_rows
from linkloom.scratch import checkpoint, materialize, materialize_with_totals

_PARTS_PER_BATCH = 32


@dataclass(frozen=True)
class _SearchBatch:
    """A batch of consecutive ``searches``, which a task processes in parts of ``width`` each.

    Within a part, the flat index of a (vertex, search) pair is ``vertex * width + search``.
    """

    searches: range
    width: int

    def _visit(
        self,
        block: Block,
        part: int,
        flat_index: np.ndarray,
        path_counts: np.ndarray,
        visited: np.ndarray,
    ) -> None:
        visited[flat_index] = True
        block.keep("seen", part, seen=visited)
        if len(flat_index):
            block.keep("level", part, cell=flat_index, paths=path_counts)
            block.send_tagged(*np.divmod(flat_index, self.width), path_counts, part)

    def set_out(self, block: Block) -> None:
        """Initialize each search at its source vertex."""
        search = block.column("search").to_numpy() - self.searches.start
        vertex = np.flatnonzero((search >= 0) & (search < len(self.searches)))
        parts, offsets = np.divmod(search[vertex], self.width)
        for part in range(math.ceil(len(self.searches) / self.width)):
            flat_index = (vertex * self.width + offsets)[parts == part]
            visited = np.zeros(block.size * self.width, bool)
            self._visit(block, part, flat_index, np.ones(len(flat_index)), visited)

    def advance(self, block: Block) -> dict[str, int]:
        """Expand the BFS frontier by one hop and count shortest paths to the new vertices."""
        num_reached = 0
        for part in block.parts("seen"):
            vertex, search, path_counts = block.receive_tagged(part)
            flat_index, path_counts = sum_by_key(
                vertex * self.width + search, path_counts
            )
            visited = block.kept("seen", part)[0].copy()
            is_new = ~visited[flat_index]
            self._visit(block, part, flat_index[is_new], path_counts[is_new], visited)
            num_reached += is_new.sum()
        return {"reached": num_reached}

    def retreat(self, depth: int, block: Block) -> None:
        """Compute the dependencies of the vertices at ``depth`` and propagate them backward."""
        half_sums = np.zeros(2 * block.size)
        for part in block.parts("level"):
            flat_index, path_counts = block.kept("level", part)
            vertex, search, per_path = block.receive_tagged(part, backward=True)
            successor_sums = np.bincount(
                vertex * self.width + search, per_path, block.size * self.width
            )
            (vertex, search), dependency = (
                np.divmod(flat_index, self.width),
                path_counts * successor_sums[flat_index],
            )
            if depth > 1:
                block.send_tagged(
                    vertex, search, (1 + dependency) / path_counts, part, backward=True
                )
            parity = (self.searches.start + part * self.width + search) % 2
            np.add.at(half_sums, 2 * vertex + parity, dependency)
        block.keep("halves", depth, halves=half_sums)


def _sum_level_dependencies(block: Block) -> None:
    level_sums = (block.kept("halves", depth)[0] for depth in block.parts("halves"))
    half_sums = sum(level_sums, np.zeros(2 * block.size))
    block.keep(
        "sums",
        vertex_id=block.column("vertex_id"),
        even=half_sums[::2],
        odd=half_sums[1::2],
    )


def _levels(blocks: BlockGraph, batch: _SearchBatch) -> list[DataFrame]:
    """Run the forward pass and return each BFS level's vertices and path counts, from depth 1."""
    messages, levels = blocks.start(batch.set_out), []
    while True:
        next_messages = blocks.step(
            filter_by_kind(messages, SENT, "seen"), batch.advance
        )
        checkpointed = checkpoint(next_messages, reached=F.sum(block_metric("reached")))
        if not checkpointed.totals["reached"]:
            return levels
        levels.append(filter_by_kind(messages := checkpointed.frame, "level"))


def _compute_dependencies(blocks: BlockGraph, batch: _SearchBatch) -> DataFrame:
    """Return each vertex's dependencies, summed separately over ``even`` and ``odd`` searches."""
    level_results = []
    for depth, level in reversed(list(enumerate(_levels(blocks, batch), 1))):
        messages = (
            level.union(filter_by_kind(level_results[-1], SENT))
            if level_results
            else level
        )
        level_results.append(
            checkpoint(blocks.step(messages, partial(batch.retreat, depth))).frame
        )
    sums = blocks.step(
        filter_by_kind(reduce(DataFrame.union, level_results), "halves"),
        _sum_level_dependencies,
    )
    return blocks.rows(checkpoint(sums).frame, "sums", "even double, odd double")


def _accumulate_dependencies(
    sums: DataFrame, blocks: BlockGraph, searches: range
) -> DataFrame:
    """Run ``searches`` in batches, adding to each vertex's ``even`` and ``odd`` dependency sums."""
    spark = sums.sparkSession
    width = min(len(searches), max(1, block_capacity(spark) // blocks.rows_per_block))
    batch_size = width * _PARTS_PER_BATCH
    for start in range(0, len(searches), batch_size):
        scratch_path = scratch.new_scratch_path(spark, "dependencies")
        with scratch.scope(spark):
            batch_sums = _compute_dependencies(
                blocks, _SearchBatch(searches[start : start + batch_size], width)
            )
            grouped = sums.union(materialize(batch_sums)).groupBy("vertex_id")
            grouped.sum("even", "odd").toDF(*sums.columns).write.parquet(scratch_path)
        sums = spark.read.schema(sums.schema).parquet(scratch_path)
    return sums


def _estimate_relative_error(sums: DataFrame, sample_fraction: float) -> float:
    """Estimate the relative L1 error from the difference between the two halves of the sample."""
    even, odd = col("even"), col("odd")
    total_diff, total_value = sums.agg(
        total(F.abs(even - odd)), total(even + odd)
    ).first()
    return (total_diff / total_value if total_value else 1) * math.sqrt(
        1 - sample_fraction
    )


def betweenness(graph: Graph, sources: int, max_error: float) -> DataFrame:
    """Estimate each vertex's ``betweenness``, its mean share of shortest paths between other pairs.

    Duplicate edges and self-loops are ignored. A vertex on no such path scores exactly 0. The cost
    is ``sources`` messages per edge, over twice as many steps as the maximum BFS depth.

    Args:
        sources: the initial sample size. Sources are chosen by hash from vertices with out-edges.
        max_error: the estimated error, relative to the sum of all scores, at which sampling stops.
    """
    if sources < 2 or max_error < 0:
        raise ValueError(
            "A sample needs two sources, and max_error must not be negative."
        )
    edges = materialize(graph.simple_edges())
    vertices, totals = materialize_with_totals(graph.vertices(), vertices=count("*"))
    candidates = edges.select(col("src").alias("vertex_id")).distinct()
    sample_order = number_rows(
        candidates, [xxhash64("vertex_id"), "vertex_id"], "search"
    )
    sums = vertices.withColumns({"even": lit(0.0), "odd": lit(0.0)})
    sampled, population = 0, sample_order.count()
    indexed_vertices = vertices.join(sample_order, "vertex_id", "left").fillna(
        {"search": -1}
    )
    with blocked(edges, indexed_vertices, keys_from=graph.links) as blocks:
        while sampled < population and (
            not sampled
            or _estimate_relative_error(sums, sampled / population) > max_error
        ):
            increment = min(max(sources, sampled), population - sampled)
            sums, sampled = (
                _accumulate_dependencies(
                    sums, blocks, range(sampled, sampled + increment)
                ),
                sampled + increment,
            )
    num_pairs = (totals["vertices"] - 1) * (totals["vertices"] - 2)
    estimate = expr("even + odd") * (population / max(sampled * num_pairs, 1))
    return sums.select("vertex_id", least(estimate, lit(1.0)).alias("betweenness"))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
