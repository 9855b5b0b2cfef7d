"""Double-precision cosine similarity between bounded-size blocks of vectors within a task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from linkloom import settings
from linkloom.llm.arrays import Batches, batched, rebatch_by_group
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize_with_totals

# Number of vectors along one side of a tile, and along the shorter side of one matrix product.
_BAND_NODES = 2048
_BLOCK_NODES = 256

_TILE = ("pivot", "visitor_band", "host_band")
_BATCH_ROWS = 10_000


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
    _, exponents = np.frexp(abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of the same dimension. Zero vectors stay zero."""
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


@dataclass(frozen=True)
class VectorBlock:
    """Vectors of the same dimension, with their node IDs, regions and copy counts."""

    nodes: np.ndarray
    regions: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Self:
        """Build a block from a non-empty batch of ``node, region, copies, vector`` rows."""
        metadata = (rows[name].to_numpy() for name in ("node", "region", "copies"))
        return cls(*metadata, _to_scaled_matrix(rows["vector"]))

    def cosines(self, other: Self) -> np.ndarray:
        """Return the cosine similarity matrix of this block (rows) and ``other`` (columns)."""
        squared_norms = [
            np.einsum("ij,ij->i", block.vectors, block.vectors)
            for block in (self, other)
        ]
        return self.vectors @ other.vectors.T / np.sqrt(np.outer(*squared_norms))

    def links(self, other: Self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs whose similarity meets ``threshold``, excluding self-pairs."""
        return (self.cosines(other) >= threshold) & (self.nodes[:, None] != other.nodes)


BlockComparator = Callable[[VectorBlock, VectorBlock], pa.RecordBatch]


def group_by_dimension(rows: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each ``vector`` dimension with its rows, preserving row order."""
    dimensions = pc.list_value_length(rows["vector"]).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        yield dimension, rows.filter(dimensions == dimension)


def blocks(rows: pa.RecordBatch) -> Iterator[VectorBlock]:
    """Split rows with the same vector dimension into blocks."""
    return (
        VectorBlock.of(rows.slice(i, _BLOCK_NODES))
        for i in range(0, len(rows), _BLOCK_NODES)
    )


def _compare_tiles(batches: Batches, compare: BlockComparator) -> Batches:
    def iter_results() -> Batches:
        for rows, bounds in rebatch_by_group(batches, *_TILE):
            for start, end in pairwise(bounds):
                query_start = end - rows["visits"][start:end].true_count
                if start < query_start:
                    candidates = VectorBlock.of(rows[start:query_start])
                    yield from (
                        compare(queries, candidates)
                        for queries in blocks(rows[query_start:end])
                    )

    return map(
        pa.concat_batches,
        batched(iter_results(), lambda result: len(result) + 1, _BATCH_ROWS),
    )


def compare_in_tiles(
    assignments: DataFrame, nodes: DataFrame, compare: BlockComparator, schema: str
) -> DataFrame:
    """Compare every query node with every candidate node assigned to the same ``pivot``.

    Rows with ``visits`` set are queries (visitors); the rest are candidates (hosts). Both sides
    are hashed into bands, and each pair of bands forms a tile that can run on any task. Only the
    output of ``compare`` is emitted. Pivots with a single candidate are skipped.
    """
    spark = assignments.sparkSession
    is_query = col("visits")
    band_counts = (ceil(count_if(side) / _BAND_NODES) for side in (is_query, ~is_query))
    tile_grids, totals = materialize_with_totals(
        assignments.groupBy("pivot")
        .agg(*band_counts, count_if(~is_query))
        .toDF("pivot", "visitor_bands", "host_bands", "hosts")
        .filter("visitor_bands > 0 AND hosts > 1"),
        pivots=count("*"),
    )
    if not totals["pivots"]:
        return spark.createDataFrame([], schema).limit(0)

    def assign_bands(is_own_side: Column, count_col: str) -> Column:
        hashed_band = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(is_own_side, hashed_band).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    return (
        lookup(
            lookup(assignments, tile_grids, "pivot"),
            nodes,
            "node",
            keys_from=assignments,
        )
        .withColumn("visitor_band", assign_bands(is_query, "visitor_bands"))
        .withColumn("host_band", assign_bands(~is_query, "host_bands"))
        .select(*_TILE, "visits", *nodes.columns)
        .repartition(settings.get_shuffle_partitions(spark), *_TILE)
        .sortWithinPartitions(*_TILE, "visits", "node")
        .mapInArrow(partial(_compare_tiles, compare=compare), schema)
    )
