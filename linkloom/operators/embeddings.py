"""Page embeddings from the link graph using random projection (based on Chen et al., CIKM 2019).

Each page is initialized with a vector of random signs derived from its id. At each step, a page
distributes its vector evenly among itself and its neighbors, so pages with similar neighborhoods
get similar embeddings, and a high-degree page such as a menu contributes little to each neighbor.
There is no central model, and the cost is linear in the number of links.
"""

import sys
from functools import partial, reduce

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from linkloom.operators.blocks import Block, blocked
from linkloom.operators.graph import Graph, add_reverse_edges
from linkloom.operators.routing import with_self_loops
from linkloom.scratch import checkpoint, materialize, materialize_with_totals

DIMENSIONS = 32

# Fewer steps do not reach related pages; many more over-smooth the embeddings.
STEPS = 6

# Axes are independent, so they are processed in batches to limit the messages held on disk.
_AXES_PER_PASS = 4


def _send_axis_values(axes: range, block: Block, is_first: bool = False) -> None:
    degree = block.column("degree").to_numpy()
    for axis in axes:
        values = (
            block.column(f"x{axis}").to_numpy() if is_first else block.receive(axis)
        )
        block.send(values / degree, axis)


def _store_axis_values(axes: range, block: Block) -> None:
    for axis in axes:
        block.keep("axis", axis, value=block.receive(axis))


def _assemble_vectors(block: Block) -> None:
    axis_values = {
        f"x{axis}": block.kept("axis", axis)[0] for axis in block.parts("axis")
    }
    block.keep("vectors", vertex_id=block.column("vertex_id"), **axis_values)


def _normalize_embeddings(vectors: DataFrame, axes: list[str]) -> DataFrame:
    norm_expr = f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)}) AS length"
    embedding_expr = (
        f"array({', '.join(f'float({axis} / length)' for axis in axes)}) AS embedding"
    )
    vectors = vectors.selectExpr(
        "vertex_id", *(f"double({axis}) AS {axis}" for axis in axes)
    )
    return vectors.selectExpr("*", norm_expr).selectExpr("vertex_id", embedding_expr)


def page_embeddings(
    graph: Graph, dimensions: int = DIMENSIONS, steps: int = STEPS
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` per vertex, so dot products give cosine similarity."""
    axes = [f"x{axis}" for axis in range(dimensions)]
    signs = (
        f"tinyint(sign(xxhash64(vertex_id, '{axis}') | 1)) AS {axis}" for axis in axes
    )
    edges = materialize(
        with_self_loops(add_reverse_edges(graph.neighbor_pairs()), graph.vertices())
    )
    degrees, totals = materialize_with_totals(
        edges.groupBy("src").count().toDF("vertex_id", "degree"), degree=avg("degree")
    )
    initial_vectors = degrees.selectExpr("*", *signs)
    if steps < 1:
        return _normalize_embeddings(initial_vectors, axes)
    # In a sparse graph, block size is dominated by the output vectors rather than the edges.
    load_factor = dimensions / _AXES_PER_PASS / (totals["degree"] or 1)
    with blocked(edges, initial_vectors, load=load_factor) as blocks:
        outputs = []
        for offset in range(0, dimensions, _AXES_PER_PASS):
            axis_batch = range(dimensions)[offset : offset + _AXES_PER_PASS]
            messages = blocks.start(
                partial(_send_axis_values, axis_batch, is_first=True)
            )
            for _ in range(steps - 1):
                messages = blocks.step(messages, partial(_send_axis_values, axis_batch))
            outputs.append(
                checkpoint(
                    blocks.step(messages, partial(_store_axis_values, axis_batch))
                ).frame
            )
        assembled = checkpoint(
            blocks.step(reduce(DataFrame.union, outputs), _assemble_vectors)
        ).frame
    vectors = blocks.rows(
        assembled, "vectors", ", ".join(f"{axis} double" for axis in axes)
    )
    return _normalize_embeddings(vectors, axes)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
