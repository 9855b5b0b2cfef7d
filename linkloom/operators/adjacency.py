"""Adjacency lists in the text format used by graph and state files.

Lists are used only for file I/O. All computations operate on edge rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    octet_length,
    sort_array,
    struct,
)

from linkloom import settings
from linkloom.operators.graph import Graph
from linkloom.operators.ordering import number_edges
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize, materialize_with_totals

# Sentinel that represents an empty list in the files.
EMPTY_LIST = "HANG"

# Spark's size limit for a single value.
MAX_LIST_BYTES = 2**31 - 1024


def _format_neighbor_lists(edges: DataFrame, *group_cols: Column | str) -> DataFrame:
    neighbor_ids = sort_array(collect_list("dst")).cast("array<string>")
    return edges.groupBy(*group_cols).agg(
        array_join(neighbor_ids, " ").alias("neighbors"), count("*").alias("degree")
    )


def _format_long_lists(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Sort and format the lists in chunks across many tasks, then concatenate the chunks."""
    numbered_edges, slot_ranges = number_edges(edges, ["dst"])
    chunk_index = floor((col("slot") - col("first_slot")) / chunk_size).alias("piece")
    chunks = materialize(
        _format_neighbor_lists(
            lookup(numbered_edges, slot_ranges, "src"), "src", chunk_index
        )
    )
    sizes = chunks.groupBy("src").agg(
        F.sum(octet_length("neighbors") + 1).alias("bytes")
    )
    if oversized := sizes.filter(col("bytes") > MAX_LIST_BYTES).first():
        raise ValueError(
            f"The list of vertex {oversized.src} has {oversized.bytes} bytes; no row holds that."
        )
    sorted_chunks = sort_array(collect_list(struct("piece", "neighbors")))["neighbors"]
    return chunks.groupBy("src").agg(
        array_join(sorted_chunks, " ").alias("neighbors"),
        F.sum("degree").alias("degree"),
    )


class AdjacencyLists:
    """A graph's outgoing and incoming adjacency lists, sharing a single degree computation.

    Each has one row per vertex with its ``neighbors`` (ascending, space-separated) and ``degree``.
    Duplicates are preserved and lists are never truncated; a list over 2 GB raises an error.
    """

    def __init__(self, graph: Graph):
        self._graph = graph
        self._degrees, self._longest = materialize_with_totals(
            graph.degrees(),
            out_degree=F.max("out_degree"),
            in_degree=F.max("in_degree"),
        )

    def targets(self) -> DataFrame:
        """Return the out-neighbors of each vertex."""
        return self._lists(self._graph, "out_degree")

    def sources(self) -> DataFrame:
        """Return the in-neighbors of each vertex."""
        return self._lists(self._graph.reversed(), "in_degree")

    def _lists(self, graph: Graph, degree: str) -> DataFrame:
        edges = graph.single_edges()
        chunk_size = settings.get_rows_per_task(graph.spark)
        vertices = self._degrees.withColumnRenamed("vertex_id", "src")
        if (self._longest[degree] or 0) > chunk_size:
            skewed_keys = materialize(
                vertices.filter(col(degree) > chunk_size).select("src")
            )
            lists = _format_neighbor_lists(
                lookup(edges, skewed_keys, "src", "left_anti"), "src"
            ).unionByName(
                _format_long_lists(
                    lookup(edges, skewed_keys, "src", "left_semi"), chunk_size
                )
            )
        else:
            lists = _format_neighbor_lists(edges, "src")
        return (
            vertices.join(lists, "src", "left")
            .selectExpr("src AS vertex_id", "neighbors", "degree")
            .fillna({"neighbors": EMPTY_LIST, "degree": 0})
        )
