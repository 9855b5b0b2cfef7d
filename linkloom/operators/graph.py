"""The link graph and its basic vertex, edge and degree views."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    some,
    when,
)

from linkloom.functions.columns import explode_rows
from linkloom.scratch import materialize


def explode_endpoints(pairs: DataFrame, **values: tuple[Column, Column]) -> DataFrame:
    """Explode each pair into one ``vertex_id`` row per non-null endpoint.

    Each ``name=(src_value, dst_value)`` argument adds a column.
    """
    endpoint_rows = (
        {
            "vertex_id": col(endpoint),
            **{name: value[i] for name, value in values.items()},
        }
        for i, endpoint in enumerate(("src", "dst"))
    )
    return pairs.select(explode_rows(*endpoint_rows)).filter(
        col("vertex_id").isNotNull()
    )


def add_reverse_edges(pairs: DataFrame, **values: tuple[Column, Column]) -> DataFrame:
    """Return each ``src, dst`` pair and its reverse, with ``name=(forward, backward)`` values."""
    endpoints = explode_endpoints(pairs, dst=(col("dst"), col("src")), **values)
    return endpoints.withColumnRenamed("vertex_id", "src")


@dataclass(frozen=True)
class Graph:
    """A directed multigraph backed by a single ``src, dst, weight`` DataFrame.

    A row with both endpoints represents ``weight`` parallel edges; duplicate pairs and self-loops
    are allowed and counted. A row with one null endpoint only declares a vertex. Ids may be of any
    type.
    """

    links: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame, weight: str | None = None) -> Self:
        """Build a graph from ``src, dst`` rows, weighted by the ``weight`` column or else by 1."""
        edge_weight = lit(1) if weight is None else col(weight)
        return cls(links.select("src", "dst", edge_weight.alias("weight")))

    @classmethod
    def from_lists(cls, adjacency_lists: DataFrame) -> Self:
        """Build a graph from adjacency lists: a ``vertex_id`` and its ``neighbors`` array."""
        target = explode_outer("neighbors").alias("dst")
        return cls.from_links(
            adjacency_lists.select(col("vertex_id").alias("src"), target)
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.links.sparkSession

    def stored(self) -> Self:
        """Return a materialized copy of the graph that can be reused without recomputation."""
        return type(self)(materialize(self.links))

    def with_vertices(self, vertices: DataFrame) -> Self:
        """Add the ``vertex_id`` values in ``vertices``, whether or not they have edges."""
        vertex_rows = vertices.select(col("vertex_id").alias("src"))
        return type(self)(self.links.unionByName(vertex_rows, allowMissingColumns=True))

    def reversed(self) -> Self:
        """Return the graph with every edge reversed."""
        return type(self)(
            self.links.select("dst", "src", "weight").toDF("src", "dst", "weight")
        )

    def merged(self) -> Self:
        """Return the graph with one row per ``src, dst`` pair, summing the weights."""
        return type(self)(
            self.links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )

    def vertices(self) -> DataFrame:
        """Return the distinct ``vertex_id`` values."""
        return explode_endpoints(self.links).distinct()

    def edges(self) -> DataFrame:
        """Return the rows where both endpoints are non-null."""
        return self.links.filter(_is_edge())

    def merged_edges(self) -> DataFrame:
        """Return one row per linked pair, whose ``weight`` counts its parallel edges."""
        return self.merged().edges()

    def single_edges(self) -> DataFrame:
        """Explode each weighted edge into ``weight`` separate ``src, dst`` rows."""
        repeated_dst = explode(array_repeat("dst", col("weight").cast("int")))
        return self.edges().select("src", repeated_dst.alias("dst"))

    def simple_edges(self) -> DataFrame:
        """Return the distinct ``src, dst`` pairs, excluding self-loops."""
        return (
            self.links.filter(col("src") != col("dst")).select("src", "dst").distinct()
        )

    def neighbor_pairs(self) -> DataFrame:
        """Return undirected edges as ``src < dst`` pairs; ``is_mutual`` flags reciprocal links."""
        is_ascending = col("src") < col("dst")
        return (
            self.links.filter(col("src") != col("dst"))
            .groupBy(least("src", "dst"), greatest("src", "dst"))
            .agg(some(is_ascending) & some(~is_ascending))
            .toDF("src", "dst", "is_mutual")
        )

    def degrees(self) -> DataFrame:
        """Return every vertex with its ``out_degree`` and ``in_degree``."""
        weight = when(_is_edge(), col("weight")).otherwise(0)
        zero = lit(0)
        return _sum_by_endpoint(
            self.links, out_degree=(weight, zero), in_degree=(zero, weight)
        )


def _is_edge() -> Column:
    return col("src").isNotNull() & col("dst").isNotNull()


def _sum_by_endpoint(pairs: DataFrame, **values: tuple[Column, Column]) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in values)
    return explode_endpoints(pairs, **values).groupBy("vertex_id").agg(*sums)


def degree_profile(graph: Graph) -> DataFrame:
    """Return every vertex with its degrees, ``distinct_targets`` and ``distinct_sources``."""
    weight = when(_is_edge(), col("weight")).otherwise(0)
    edge_indicator = _is_edge().cast("int")
    zero = lit(0)
    return _sum_by_endpoint(
        graph.merged().links,
        out_degree=(weight, zero),
        in_degree=(zero, weight),
        distinct_targets=(edge_indicator, zero),
        distinct_sources=(zero, edge_indicator),
    )


def dangling_vertices(graph: Graph) -> DataFrame:
    """Return vertices with zero in- or out-degree; ``kind`` is dead_end, orphan or isolated."""
    has_out = col("out_degree") > 0
    has_in = col("in_degree") > 0
    kind = when(has_in, "dead_end").when(has_out, "orphan").otherwise("isolated")
    return (
        graph.degrees()
        .filter(~(has_out & has_in))
        .select("vertex_id", kind.alias("kind"))
    )


def first_seen(link_edges: DataFrame) -> DataFrame:
    """Return the earliest ``seen_at`` per ``src, dst``, ignoring self-loops and null timestamps."""
    dated_edges = link_edges.filter(
        (col("src") != col("dst")) & col("seen_at").isNotNull()
    )
    return dated_edges.groupBy("src", "dst").agg(F.min("seen_at").alias("seen_at"))
