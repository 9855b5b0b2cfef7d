"""Reciprocal link and triangle counts, common indicators of link exchanges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    try_divide,
    when,
)

from linkloom.functions.columns import with_computed_once
from linkloom.operators.graph import Graph, explode_endpoints
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize


def _triangle_counts(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Count triangles per vertex, enumerating each triangle once from its lowest-degree vertex.

    Edges are oriented from lower to higher degree. This bounds each adjacency list at sqrt(2 E)
    entries, and leaves the list empty for the homepage despite its millions of neighbors.
    """
    is_src_lower = expr("src_degree <= dst_degree")
    low_vertex = when(is_src_lower, col("src")).otherwise(col("dst")).alias("low")
    high_vertex = when(is_src_lower, col("dst")).otherwise(col("src"))
    adjacency = materialize(
        lookup_endpoints(pairs, degrees)
        .groupBy(low_vertex)
        .agg(collect_list(high_vertex).alias("above_low"))
    )
    oriented_edges = adjacency.withColumn("middle", explode("above_low"))
    candidates = lookup(
        oriented_edges, adjacency.toDF("middle", "above_middle"), "middle"
    )
    candidates = with_computed_once(
        candidates, highs=array_intersect("above_low", "above_middle")
    )
    # The low and middle vertices belong to all of an edge's triangles, each high vertex to one.
    triangle_vertices = candidates.filter("size(highs) > 0").selectExpr(
        "size(highs) AS triangles",
        "posexplode(array(low, middle) || highs) AS (place, vertex_id)",
    )
    return triangle_vertices.groupBy("vertex_id").agg(
        expr("sum(if(place < 2, triangles, 1)) AS triangle_count")
    )


def link_exchange_signals(graph: Graph) -> DataFrame:
    """Compute exact ``neighbor_count, mutual_count, triangle_count, clustering`` per vertex."""
    pairs = materialize(graph.neighbor_pairs())
    is_mutual = col("is_mutual")
    counts = materialize(
        explode_endpoints(pairs, is_mutual=(is_mutual, is_mutual))
        .groupBy("vertex_id")
        .agg(
            count("*").alias("neighbor_count"),
            count_if(is_mutual).alias("mutual_count"),
        )
    )
    triangles = _triangle_counts(
        pairs, counts.selectExpr("vertex_id", "neighbor_count AS degree")
    )
    degree = col("neighbor_count").cast("double")
    return (
        graph.vertices()
        .join(counts, "vertex_id", "left")
        .join(triangles, "vertex_id", "left")
        .fillna(0, ["neighbor_count", "mutual_count", "triangle_count"])
        .withColumn(
            "clustering", try_divide("triangle_count", degree * (degree - 1) / 2)
        )
    )
