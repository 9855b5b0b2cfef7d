"""Approximate aggregations using mergeable sketches, whose size is independent of key skew."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    explode,
    expr,
    first,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    spark_partition_id,
)

from linkloom.functions import urls
from linkloom.functions.columns import explode_rows
from linkloom.loops import iterate_with_checkpoints
from linkloom.operators.graph import Graph
from linkloom.operators.routing import routed
from linkloom.operators.score_reports import METRICS

# A HyperLogLog sketch with 2^k registers has a standard error of 1.04 / sqrt(2^k).
HOST_SKETCH_BITS = 14
SUPPORTER_SKETCH_BITS = 9

# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def host_counts(links: DataFrame) -> DataFrame:
    """Aggregate link counts per target ``host``.

    ``anchor_count`` is exact; ``target_urls`` and ``linking_pages`` have about 1% error.
    """

    def approx_distinct(column: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, HOST_SKETCH_BITS))

    return links.groupBy(urls.host("dst_url").alias("host")).agg(
        F.count("*").alias("anchor_count"),
        approx_distinct("dst_url").alias("target_urls"),
        approx_distinct("src_url").alias("linking_pages"),
    )


def score_quantiles(
    scores: DataFrame, permilles: Sequence[int], relative_error: float = 5e-5
) -> DataFrame:
    """Compute the approximate quantile for each ``metric`` and ``permille``.

    Each ``score`` is a value from the input whose rank is accurate to ``relative_error``.
    """
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = partial(
        percentile_approx,
        percentage=probabilities,
        accuracy=math.ceil(1 / relative_error),
    )
    metric_rows = (
        {"metric": lit(name), "scores": quantiles(f"{name}_score")} for name in METRICS
    )
    quantile_rows = explode(map_from_arrays(lit(list(permilles)), "scores"))
    return scores.agg(explode_rows(*metric_rows)).select(
        "metric", quantile_rows.alias("permille", "score")
    )


def hot_targets(links: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every ``dst`` with at least ``min_share`` of the links.

    False positives are possible, but none has less than half that share. A single pass builds a
    frequent-items sketch whose ``in_degree`` error is below ``min_share / 4`` of ``total_edges``,
    without shuffling by target.
    """
    # The sketch's error is at most 3.5 / (the number of items it tracks).
    max_items_tracked = math.ceil(15 / min_share)
    top_n = math.ceil(2 / min_share)
    frequent_items_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_n})"
    return (
        links.dropna(subset=["src", "dst"])
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(dst, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Unlike a global aggregate, this yields no row on empty input, so no sketch is read.
        .groupBy(lit(True))
        .agg(
            expr(frequent_items_expr).alias("frequent"), F.sum("n").alias("total_edges")
        )
        .select(inline("frequent").alias("dst", "in_degree"), "total_edges")
        .filter(col("in_degree") >= col("total_edges") * min_share * 0.75)
    )


def supporter_counts(graph: Graph, max_distance: int) -> DataFrame:
    """Estimate ``supporters``: how many vertices reach each vertex within each ``distance``.

    A vertex counts as its own supporter. Each vertex holds a sketch of its supporters and merges
    in its in-neighbors' sketches once per hop (HyperANF; Boldi, Rosa and Vigna, 2011).
    """
    empty_counts = array().cast("array<bigint>").alias("counts")
    initial_sketch = hll_sketch_agg("vertex_id", SUPPORTER_SKETCH_BITS).alias("sketch")

    def merge_neighbor_sketches(state: DataFrame) -> DataFrame:
        messages = router.send(state.drop("counts")).selectExpr(
            "dst AS vertex_id", "sketch"
        )
        merged = (
            state.unionByName(messages, allowMissingColumns=True)
            .groupBy("vertex_id")
            .agg(
                hll_union_agg("sketch").alias("sketch"),
                first("counts", True).alias("counts"),
            )
        )
        count = greatest(hll_sketch_estimate("sketch"), array_max("counts"))
        return merged.withColumn("counts", array_append("counts", count))

    with routed(graph.simple_edges(), keys_from=graph.edges()) as router:
        initial_state = (
            graph.vertices().groupBy("vertex_id").agg(initial_sketch, empty_counts)
        )
        state = iterate_with_checkpoints(
            initial_state, merge_neighbor_sketches, max_distance, store_every=1
        )
    counts = state.select(
        "vertex_id", posexplode("counts").alias("distance", "supporters")
    )
    return counts.withColumn("distance", col("distance") + 1)
