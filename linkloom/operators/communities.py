"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Vertices move to the neighboring community with the largest modularity gain. After a few sweeps,
each community is contracted into one vertex, and the process repeats while modularity improves.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from linkloom import settings
from linkloom.functions.columns import total
from linkloom.loops import LoopState
from linkloom.operators.components import assign_group_ids
from linkloom.operators.contraction import compose_merges
from linkloom.operators.graph import Graph, add_reverse_edges
from linkloom.operators.routing import EdgeRouter, routed
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize, materialize_with_totals


class _Sweep(NamedTuple):
    movers: str
    only_to_larger: bool


# If all vertices moved freely at once, pairs would just swap communities. The first two sweeps each
# update half of the vertices; the rest update all, but only allow moves to a larger community.
_SWEEPS = (
    _Sweep(movers="xxhash64(dst) < 0", only_to_larger=False),
    _Sweep(movers="xxhash64(dst) >= 0", only_to_larger=False),
    _Sweep(movers="true", only_to_larger=True),
    _Sweep(movers="true", only_to_larger=True),
)

MIN_GAIN = 0.01


def _compute_weighted_degrees(edges: DataFrame) -> tuple[DataFrame, int, float]:
    """Return each vertex's ``degree``, their sum, and the modularity of singleton communities."""
    self_loop_weight = total(when(col("src") == col("dst"), col("weight")))
    vertices, sums = materialize_with_totals(
        edges.groupBy("src")
        .agg(F.sum("weight"), self_loop_weight)
        .toDF("vertex_id", "degree", "inner"),
        volume=total("degree"),
        inner=total("inner"),
        squares=total(col("degree") ** 2),
    )
    volume = max(sums["volume"], 1)
    return (
        vertices.drop("inner"),
        volume,
        sums["inner"] / volume - sums["squares"] / volume**2,
    )


def _choose_labels(
    router: EdgeRouter, members: DataFrame, volume: int, sweep: _Sweep
) -> DataFrame:
    """Assign each vertex active in the sweep the best of its own and its neighbors' communities."""
    label_volumes = members.groupBy("label").agg(expr("sum(degree) AS label_volume"))
    gain = (
        f"weight - dst_degree * ((label_volume - if(is_own, dst_degree, 0)) / {volume})"
    )
    best = f"max_by(struct(label_volume, label), struct({gain}, is_own, label))"
    if sweep.only_to_larger:
        best = f"greatest({best}, max_by(struct(label_volume, label), is_own))"
    messages = router.send(lookup(members, label_volumes, "label"))
    messages = messages.filter(f"src = dst OR {sweep.movers}").selectExpr(
        "dst", "dst_degree", "label", "label_volume", "weight", "src = dst AS is_own"
    )

    def select_best(candidates: DataFrame) -> DataFrame:
        return (
            candidates.groupBy("dst", "dst_degree", "label", "label_volume")
            .agg(expr("sum(weight) AS weight"), expr("some(is_own) AS is_own"))
            .groupBy("dst")
            .agg(F.max("dst_degree"), expr(f"{best}.label"))
            .toDF("vertex_id", "degree", "label")
        )

    # Map-side aggregation only pays off for hubs; the other vertices need just one shuffle.
    is_hub = col("dst_degree") > settings.get_rows_per_task(members.sparkSession)
    return select_best(messages.filter(~is_hub).repartition("dst")).union(
        select_best(messages.filter(is_hub))
    )


def _move_vertices(edges: DataFrame, vertices: DataFrame, volume: int) -> DataFrame:
    # Add zero-weight self-loops so that each vertex also receives its own community label.
    self_loops = vertices.selectExpr(
        "vertex_id AS src", "vertex_id AS dst", "0 AS weight"
    )
    links = edges.filter("src != dst").unionByName(self_loops)
    state = LoopState(vertices.withColumn("label", col("vertex_id")))
    with_degrees = lookup(links, vertices.toDF("dst", "dst_degree"), "dst")
    with routed(with_degrees, keys_from=links) as router:
        for sweep in _SWEEPS:
            state.advance(_choose_labels(router, state.frame, volume, sweep))
    return materialize(state.frame.select("vertex_id", "label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate edges by community. They are symmetric, so compute one direction and mirror it."""
    community_edges = lookup_endpoints(edges.filter("src <= dst"), labels).selectExpr(
        "least(src_label, dst_label) AS src",
        "greatest(src_label, dst_label) AS dst",
        "if(src != dst AND src_label = dst_label, 2, 1) * weight AS weight",
    )
    contracted = Graph(community_edges).merged().stored()
    return contracted.links.union(contracted.reversed().links.filter("src != dst"))


def detect_communities(graph: Graph, min_gain: float = MIN_GAIN) -> DataFrame:
    """Return each vertex's ``community_id`` and ``community_size``, ignoring edge direction."""
    edges = add_reverse_edges(materialize(graph.neighbor_pairs())).withColumn(
        "weight", lit(1)
    )
    vertices, volume, modularity = _compute_weighted_degrees(edges)
    merges = []
    while True:
        labels = _move_vertices(edges, vertices, volume)
        edges = _contract_edges(edges, labels)
        vertices, _, new_modularity = _compute_weighted_degrees(edges)
        gain = new_modularity - modularity
        modularity = new_modularity
        if gain > 0 or not merges:
            merges.append(labels)
        if gain <= min_gain:
            return assign_group_ids(
                graph.vertices(), compose_merges(merges), "community"
            )
