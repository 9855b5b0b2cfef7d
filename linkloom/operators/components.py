"""Weakly and strongly connected components."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    every,
    expr,
    lit,
    xxhash64,
)

from linkloom.loops import LoopState, chain_steps
from linkloom.operators.contraction import (
    ShrinkingEdgeTable,
    compose_merges,
    contract_neighbors,
)
from linkloom.operators.graph import Graph, explode_endpoints, add_reverse_edges
from linkloom.operators.routing import EdgeRouter, routed, with_self_loops
from linkloom.operators.shortcuts import Shortcuts
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.operators.traversal import bidirectional_reachability
from linkloom.scratch import materialize, materialize_with_totals

_LABELS = ("ancestor", "descendant")
_STEPS_PER_PHASE = 8

# Trimming repeats as long as a pass removes at least this fraction of the edges.
_MIN_TRIM_FRACTION = 0.25


def assign_group_ids(vertices: DataFrame, labels: DataFrame, prefix: str) -> DataFrame:
    """Assign each vertex ``<prefix>_id``, the minimum id with its label, and ``<prefix>_size``.

    An unlabeled vertex forms a singleton group.
    """
    groups = labels.groupBy("label").agg(
        F.min("vertex_id").alias("id"), count("*").alias("size")
    )
    return vertices.join(lookup(labels, groups, "label"), "vertex_id", "left").select(
        "vertex_id",
        coalesce("id", "vertex_id").alias(f"{prefix}_id"),
        coalesce("size", lit(1)).alias(f"{prefix}_size"),
    )


def weak_components(graph: Graph) -> DataFrame:
    """Return each vertex's ``component_id`` and ``component_size``, ignoring edge direction."""
    labels = compose_merges(contract_neighbors(graph.neighbor_pairs()))
    return assign_group_ids(graph.vertices(), labels, "component")


def _trim(edges: ShrinkingEdgeTable) -> None:
    """Drop vertices that lack an incoming or an outgoing edge, as they cannot be on a cycle."""
    while previous_count := edges.count:
        with edges.sized_pass():
            endpoints = explode_endpoints(edges.frame, leaves=(lit(True), lit(False)))
            has_both = expr("some(leaves) AND some(NOT leaves) AS has_both")
            internal_vertices = (
                endpoints.groupBy("vertex_id")
                .agg(has_both)
                .filter("has_both")
                .drop("has_both")
            )
            edges.replace(lookup_endpoints(edges.frame, internal_vertices, "left_semi"))
        if previous_count - edges.count < _MIN_TRIM_FRACTION * previous_count:
            return


def _propagate_labels(router: EdgeRouter, labels: DataFrame) -> DataFrame:
    """Propagate ``changed`` labels by one hop: ancestors forward, descendants backward."""
    new_labels = (
        "min(if(is_forward IS FALSE, NULL, ancestor))",
        "min(if(is_forward IS TRUE, NULL, descendant))",
    )
    old_labels = (f"min(if(src = dst, {name}, NULL))" for name in _LABELS)
    changed = " OR ".join(f"{new} < {old}" for new, old in zip(new_labels, old_labels))
    messages = router.send(labels).filter("src = dst OR changed").groupBy("dst")
    return messages.agg(*map(expr, (*new_labels, changed))).toDF(
        "vertex_id", *_LABELS, "changed"
    )


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return each vertex's minimum ``ancestor`` and minimum ``descendant``, including itself."""
    vertices = materialize(explode_endpoints(edges).distinct())
    initial_labels = (f"vertex_id AS {name}" for name in _LABELS)
    state = LoopState(
        vertices.selectExpr("vertex_id", *initial_labels, "true AS changed")
    )
    shortcuts = Shortcuts(edges.withColumn("search", lit(0)))
    while True:
        bidirectional = add_reverse_edges(
            shortcuts.paths, is_forward=(lit(True), lit(False))
        )
        with routed(with_self_loops(bidirectional, vertices)) as router:
            labels = chain_steps(
                state.frame, partial(_propagate_labels, router), _STEPS_PER_PHASE
            )
            state.advance(labels, changed=count_if("changed"))
        if not state.totals["changed"]:
            return materialize(state.frame.drop("changed"))
        shortcuts.extend()


def _giant_component(edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, label`` for the SCC of the vertex with the largest in * out degree.

    In a web graph this SCC contains most edges, and two searches traverse each of them only once.
    """
    degree_product = col("in_degree").cast("double") * col("out_degree")
    pivot = (
        Graph.from_links(edges)
        .degrees()
        .orderBy(degree_product.desc(), "vertex_id")
        .limit(1)
    )
    pivot, totals = materialize_with_totals(pivot, label=F.max(xxhash64("vertex_id")))
    members = bidirectional_reachability(edges, pivot).filter("from_start AND to_start")
    return members.select("vertex_id", lit(totals["label"]).alias("label"))


def _compute_scc_labels(simple_edges: DataFrame) -> DataFrame:
    """Return ``vertex_id, label`` for at least every vertex on a cycle, with one label per SCC.

    A vertex whose minimum ancestor is also its minimum descendant belongs to that ancestor's SCC.
    The endpoints of an edge on a cycle match on both labels, so all other edges are dropped and
    the process repeats on the remaining subgraphs.
    """
    # Hashing a 64-bit id is collision-free, and the random order keeps the subgraphs balanced.
    edges = ShrinkingEdgeTable(
        simple_edges.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    )
    resolved_labels = [simple_edges.limit(0).toDF("hash", "label")]
    _trim(edges)
    while edges.count:
        labels = _min_reachable_labels(edges.frame)
        resolved_labels.append(
            labels.filter("ancestor = descendant").select("vertex_id", "ancestor")
        )
        unresolved_edges = lookup_endpoints(
            edges.frame, labels.filter("ancestor != descendant")
        )
        labels_match = "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
        edges.replace(unresolved_edges.filter(labels_match))
        _trim(edges)
    hashes = simple_edges.selectExpr(
        "src AS vertex_id", "xxhash64(src) AS hash"
    ).distinct()
    return materialize(
        hashes.join(reduce(DataFrame.union, resolved_labels), "hash").drop("hash")
    )


def strong_components(graph: Graph) -> DataFrame:
    """Return the ``component_id`` and ``component_size`` of each vertex's strong component (SCC).

    ``is_trap`` marks components with an internal edge and no outgoing edge. Mutually linked pages
    are contracted first, which collapses every previous/next chain. The giant component is then
    removed, and the remainder is trimmed and labeled (Slota et al., 2014).
    """
    mutual_labels = compose_merges(
        contract_neighbors(graph.neighbor_pairs().filter("is_mutual"))
    )
    merged = graph.vertices().join(mutual_labels, "vertex_id", "left")
    merged = materialize(merged.withColumn("label", coalesce("label", "vertex_id")))
    contracted_edges = lookup_endpoints(graph.edges(), merged).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    edges = ShrinkingEdgeTable(contracted_edges.filter("src != dst").distinct())
    _trim(edges)
    giant_scc = _giant_component(edges.frame)
    remaining_edges = materialize(lookup_endpoints(edges.frame, giant_scc, "left_anti"))
    labels = compose_merges(
        [merged, giant_scc.unionByName(_compute_scc_labels(remaining_edges))]
    )
    members = materialize(assign_group_ids(graph.vertices(), labels, "component"))
    traps = materialize(
        lookup_endpoints(
            graph.edges(), members.selectExpr("vertex_id", "component_id AS component")
        )
        .groupBy(col("src_component").alias("component_id"))
        .agg(every(col("src_component") == col("dst_component")).alias("is_trap"))
        .filter("is_trap")
    )
    flagged = lookup(members, traps, "component_id", "left").fillna({"is_trap": False})
    return flagged.select(*members.columns, "is_trap")
