"""Single points of failure: the pages that lie on every path to another page (its dominators).

A page's dominators are all among its ancestors in a shortest-path tree, and each one also dominates
or equals every predecessor of that page. Each page is therefore repeatedly reparented to the lowest
common ancestor of its predecessors. At convergence, each parent is the immediate dominator. This is
the iterative algorithm of Cooper, Harvey and Kennedy (2001), applied to all pages in parallel.

Most pages have predecessors in two branches of the tree, so only the start vertex dominates them.
One pass over the edges finds those pages, and the iterations run only on branches that still have a
bypass edge (an edge into a page from a vertex other than its parent).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, get, struct

from linkloom.loops import LoopState, fixed_partitions
from linkloom.operators.graph import Graph
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.operators.traversal import click_depth
from linkloom.operators.trees import (
    lowest_common_ancestors,
    describe_tree,
    find_branches,
)
from linkloom.scratch import materialize, materialize_with_totals


def _filter_active_edges(edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Return edges from reachable pages to pages whose ``parent_id`` can still move up the tree."""
    vertex_attrs = tree.select(
        "vertex_id", get("jumps", 0).alias("parent"), "height", "size"
    )
    return (
        lookup_endpoints(edges.select("src", "dst"), vertex_attrs, ends=("dst", "src"))
        .filter("dst_height > 1")
        .selectExpr("src", "dst", "dst_parent AS parent_id", "src_size")
    )


def _lift_dominators(bypass_edges: DataFrame, tree: DataFrame) -> DataFrame:
    """Compute a new candidate dominator (``guard``) for each page with an incoming bypass edge.

    ``feeder`` is the bypass edge source with the largest subtree.
    """
    ancestors = lowest_common_ancestors(
        bypass_edges.selectExpr("dst", "parent_id AS a", "src AS b"), tree
    )
    dominators = ancestors.groupBy("dst").agg(
        F.min(struct("height", "ancestor")).alias("guard")
    )
    predecessor = F.max(struct("src_size", "src"))["src"].alias("feeder")
    return dominators.join(
        bypass_edges.groupBy("dst", "parent_id").agg(predecessor), "dst"
    ).selectExpr(
        "dst AS vertex_id",
        "guard",
        "feeder",
        "guard.ancestor != parent_id AS has_risen",
    )


def _propagate_dominators(dominators: DataFrame) -> DataFrame:
    """Run one pointer-jumping step, adopting the ``feeder``'s dominator if it is nearer the root.

    A second entry point into a pagination chain changes dominators one page at a time. Pointer
    jumping propagates the change along the chain in O(log n) steps.
    """
    predecessors = dominators.selectExpr(
        "vertex_id AS feeder", "guard AS offer", "feeder AS onward"
    )
    return lookup(dominators, predecessors, "feeder", "left").selectExpr(
        "vertex_id",
        "least(guard, offer) AS guard",
        "onward AS feeder",
        "offer < guard AS has_risen",
    )


def _reparent(tree: DataFrame, dominators: DataFrame) -> DataFrame:
    parent = coalesce("guard.ancestor", get("jumps", 0)).alias("parent_id")
    return tree.join(dominators, "vertex_id", "left").select("vertex_id", parent)


def _reparent_cross_branch_pages(parents: DataFrame, links: DataFrame) -> DataFrame:
    """Reparent pages linked from multiple branches to the root, then recompute the branches."""
    root = expr("if(depth = 1, parent_id, NULL)")
    pages = find_branches(parents.filter("depth > 0").withColumn("root", root))
    links_by_dst = lookup(
        links, pages.selectExpr("vertex_id AS src", "branch"), "src"
    ).groupBy("dst")
    cross_branch_flags = links_by_dst.agg(F.min("branch") != F.max("branch")).toDF(
        "vertex_id", "is_free"
    )
    reparented = pages.join(cross_branch_flags, "vertex_id", "left").selectExpr(
        "vertex_id",
        "if(is_free, root, parent_id) AS parent_id",
        "if(is_free OR vertex_id = branch, root, NULL) AS root",
    )
    return find_branches(materialize(reparented))


def _find_active_branches(
    pages: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the branches that may still change and the edges into pages below their top vertex.

    A cross-branch edge has the same effect as an edge from the root, so it is rewritten as one.
    """
    descendants = pages.filter("vertex_id != branch").withColumnRenamed(
        "vertex_id", "dst"
    )
    in_edges = materialize(lookup(links, descendants, "dst"))
    edges = materialize(
        lookup(
            in_edges, pages.selectExpr("vertex_id AS src", "branch AS origin"), "src"
        )
        .selectExpr(
            "if(origin = branch, src, root) AS src", "dst", "parent_id", "branch"
        )
        .distinct()
    )
    branches = materialize(edges.filter("src != parent_id").select("branch").distinct())
    return branches, lookup(edges, branches, "branch", "left_semi").select("src", "dst")


def _find_immediate_dominators(parents: DataFrame, links: DataFrame) -> DataFrame:
    """Iteratively reparent pages until each ``parent_id`` is the page's immediate dominator."""
    parents = materialize(parents)
    links, totals = materialize_with_totals(links, edges=count("*"))
    tree = LoopState(parents)
    edges = LoopState(links)
    dominators = LoopState(parents)
    changed_count = count_if("has_risen")
    with fixed_partitions(links.sparkSession, totals["edges"]):
        while True:
            tree.advance(describe_tree(tree.frame))
            edges.advance(_filter_active_edges(edges.frame, tree.frame))
            bypass_edges = edges.frame.filter("src != parent_id")
            dominators.advance(
                _lift_dominators(bypass_edges, tree.frame), risen=changed_count
            )
            if not dominators.totals["risen"]:
                return tree.frame.selectExpr("vertex_id", "get(jumps, 0) AS parent_id")
            while dominators.totals["risen"]:
                dominators.advance(
                    _propagate_dominators(dominators.frame), risen=changed_count
                )
            tree.advance(_reparent(tree.frame, dominators.frame))


def gateway_pages(graph: Graph, start: DataFrame) -> DataFrame:
    """Return ``vertex_id, gateway_id, cut_off_pages`` for every vertex reachable from ``start``.

    ``start`` holds a single vertex. The gateway is the immediate dominator: the nearest other
    vertex on all paths from the start, or null for the start itself. ``cut_off_pages`` counts the
    vertices that would be unreachable without this one. Duplicate edges and self-loops have no
    effect. The result is empty if the start vertex is not in the graph.
    """
    parents, totals = materialize_with_totals(
        click_depth(graph, start).filter(col("depth").isNotNull()), pages=count("*")
    )
    links = graph.links.filter("src != dst").select("src", "dst")
    columns = ["vertex_id", "parent_id"]
    pages = _reparent_cross_branch_pages(parents, links)
    branches, edges = _find_active_branches(pages, links)
    active = lookup(pages, branches, "branch", "left_semi").select(columns)
    converged = lookup(pages, branches, "branch", "left_anti").select(columns)
    resolved = _find_immediate_dominators(
        active.union(parents.filter("depth = 0").select(columns)), edges
    )
    dominator_tree = materialize(converged.union(resolved))
    with fixed_partitions(graph.spark, totals["pages"]):
        return materialize(
            describe_tree(dominator_tree).selectExpr(
                "vertex_id", "get(jumps, 0) AS gateway_id", "size - 1 AS cut_off_pages"
            )
        )
