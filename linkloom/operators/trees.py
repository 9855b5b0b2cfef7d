"""Vertex depths, subtree sizes and lowest common ancestors in a rooted tree, by pointer doubling.

For each operation, the number of iterations and the row width are logarithmic in the height of
the tree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    call_function,
    col,
    count_if,
    first,
    get,
    greatest,
    isnull,
    length,
    lit,
    size,
    when,
)

from linkloom.functions.columns import explode_rows
from linkloom.loops import LoopState
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize_with_totals


def _extend_jump_pointers(tree: DataFrame, num_jumps: int) -> DataFrame:
    """For vertices with ``num_jumps`` jump pointers, add the ancestor twice as far up, if any."""
    is_active = size("jumps") == num_jumps
    last_jump = get("jumps", num_jumps - 1)
    ancestor_jumps = tree.select("vertex_id", last_jump, "height").toDF(
        "via", "beyond", "rest"
    )
    extended = lookup(
        tree.filter(is_active).withColumn("via", last_jump), ancestor_jumps, "via"
    ).select(
        "vertex_id",
        array_compact(array_append("jumps", col("beyond"))).alias("jumps"),
        (col("height") + col("rest")).alias("height"),
    )
    return tree.filter(~is_active).unionByName(extended)


def _propagate_subtree_sizes(tree: DataFrame, jump_index: int) -> DataFrame:
    """Extend partial subtree sizes covering ``2 ** jump_index`` levels to cover twice as many."""
    targets = explode_rows(
        {"vertex_id": col("vertex_id"), "jumps": col("jumps"), "height": col("height")},
        {
            "vertex_id": get("jumps", jump_index),
            "jumps": lit(None),
            "height": lit(None),
        },
    )
    vertex_attrs = (
        first(name, ignorenulls=True).alias(name) for name in ("jumps", "height")
    )
    contributions = tree.select("size", targets).filter(col("vertex_id").isNotNull())
    return contributions.groupBy("vertex_id").agg(
        *vertex_attrs, F.sum("size").alias("size")
    )


def describe_tree(parents: DataFrame) -> DataFrame:
    """Compute ``vertex_id, jumps, height, size`` from ``vertex_id, parent_id`` rows.

    The root's parent is null. ``jumps`` holds the ancestors 1, 2, 4, ... levels up, ``height`` is
    the distance from the root, and ``size`` is the subtree size, including the vertex itself.
    """
    initial = parents.select(
        "vertex_id", array_compact(array("parent_id")).alias("jumps")
    )
    state = LoopState(initial.withColumn("height", size("jumps").cast("bigint")))
    num_jumps = 0
    while not num_jumps or state.totals["open"]:
        num_jumps += 1
        state.advance(
            _extend_jump_pointers(state.frame, num_jumps),
            open=count_if(size("jumps") > num_jumps),
        )
    tree = state.frame.withColumn("size", lit(1))
    for jump_index in range(num_jumps):
        tree = _propagate_subtree_sizes(tree, jump_index)
    return tree


def find_branches(pages: DataFrame) -> DataFrame:
    """Add ``branch``, the ancestor directly below ``root``, to ``vertex_id, parent_id`` rows.

    The root has no row. In the input, ``root`` is set only for the root's children, each of which
    is its own branch.
    """
    branch = "if(root IS NULL, parent_id, vertex_id) AS branch"
    pages = pages.selectExpr("vertex_id", "parent_id", branch, "root")
    is_unresolved = isnull("root")
    while True:
        unresolved = pages.filter(is_unresolved).selectExpr(
            "vertex_id", "parent_id", "branch AS via"
        )
        updated = lookup(
            unresolved, pages.selectExpr("vertex_id AS via", "branch", "root"), "via"
        )
        pages, totals = materialize_with_totals(
            pages.filter(~is_unresolved).unionByName(updated.drop("via")),
            open=count_if(is_unresolved),
        )
        if not totals["open"]:
            return pages


def _lift_pairs(pairs: DataFrame, tree: DataFrame) -> DataFrame:
    """Run one binary lifting step, taking the longest jump that skips no common ancestor.

    Only the deeper vertex is lifted, or both if they are at the same depth.
    """
    height_diff = col("a_height") - col("b_height")
    num_differing = size(array_except("a_jumps", "b_jumps"))
    jump_index = (
        when(height_diff == 0, greatest(num_differing, lit(1))).otherwise(
            length(F.bin(F.abs(height_diff)))
        )
        - 1
    )
    jump_length = call_function("shiftleft", lit(1).cast("bigint"), jump_index)

    def lift_endpoint(endpoint: str, should_lift: Column) -> Column:
        return when(should_lift, get(f"{endpoint}_jumps", jump_index)).otherwise(
            col(endpoint)
        )

    height = greatest("a_height", "b_height") - jump_length
    return (
        lookup_endpoints(pairs, tree.drop("size"), ends=("a", "b"))
        .withColumns(
            {
                "a": lift_endpoint("a", height_diff >= 0),
                "b": lift_endpoint("b", height_diff <= 0),
                "height": height,
            }
        )
        .select(pairs.columns)
        .distinct()
    )


def lowest_common_ancestors(pairs: DataFrame, tree: DataFrame) -> DataFrame:
    """Replace distinct vertices ``a, b`` with their lowest common ``ancestor`` and its ``height``.

    ``tree`` is a materialized result of ``describe_tree``. Rows that become identical may be
    deduplicated.
    """
    state = LoopState(pairs.withColumn("height", lit(None)))
    is_resolved = col("a") == col("b")
    while not state.totals or state.totals["apart"]:
        lifted = _lift_pairs(state.frame.filter(~is_resolved), tree)
        state.advance(
            state.frame.filter(is_resolved).unionByName(lifted),
            apart=count_if(~is_resolved),
        )
    return state.frame.drop("b").withColumnRenamed("a", "ancestor")
