"""Shortcut edges built by path doubling, so long chains are traversed in few iterations."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count_if, lit, log2, when

from linkloom import settings
from linkloom.functions.columns import total
from linkloom.operators.graph import add_reverse_edges
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize_with_totals

_DOUBLINGS_PER_BATCH = 4


def _join_paths_at_low_degree_vertices(
    longest_paths: DataFrame, max_new_paths: int
) -> DataFrame | None:
    """Concatenate paths at as many of the lowest-degree vertices as ``max_new_paths`` allows.

    Skipping a hub costs a search one extra iteration but does not prevent shortcuts elsewhere.
    """
    endpoints = add_reverse_edges(
        longest_paths, search=(col("search"),) * 2, leaves=(lit(True), lit(False))
    )
    path_count = count_if("leaves").cast("double") * count_if(~col("leaves"))
    levels = range(settings.get_rows_per_task(longest_paths.sparkSession).bit_length())
    via_vertices, paths_by_level = materialize_with_totals(
        endpoints.groupBy("search", "src")
        .agg(path_count.alias("paths"), ceil(log2(path_count)).alias("level"))
        .filter("paths > 0"),
        **{
            str(level): total(when(col("level") == level, col("paths")))
            for level in levels
        },
    )
    cumulative_counts = accumulate(paths_by_level[str(level)] for level in levels)
    counts_within_limit = [
        count for count in cumulative_counts if count <= max_new_paths
    ]
    if not any(counts_within_limit):
        return None
    low_degree_vertices = via_vertices.filter(col("level") < len(counts_within_limit))
    neighbor_lists = (
        collect_list(when(col("leaves") == is_outgoing, col("dst")))
        for is_outgoing in (False, True)
    )
    return (
        lookup(endpoints, low_degree_vertices, ["search", "src"], "left_semi")
        .groupBy("search", "src")
        .agg(*neighbor_lists)
        .toDF("search", "via", "sources", "targets")
        .selectExpr("search", "explode(sources) AS src", "targets")
        .selectExpr("search", "src", "explode(targets) AS dst")
        .filter("src != dst")
    )


class Shortcuts:
    """Holds ``paths``: distinct ``search, src, dst`` edges and shortcuts of 2, 4, 8, ... ``hops``."""

    def __init__(self, edges: DataFrame):
        self.paths = edges.selectExpr("search", "src", "dst", "1 AS hops")
        self._hops = 1
        self._budget = None

    def extend(self) -> bool:
        """Run one batch of path-doubling rounds and return whether any path was added."""
        initial_hops = self._hops
        # Cap the paths added per round at twice the original edge count, or rows per task if larger.
        self._budget = self._budget or max(
            settings.get_rows_per_task(self.paths.sparkSession), 2 * self.paths.count()
        )
        for _ in range(_DOUBLINGS_PER_BATCH):
            longest_paths = self.paths.filter(col("hops") == self._hops)
            if (
                doubled_paths := _join_paths_at_low_degree_vertices(
                    longest_paths, self._budget
                )
            ) is None:
                break
            self._hops *= 2
            self.paths, totals = materialize_with_totals(
                self.paths.unionByName(
                    doubled_paths.withColumn("hops", lit(self._hops))
                )
                .groupBy("search", "src", "dst")
                .agg(F.min("hops").alias("hops")),
                added=count_if(col("hops") == self._hops),
            )
            if not totals["added"]:
                break
        return self._hops > initial_hops
