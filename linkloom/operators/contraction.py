"""Iteratively contract an undirected graph to one vertex per connected component.

Each vertex merges into the vertex with the minimum hash among itself and its neighbors. This
roughly halves any graph per pass, even a long chain (Bögeholz, Brand and Todor, ICDE 2020).
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.loops import LoopState, fixed_partitions
from linkloom.operators.graph import add_reverse_edges
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize


class ShrinkingEdgeTable:
    """An edge table that is rewritten on each pass, with a partition count scaled to its size."""

    frame: DataFrame
    count: int

    def __init__(self, edges: DataFrame):
        self._state = LoopState(edges)
        self.replace(edges)

    def replace(self, edges: DataFrame) -> None:
        """Materialize the next version of the edges and update the edge count."""
        self._state.advance(edges.select("src", "dst"), edges=F.count("*"))
        self.frame, self.count = self._state.frame, self._state.totals["edges"]

    def sized_pass(self) -> AbstractContextManager[None]:
        """Return a context manager that sizes shuffle partitions for the current edge count."""
        return fixed_partitions(self.frame.sparkSession, self.count)


def contract_neighbors(pairs: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning each pass's ``vertex_id, label`` table."""
    edges, merges = ShrinkingEdgeTable(pairs), []
    while edges.count or not merges:
        src_hash, dst_hash = (
            f"xxhash64({endpoint}, {len(merges)})" for endpoint in ("src", "dst")
        )
        min_hash_vertex = expr(
            f"min_by(if({src_hash} < {dst_hash}, src, dst), least({src_hash}, {dst_hash}))"
        )
        with edges.sized_pass():
            labels = (
                add_reverse_edges(edges.frame)
                .groupBy("src")
                .agg(min_hash_vertex)
                .toDF("vertex_id", "label")
            )
            merges.append(materialize(labels))
            cross_edges = lookup_endpoints(edges.frame, merges[-1]).filter(
                "src_label != dst_label"
            )
            endpoint_exprs = (
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
            edges.replace(cross_edges.selectExpr(*endpoint_exprs).distinct())
    return merges


def compose_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose ``vertex_id, label`` mappings, each of which regroups the previous one's labels."""
    labels = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = lookup(mapping, labels.toDF("label", "final"), "label", "left")
        labels = joined.selectExpr("vertex_id", "coalesce(final, label) AS label")
    return materialize(labels) if len(merges) > 1 else labels


def build_lineages(merges: list[DataFrame]) -> DataFrame:
    """Return each vertex's labels as ``lineage``, last first; sorting on it clusters neighbors."""
    lineages = merges[-1].selectExpr("vertex_id", "array(label) AS lineage")
    for mapping in reversed(merges[:-1]):
        joined = lookup(mapping, lineages.toDF("label", "later"), "label", "left")
        lineage_expr = "array_append(coalesce(later, array()), label) AS lineage"
        lineages = joined.selectExpr("vertex_id", lineage_expr)
    return materialize(lineages)
