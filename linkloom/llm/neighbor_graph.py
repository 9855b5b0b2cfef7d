"""All-pairs vector similarity search with NN-descent (Dong, Charikar and Li, WWW 2011).

A *link* is a pair whose cosine similarity meets the threshold. Every node keeps a list of its
nearest known neighbors, whose capacity doubles whenever links fill it. The lists are initialized
from a few random-projection sort orders. In each iteration a node samples some neighbors whose
lists have changed, and is compared with all of *their* neighbors, forward and reverse. Sampling
uses a shared hash, so nearby nodes pick the same pivots and an iteration takes only a few matrix
multiplications. The descent converges when an iteration finds no new link. Recall is then audited
against brute force, and the descent restarts with additional sort orders while it is too low.

Two vectors can link to a common neighbor only if they are within twice the threshold angle, so more
distant pairs are pruned. An isolated vector therefore adds no cost to an iteration.

A list that exceeds the maximum length is *contracted*: its node and the nodes it links to merge
into one *region*. Lists omit pairs within a region, so a cluster of any size takes one row per
member. A node adjacent to a region is compared with all of its members, and ``vector_regions``
counts the links within each region.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from linkloom.llm.arrays import Batches, append_columns, list_array, mix64
from linkloom.llm.components import component_labels
from linkloom.llm.recall_audit import (
    AuditConfig,
    Recall,
    measure_recall,
    compute_ground_truth,
)
from linkloom.llm.vector_blocks import VectorBlock, group_by_dimension, compare_in_tiles
from linkloom.llm.vector_regions import linked_rows_inside
from linkloom.operators.graph import add_reverse_edges
from linkloom.operators.ordering import top_rows_per_group
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize, materialize_with_totals

# The number of vectors on each side of a node that it is compared with in each sort order.
_ORDER_WINDOW = 128
_ORDER_BITS = 64

_OFFERS = "src long, dst long, cosine double, is_link boolean, folds boolean"


def _positions_in_runs(rows: np.ndarray) -> np.ndarray:
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


@dataclass(frozen=True)
class NNDescentConfig:
    """Similarity threshold and search parameters for NN-descent.

    Attributes:
        threshold: the minimum cosine similarity of a link.
        list_length: the initial capacity of a neighbor list.
        max_list_length: a list with more links than this is contracted into a region.
        samples: the number of neighbors whose lists a node is compared with per iteration.
        start_orders: the number of sort orders per start, and thus of vector copies per shuffle.
        start_miss: the target probability that no sort order places the endpoints of an isolated
            link close together. If links are too rare to audit, orders are added until it is met.
        max_starts: the maximum number of starts before insufficient recall raises an error.
    """

    threshold: float = 0.95
    list_length: int = 8
    max_list_length: int = 64
    samples: int = 3
    start_orders: int = 3
    start_miss: float = 1e-4
    max_starts: int = 100
    audit: AuditConfig = AuditConfig()

    def __post_init__(self):
        counts = self.list_length, self.samples, self.start_orders, self.max_starts
        if not (
            0 < self.threshold <= 1 and 0 < self.start_miss < 1 and min(counts) > 0
        ):
            raise ValueError(
                f"Chances must lie in (0, 1) and counts be positive: {self}"
            )
        if self.max_list_length < self.list_length:
            raise ValueError(f"A list cannot start longer than it may get: {self}")

    def orders(self, nodes: int) -> int:
        """Return the number of random-projection sort orders needed to meet ``start_miss``."""
        depth = math.log2(max(nodes / _ORDER_WINDOW, 2))
        p_collision = min(0.9, (1 - math.acos(self.threshold) / math.pi) ** depth)
        return math.ceil(math.log(self.start_miss) / math.log(1 - p_collision))

    def lists(self, block: VectorBlock, other_block: VectorBlock) -> pa.RecordBatch:
        """Select candidate neighbors from ``other_block`` for each node in ``block``.

        A list's capacity doubles until it exceeds the number of links, so no link is evicted. For
        a list that will be contracted, a small, evenly spaced sample of its links is enough.
        """
        cosines = block.cosines(other_block)
        is_near = cosines >= math.cos(2 * math.acos(self.threshold))
        rows, columns = np.nonzero(
            is_near & (block.regions[:, None] != other_block.regions)
        )
        cosines = cosines[rows, columns]
        is_link = cosines >= self.threshold
        link_counts = np.bincount(rows[is_link], minlength=len(block.nodes))
        capacity = np.full(len(block.nodes), self.list_length)
        while (is_saturated := link_counts >= capacity).any():
            capacity[is_saturated] *= 2
        is_oversized = (link_counts > self.max_list_length)[rows]
        is_selected = is_link & ~is_oversized
        non_links = np.flatnonzero(~is_link & ~is_oversized)
        non_links = non_links[np.lexsort((-cosines[non_links], rows[non_links]))]
        is_selected[non_links] = (
            _positions_in_runs(rows[non_links])
            < (capacity - link_counts)[rows[non_links]]
        )
        src_rows = rows[is_link & is_oversized]
        offsets = (mix64(block.nodes.view(np.uint64)) >> np.uint64(32)).view(np.int64)
        strides = link_counts[src_rows] // self.list_length
        is_selected[is_link & is_oversized] = (
            _positions_in_runs(src_rows) + offsets[src_rows]
        ) % strides == 0
        endpoints = {"src": block.nodes[rows], "dst": other_block.nodes[columns]}
        candidates = endpoints | {
            "cosine": cosines,
            "is_link": is_link,
            "folds": is_oversized,
        }
        return pa.record_batch(candidates).filter(is_selected)


@dataclass(frozen=True)
class _SearchState:
    """The state of an NN-descent search.

    Attributes:
        vectors: ``node, copies, vector``.
        edges: ``src, dst, cosine, is_link, is_new``: one row per link, plus each node's nearest
            neighbors below the threshold.
        regions: ``node, region`` for the nodes that belong to a region. Region ids are negative.
        links, folds: the number of links in ``edges``, and of contraction rounds so far.
        has_news: whether any edge is new.
    """

    vectors: DataFrame
    edges: DataFrame
    regions: DataFrame
    links: int = 0
    folds: int = 0
    has_news: bool = False

    @property
    def nodes(self) -> DataFrame:
        """``node, region, copies, vector``, where ``region`` defaults to the node's own id."""
        with_regions = self.vectors.join(self.regions, "node", "left")
        return with_regions.withColumn("region", coalesce("region", "node"))

    def listed_rows(self) -> DataFrame:
        """Count the ``rows`` that each ``node`` is linked to through its neighbor list."""
        copy_counts = self.vectors.filter("copies > 1").selectExpr(
            "node AS dst", "copies"
        )
        links = lookup(
            add_reverse_edges(self.edges.filter("is_link")), copy_counts, "dst", "left"
        )
        return (
            links.groupBy("src")
            .agg(expr("sum(coalesce(copies, 1))"))
            .toDF("node", "rows")
        )


def _project(batches: Batches, orders: range) -> Batches:
    """Add each vector's sort key for every order: the sign bits of its random projections."""
    for batch in batches:
        for dimension, rows in group_by_dimension(batch):
            vectors = VectorBlock.of(rows).vectors
            planes = (
                np.random.default_rng(order).normal(size=(dimension, _ORDER_BITS))
                for order in orders
            )
            sign_bits = np.hstack(
                [np.packbits(vectors @ normals > 0, axis=1) for normals in planes]
            )
            sort_keys = list_array(
                sign_bits.view(">i8").astype(np.int64).ravel(),
                [len(orders)] * len(rows),
            )
            yield append_columns(rows, places=sort_keys)


def _compare_nearby(batches: Batches, descent: NNDescentConfig) -> Batches:
    for batch in batches:
        for _, rows in group_by_dimension(batch):
            for start in range(0, len(rows), _ORDER_WINDOW):
                window = rows[max(0, start - _ORDER_WINDOW) : start + 2 * _ORDER_WINDOW]
                yield descent.lists(
                    VectorBlock.of(rows[start : start + _ORDER_WINDOW]),
                    VectorBlock.of(window),
                )


def _init_neighbor_lists(
    nodes: DataFrame, orders: range, descent: NNDescentConfig
) -> DataFrame:
    schema = nodes.withColumn("places", lit(None).cast("array<long>")).schema
    sort_keys = [size("vector"), "order", "place", xxhash64("node", "order")]
    return (
        nodes.mapInArrow(partial(_project, orders=orders), schema)
        .select(*nodes.columns, posexplode("places").alias("order", "place"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_compare_nearby, descent=descent), _OFFERS)
    )


def _local_join_candidates(
    graph: _SearchState, seed: int, descent: NNDescentConfig
) -> DataFrame:
    """Return ``pivot, node, visits`` rows for both sides of the local join.

    A pivot is a node or a region. ``visits`` is true for the query nodes, and false for the pivot's
    neighbors or members, which the query nodes are compared with.
    """
    edge_attrs = {name: (col(name), col(name)) for name in ("is_link", "is_new")}
    neighbors = add_reverse_edges(graph.edges, **edge_attrs).withColumnsRenamed(
        {"src": "node", "dst": "pivot"}
    )
    changed_pivots = neighbors.filter("is_new").select("pivot").distinct()
    neighbors = materialize(lookup(neighbors, changed_pivots, "pivot", "left_semi"))
    links_first = [desc("is_link"), xxhash64("pivot", lit(seed))]
    sampled = top_rows_per_group(neighbors, ["node"], links_first, descent.samples)
    region_neighbors = lookup(
        neighbors.filter("is_new"), graph.regions.toDF("pivot", "region"), "pivot"
    )
    queries = sampled.select("pivot", "node").union(
        region_neighbors.select("region", "node").distinct()
    )
    targets = neighbors.select("pivot", "node").union(
        graph.regions.select("region", "node")
    )
    sides = (df.withColumn("visits", lit(df is queries)) for df in (queries, targets))
    return materialize(DataFrame.union(*sides))


def _links_to_contract(edges: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the links of oversized lists, whether flagged by a task or oversized once merged."""
    links = add_reverse_edges(edges.filter("is_link AND NOT folds"))
    oversized_lists = (
        links.groupBy("src").count().filter(col("count") > descent.max_list_length)
    )
    overflow_links = lookup(links, oversized_lists, "src", "left_semi")
    return overflow_links.union(edges.filter("folds").select("src", "dst"))


def _contract_links(graph: _SearchState, links: DataFrame) -> _SearchState:
    """Merge the endpoints of ``links`` into regions and drop the intra-region edges."""
    labels = component_labels(
        links.union(graph.regions.selectExpr("node", "-1 - region"))
    )
    regions = labels.selectExpr("node", "-1 - label AS region")
    with_regions = lookup_endpoints(
        graph.edges.filter("NOT folds"), regions, "left", key="node"
    )
    edges, totals = materialize_with_totals(
        with_regions.filter("(src_region = dst_region) IS NOT TRUE").select(
            graph.edges.columns
        ),
        links=count_if("is_link"),
    )
    return replace(graph, edges=edges, regions=regions, folds=graph.folds + 1, **totals)


def _merge_candidates(
    graph: _SearchState, candidates: DataFrame, descent: NNDescentConfig
) -> _SearchState:
    """Merge candidate edges into the neighbor lists, contracting and pruning as needed."""
    is_link = col("is_link")
    endpoints = (
        when(is_link, select_fn("src", "dst")).otherwise(col(endpoint)).alias(endpoint)
        for select_fn, endpoint in ((least, "src"), (greatest, "dst"))
    )
    edges, totals = materialize_with_totals(
        graph.edges.withColumn("is_new", lit(False))
        .unionByName(candidates.withColumn("is_new", lit(True)))
        .groupBy(*endpoints)
        .agg(
            *(F.max(name).alias(name) for name in candidates.columns[2:]),
            F.min("is_new"),
        )
        .toDF(*candidates.columns, "is_new"),
        links=count_if(is_link),
        misses=count_if(~is_link),
        news=count_if("is_new"),
        marked=count_if("folds"),
    )
    may_overflow = totals["links"] > max(graph.links, descent.max_list_length)
    graph = replace(
        graph, edges=edges, links=totals["links"], has_news=totals["news"] > 0
    )
    if totals["marked"] or may_overflow:
        links, link_totals = materialize_with_totals(
            _links_to_contract(edges, descent), rows=F.count("*")
        )
        graph = _contract_links(graph, links) if link_totals["rows"] else graph
    if totals["misses"] > descent.list_length:
        nearest_first = [desc("cosine"), "dst"]
        non_links = graph.edges.filter(~is_link)
        top_k = top_rows_per_group(
            non_links, ["src"], nearest_first, descent.list_length
        ).drop("position")
        graph = replace(
            graph, edges=graph.edges.filter(is_link).union(materialize(top_k))
        )
    return graph


def _run_nn_descent(
    graph: _SearchState, seeds: Iterator[int], descent: NNDescentConfig
) -> _SearchState:
    """Refine the neighbor lists until an iteration finds no new link."""
    while graph.has_news:
        candidates = _local_join_candidates(graph, next(seeds), descent)
        previous = graph
        graph = _merge_candidates(
            graph,
            compare_in_tiles(candidates, graph.nodes, descent.lists, _OFFERS),
            descent,
        )
        if (graph.folds, graph.links) == (previous.folds, previous.links):
            break
    return graph


class VectorSearchResult(NamedTuple):
    """The result of a vector similarity search.

    Attributes:
        links: one ``src, dst, cosine`` row per link, excluding intra-region links.
        regions: ``node, region`` for the nodes in dense clusters. Each region is connected.
        linked_rows: for each ``node`` with links, the total ``rows`` of the nodes it links to.
        recall: the recall measured by the audit.
    """

    links: DataFrame
    regions: DataFrame
    linked_rows: DataFrame
    recall: Recall


def _build_result(
    graph: _SearchState, ground_truth: DataFrame, threshold: float
) -> VectorSearchResult:
    row_counts = graph.listed_rows()
    if graph.folds:
        row_counts = row_counts.union(
            linked_rows_inside(graph.nodes.filter("region < 0"), threshold)
        )
    row_counts = materialize(
        row_counts.groupBy("node").agg(F.sum("rows").alias("rows"))
    )
    links = graph.edges.filter("is_link").select("src", "dst", "cosine")
    return VectorSearchResult(
        links, graph.regions, row_counts, measure_recall(ground_truth, row_counts)
    )


def find_similar_vectors(
    vectors: DataFrame, descent: NNDescentConfig
) -> VectorSearchResult:
    """Find similar pairs in a materialized table of ``node, copies, vector``.

    Node ids must be unique and non-negative.
    """
    n_nodes = vectors.count()
    audit = descent.audit
    seeds = count()
    edges, regions = (
        vectors.sparkSession.createDataFrame([], schema).limit(0)
        for schema in (_OFFERS, "node long, region long")
    )
    graph = _SearchState(vectors, edges, regions)
    ground_truth, is_complete = compute_ground_truth(
        graph.nodes, audit, descent.threshold, descent.max_list_length
    )

    def meets_min_recall(recall: Recall) -> bool:
        return recall.share is None or recall.share >= audit.min_recall

    for attempt in range(descent.max_starts):
        orders = range(
            attempt * descent.start_orders, (attempt + 1) * descent.start_orders
        )
        graph = _merge_candidates(
            graph, _init_neighbor_lists(graph.nodes, orders, descent), descent
        )
        graph = _run_nn_descent(graph, seeds, descent)
        if attempt + 1 < descent.max_starts:
            # Counting intra-region links is expensive, so audit the neighbor lists first.
            list_recall = measure_recall(
                ground_truth.join(graph.regions, "node", "left_anti"),
                graph.listed_rows(),
            )
            is_conclusive = is_complete or list_recall.nodes >= audit.enough
            has_converged = meets_min_recall(list_recall) and (
                is_conclusive or orders.stop >= descent.orders(n_nodes)
            )
            # Until it is contracted, an oversized list has no capacity for adjacent clusters.
            if not has_converged or (graph.folds and not attempt):
                continue
        if meets_min_recall(
            (result := _build_result(graph, ground_truth, descent.threshold)).recall
        ):
            return result
    raise RuntimeError(
        f"The audit finds a recall of only {result.recall.share} with {descent}."
    )
