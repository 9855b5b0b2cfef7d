"""Exact link counts within large groups of similar vectors, without materializing the links.

Two vectors that are each within half the threshold angle of a centroid are within the threshold
of each other. A region's *core* is therefore a clique and needs no pairwise comparisons. The other
members are compared with the whole region in tiles, which emit only per-node counts.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, posexplode, sort_array, struct

from linkloom.llm.arrays import Batches, append_columns, list_array
from linkloom.llm.frames import self_contained
from linkloom.llm.vector_blocks import (
    VectorBlock,
    group_by_dimension,
    compare_in_tiles,
    normalize_vectors,
)
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize

# Prevents rounding errors from admitting a vector that lies just outside the core.
_MARGIN = 1e-9


def _sum_directions(batches: Batches) -> Batches:
    for batch in batches:
        for dimension, rows in group_by_dimension(batch):
            regions, region_indices = np.unique(
                rows["region"].to_numpy(), return_inverse=True
            )
            sums = np.zeros((len(regions), dimension))
            np.add.at(sums, region_indices, normalize_vectors(rows["vector"]))
            sum_vectors = list_array(sums.ravel(), np.full(len(regions), dimension))
            yield pa.record_batch({"region": regions, "sums": sum_vectors})


def _compute_centroids(members: DataFrame) -> DataFrame:
    return materialize(
        members.mapInArrow(_sum_directions, "region long, sums array<double>")
        .select("region", posexplode("sums").alias("axis", "part"))
        .groupBy("region", "axis")
        .agg(F.sum("part").alias("part"))
        .groupBy("region")
        .agg(sort_array(collect_list(struct("axis", "part")))["part"].alias("center"))
    )


def _mark_cores(batches: Batches, least_cosine: float) -> Batches:
    for batch in batches:
        for _, rows in group_by_dimension(batch):
            unit_vectors = (
                normalize_vectors(rows[name]) for name in ("vector", "center")
            )
            in_core = np.einsum("ij,ij->i", *unit_vectors) >= least_cosine
            yield append_columns(rows.drop_columns("center"), in_core=in_core)


def _count_links(
    visitors: VectorBlock, hosts: VectorBlock, threshold: float
) -> pa.RecordBatch:
    """Count linked rows for each query node, and for core candidates, which are never queries."""
    links = visitors.links(hosts, threshold)
    in_core = hosts.regions < 0
    nodes = np.concatenate([visitors.nodes, hosts.nodes[in_core]])
    row_counts = np.concatenate(
        [links @ hosts.copies, visitors.copies @ links[:, in_core]]
    )
    return pa.record_batch({"node": nodes, "rows": row_counts})


@self_contained
def linked_rows_inside(members: DataFrame, threshold: float) -> DataFrame:
    """Count the ``rows`` linked to each ``node, region, copies, vector`` within its region."""
    members = members.select("region", "node", "copies", "vector")
    mark_cores = partial(
        _mark_cores, least_cosine=math.cos(math.acos(threshold) / 2) + _MARGIN
    )
    schema = members.withColumn("in_core", lit(None).cast("boolean")).schema
    marked = materialize(
        lookup(members, _compute_centroids(members), "region").mapInArrow(
            mark_cores, schema
        )
    )
    core_members = marked.filter("in_core").select("region", "node", "copies")
    core_sizes = materialize(
        core_members.groupBy("region").agg(F.sum("copies").alias("core_rows"))
    )
    core_link_counts = lookup(core_members, core_sizes, "region").selectExpr(
        "node", "core_rows - copies AS rows"
    )
    roles_expr = "explode(if(in_core, array(false), array(false, true))) AS visits"
    tile_link_counts = compare_in_tiles(
        marked.selectExpr("region AS pivot", "node", roles_expr),
        marked.selectExpr(
            "node", "if(in_core, -1L, node) AS region", "copies", "vector"
        ),
        partial(_count_links, threshold=threshold),
        "node long, rows long",
    )
    return (
        core_link_counts.union(tile_link_counts)
        .groupBy("node")
        .agg(F.sum("rows").alias("rows"))
    )
