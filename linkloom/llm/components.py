"""Cluster near-duplicates by computing the connected components of an edge list."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, collect_set, count_if, size

from linkloom.llm.arrays import Batches, find_roots, mix64
from linkloom.operators.contraction import compose_merges
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize, materialize_with_totals


def _min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the minimum node of its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        labels = find_roots(labels)
    return labels


def _label_each_batch(batches: Batches, seed: int) -> Batches:
    """Label each component within a batch of edges with a random member, chosen by ``seed``."""
    for batch in batches:
        endpoints = np.concatenate([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(seed))
        _, first_indices, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        labels = nodes[_min_component_labels(len(nodes), *local_ids.reshape(2, -1))]
        yield pa.record_batch({"vertex_id": nodes, "label": labels})


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each node in the ``src, dst`` edges; a label is a member node.

    Each batch of edges is contracted locally. If a node gets different labels in different batches,
    those labels are connected in the next iteration. The stars and cliques formed by duplicates
    converge in two or three iterations, and even a hot node shuffles only one label per batch.
    """
    merges = []
    while True:
        label_batches = partial(_label_each_batch, seed=len(merges))
        # Sort so that a retried task produces the same batches and labels.
        sorted_edges = edges.select("src", "dst").sortWithinPartitions("dst", "src")
        local_labels = sorted_edges.mapInArrow(
            label_batches, "vertex_id long, label long"
        )
        label_sets, totals = materialize_with_totals(
            local_labels.groupBy("vertex_id").agg(collect_set("label").alias("labels")),
            undecided=count_if(size("labels") > 1),
        )
        assigned = label_sets.withColumn("label", array_min("labels"))
        merges.append(assigned.select("vertex_id", "label"))
        if not totals["undecided"]:
            return compose_merges(merges).toDF("node", "label")
        edges = assigned.selectExpr("label AS src", "explode(labels) AS dst").filter(
            "src != dst"
        )


def with_representatives(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the minimum ``earliest`` value in each node's component."""
    members = materialize(labels.join(nodes.select("node", "earliest"), "node"))
    leaders = materialize(
        members.groupBy("label").agg(F.min("earliest").alias("leader"))
    )
    mapping = lookup(members, leaders, "label").select("node", "leader")
    return nodes.join(mapping, "node", "left").withColumn(
        "leader", coalesce("leader", "earliest")
    )
