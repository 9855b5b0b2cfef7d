"""Measure vector similarity search recall against brute force on a hash-based sample of nodes.

The search has no false positives, so comparing the number of linked rows per node is sufficient.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from linkloom.functions.columns import total
from linkloom.llm.arrays import Batches
from linkloom.llm.vector_blocks import VectorBlock, blocks, group_by_dimension
from linkloom.scratch import materialize_with_totals


@dataclass(frozen=True)
class AuditConfig:
    """Sample size and recall requirement for an audit.

    Attributes:
        min_recall: Minimum mean recall over nodes that have links.
        part_size: Approximate size of each sample partition, compared with all nodes in one scan.
        enough: Stop adding partitions once the sample has this many linked, low-degree nodes.
        least_parts, share: Also stop once the sample has at least ``least_parts`` partitions and
            covers the fraction ``share`` of all nodes.
    """

    min_recall: float = 0.999
    part_size: int = 2000
    enough: int = 500
    least_parts: int = 8
    share: float = 0.02

    def __post_init__(self):
        if (
            min(self.part_size, self.enough, self.least_parts) < 1
            or not 0 <= self.share <= 1
        ):
            raise ValueError(
                f"Counts must be positive and the share lie in [0, 1]: {self}"
            )


class Recall(NamedTuple):
    """Mean recall (``share``, None if no nodes) with the audited node and true link counts."""

    share: float | None
    nodes: int
    links: int


def _count_links(
    batches: Batches, asked: dict[int, VectorBlock], threshold: float
) -> Batches:
    counts = {dim: np.zeros(len(block.nodes), np.int64) for dim, block in asked.items()}
    for batch in batches:
        for dim, rows in group_by_dimension(batch):
            for block in blocks(rows) if dim in asked else ():
                neighbor_idx, query_idx = np.nonzero(block.links(asked[dim], threshold))
                np.add.at(counts[dim], query_idx, block.copies[neighbor_idx])
    for dim, rows in counts.items():
        yield pa.record_batch({"node": asked[dim].nodes, "rows": rows}).filter(rows > 0)


def _count_true_links(
    sample: pa.Table, nodes: DataFrame, threshold: float
) -> DataFrame:
    batches = sample.combine_chunks().to_batches()
    queries = {
        dim: VectorBlock.of(rows)
        for batch in batches
        for dim, rows in group_by_dimension(batch)
    }
    count_fn = partial(_count_links, asked=queries, threshold=threshold)
    partial_counts = nodes.mapInArrow(count_fn, "node long, rows long")
    return partial_counts.groupBy("node").agg(F.sum("rows").alias("true_rows"))


def compute_ground_truth(
    nodes: DataFrame, config: AuditConfig, threshold: float, few: int
) -> tuple[DataFrame, bool]:
    """Return each sampled node's exact link count (``true_rows``) and whether all were sampled."""
    n_partitions = max(1, math.ceil(nodes.count() / config.part_size))
    results = []
    n_low_degree = 0
    max_scans = min(
        n_partitions, max(config.least_parts, math.ceil(config.share * n_partitions))
    )
    while len(results) < max_scans and n_low_degree < config.enough:
        sample = nodes.filter(pmod(xxhash64("node"), lit(n_partitions)) == len(results))
        ground_truth, totals = materialize_with_totals(
            _count_true_links(sample.toArrow(), nodes, threshold),
            telling=count_if(col("true_rows") <= few),
        )
        results = [*results, ground_truth]
        n_low_degree = n_low_degree + totals["telling"]
    return reduce(DataFrame.union, results), len(results) == n_partitions


def measure_recall(ground_truth: DataFrame, retrieved: DataFrame) -> Recall:
    """Compute recall by comparing each node's retrieved ``rows`` count with ``ground_truth``."""
    recall = coalesce("rows", lit(0)) / col("true_rows")
    joined = ground_truth.join(retrieved, "node", "left")
    return Recall(*joined.agg(avg(recall), count("*"), total("true_rows")).first())
