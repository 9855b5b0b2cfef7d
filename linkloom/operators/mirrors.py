"""Detect near-duplicate pages, such as mirrors and print versions, by their link targets.

This is a set-similarity join with prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).
Identical target sets are deduplicated before comparison. Two similar sets must share one of their
rarest targets, so site-wide navigation links generate no candidate pairs. When even a page's
rarest targets are popular, as on tag pages, candidates must also match in an LSH band of their
MinHash signatures, unless ``exact`` is set. Every candidate is verified exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from linkloom.operators.graph import Graph
from linkloom.operators.ordering import number_edges
from linkloom.operators.skew import lookup, tiled_join
from linkloom.scratch import materialize

# Tolerance on the filter bounds, so that floating-point error can only add candidates.
_SLACK = 1e-9

# A target is popular if it appears in more than this many sets.
POPULAR = 50

# Probabilities that two sets at the threshold match in a given band, and in no band at all.
_BAND_CHANCE, _MISS_CHANCE = 0.25, 1e-4
_MAX_BAND_VALUES = 16


def _group_identical_sets(links: DataFrame, min_targets: int) -> DataFrame:
    """Map each ``page`` to its ``leader``, the smallest page id with the same target set.

    Pages with fewer than ``min_targets`` targets are dropped.
    """
    hashes = (
        bit_xor(xxhash64("dst", lit(seed))).alias(f"hash{seed}") for seed in (1, 2)
    )
    signature = struct(count("*").alias("size"), *hashes).alias("signature")
    page_signatures = links.groupBy(col("src").alias("page")).agg(signature)
    page_signatures = materialize(
        page_signatures.filter(col("signature.size") >= min_targets)
    )
    leaders = page_signatures.groupBy("signature").agg(F.min("page").alias("leader"))
    return lookup(page_signatures, leaders, "signature").select("leader", "page")


def _is_in_prefix(min_overlap_ratio: float) -> Column:
    """Check whether enough targets remain, from this one on, to reach ``min_overlap_ratio``."""
    remaining = col("first_slot") + col("slots") - col("slot")
    return remaining >= col("slots") * (min_overlap_ratio - _SLACK)


def _bands(sets: DataFrame, threshold: float) -> DataFrame:
    """Compute MinHash LSH ``band`` hashes per ``src``; similar sets very likely share one."""
    band_size = _MAX_BAND_VALUES
    while band_size > 1 and threshold**band_size < _BAND_CHANCE:
        band_size -= 1
    band_count = math.ceil(
        math.log(_MISS_CHANCE, max(1 - threshold**band_size, _MISS_CHANCE))
    )
    minhashes = (
        F.min(xxhash64("dst", "number", lit(seed))) for seed in range(band_size)
    )
    return (
        sets.withColumn("number", explode(sequence(lit(1), lit(band_count))))
        .groupBy("src", "number")
        .agg(xxhash64(*minhashes).alias("band"))
        .drop("number")
    )


def _with_signatures(
    prefixes: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Add the ``signature`` join key: one per rare target, and one per band for popular targets."""
    popular = prefixes.filter(col("frequency") > POPULAR)
    pages = materialize(popular.select("src").distinct())
    bands = materialize(_bands(lookup(sets, pages, "src", "left_semi"), threshold))
    banded_prefixes = prefixes.filter(col("frequency") <= POPULAR).unionByName(
        lookup(popular, bands, "src"), allowMissingColumns=True
    )
    return materialize(banded_prefixes.withColumn("signature", xxhash64("dst", "band")))


def _generate_candidate_pairs(
    sets: DataFrame, threshold: float, exact: bool = False
) -> DataFrame:
    """Return the ``small, large`` set pairs that pass the prefix and length filters, with sizes."""
    frequencies = materialize(sets.groupBy("dst").agg(count("*").alias("frequency")))
    numbered, slot_ranges = number_edges(
        lookup(sets, frequencies, "dst"), ["frequency", "dst"]
    )
    shared_targets = lookup(numbered.filter(col("frequency") > 1), slot_ranges, "src")
    prefixes = materialize(shared_targets.filter(_is_in_prefix(threshold)))
    if exact:
        prefixes = prefixes.withColumnRenamed("dst", "signature")
    else:
        prefixes = _with_signatures(prefixes, sets, threshold)
    # The smaller set of a pair needs a higher overlap ratio, so its prefix is shorter.
    short_prefixes = prefixes.filter(_is_in_prefix(2 * threshold / (1 + threshold)))
    return (
        tiled_join(
            short_prefixes.selectExpr(
                "signature", "src AS small", "slots AS small_size"
            ),
            prefixes.selectExpr("signature", "src AS large", "slots AS large_size"),
            "signature",
        )
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(col("small_size") >= col("large_size") * (threshold - _SLACK))
        .drop("signature")
        .distinct()
    )


def _find_similar_sets(sets: DataFrame, threshold: float, exact: bool) -> DataFrame:
    candidates = materialize(_generate_candidate_pairs(sets, threshold, exact))
    probes = tiled_join(candidates, sets.selectExpr("src AS small", "dst"), "small")
    matches = lookup(
        probes, sets.selectExpr("src AS large", "dst"), ["large", "dst"], "left_semi"
    )
    return (
        matches.groupBy(candidates.columns)
        .count()
        .selectExpr(
            "small", "large", "count / (small_size + large_size - count) AS jaccard"
        )
        .filter(col("jaccard") >= threshold)
    )


def near_duplicate_link_sets(
    graph: Graph, threshold: float, min_targets: int, exact: bool = False
) -> DataFrame:
    """Return the pairs ``page_a < page_b`` whose target sets have ``jaccard >= threshold``.

    For pairs at the threshold that share only popular targets, the false negative rate is 1 in
    10,000. With ``exact`` no pair is missed, but the cost is quadratic in the number of such pages.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    links = materialize(graph.edges().select("src", "dst").distinct())
    members = materialize(_group_identical_sets(links, min_targets))
    leaders = members.filter("leader = page").selectExpr("page AS src")
    sets = materialize(lookup(links, leaders, "src", "left_semi"))
    similar = _find_similar_sets(sets, threshold, exact)
    duplicate_groups = members.filter("leader != page").select("leader").distinct()
    identical = duplicate_groups.selectExpr(
        "leader AS small", "leader AS large", "1.0D AS jaccard"
    )
    # Expand leaders to their member pages last, so the cost is proportional to the output size.
    expanded = tiled_join(
        materialize(similar.union(identical)), members.toDF("small", "one"), "small"
    )
    return (
        tiled_join(materialize(expanded), members.toDF("large", "other"), "large")
        .filter("small != large OR one < other")
        .selectExpr(
            "least(one, other) AS page_a", "greatest(one, other) AS page_b", "jaccard"
        )
    )
