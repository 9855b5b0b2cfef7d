"""Co-citation: find pairs of targets that are linked from the same source pages.

Generating all target pairs of a source such as a sitemap is quadratic in its out-degree. Prefix
filtering avoids this: a pair with ``n`` shared sources is still found if each page defers ``n - 1``
of its sources. Each page defers its largest sources, which are then checked for candidate pairs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from linkloom import settings
from linkloom.functions.columns import explode_rows, total
from linkloom.operators.graph import Graph
from linkloom.operators.ordering import top_rows_per_group
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.scratch import materialize, materialize_with_totals

# Up to this many targets per source, pairing them directly is cheaper than a deferred check.
LARGE_SOURCE_THRESHOLD = 64

_PAIR_KEY = ("page_a", "page_b")


def _profile_targets(links: DataFrame, min_shared: int, large_source: int) -> DataFrame:
    """Return targets with at least ``min_shared`` sources, with deferred ones in ``set_aside``."""
    large_sources = links.groupBy("src").count().filter(col("count") > large_source)
    top_sources = top_rows_per_group(
        lookup(links, materialize(large_sources), "src"),
        ["dst"],
        [desc("count"), "src"],
        min_shared - 1,
    )
    deferred_sources = top_sources.groupBy("dst").agg(
        collect_list("src").alias("set_aside")
    )
    return (
        links.groupBy("dst")
        .agg(count("*").alias("sources"))
        .filter(col("sources") >= min_shared)
        .join(deferred_sources, "dst", "left")
        .withColumn("set_aside", coalesce("set_aside", array()))
    )


def _generate_target_pairs(links: DataFrame) -> DataFrame:
    """Return each ``page_a < page_b`` pair once per shared source in the materialized ``links``.

    A source's targets are hashed into bands, any two of which yield about one task's worth of
    pairs. Only tiles on or above the diagonal are built, so no pair is generated in both orders.
    """
    spark = links.sparkSession
    out_degrees, totals = materialize_with_totals(
        links.groupBy("src").count(), pairs=total(F.pow("count", 2) / 2)
    )
    num_bands = ceil(col("count") / math.isqrt(settings.get_rows_per_task(spark)))
    tile = {"low": least("band", "other"), "high": greatest("band", "other")}
    target_lists = (
        collect_list(when(col("band") == col(side), col("dst"))) for side in tile
    )
    return (
        lookup(links, out_degrees, "src")
        .withColumn("band", pmod(xxhash64("dst"), num_bands))
        .withColumn("other", explode(sequence(lit(0), num_bands - 1)))
        .withColumns(tile)
        .repartition(
            settings.choose_num_partitions(spark, int(totals["pairs"])), "src", *tile
        )
        .groupBy("src", *tile)
        .agg(*map(sort_array, target_lists))
        .toDF("src", *tile, "lows", "highs")
        .selectExpr(
            "low = high AS is_diagonal", "highs", "posexplode(lows) AS (at, one)"
        )
        .selectExpr(
            "one",
            "explode(slice(highs, if(is_diagonal, at + 2, 1), size(highs))) AS two",
        )
        .selectExpr("least(one, two) AS page_a", "greatest(one, two) AS page_b")
    )


def _count_deferred_sources(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Count, per pair, the sources deferred by one page that also link to the other."""
    deferred_sources = explode_rows(
        {"dst": col("page_b"), "sources": col("page_a_set_aside")},
        {
            "dst": col("page_a"),
            "sources": array_except("page_b_set_aside", "page_a_set_aside"),
        },
    )
    candidate_links = pairs.select(*_PAIR_KEY, deferred_sources).withColumn(
        "src", explode("sources")
    )
    confirmed_links = lookup(candidate_links, links, ["src", "dst"], "left_semi")
    return confirmed_links.groupBy(*_PAIR_KEY).agg(count("*").alias("confirmed"))


def find_cocited_pages(
    graph: Graph, min_shared: int, large_source: int = LARGE_SOURCE_THRESHOLD
) -> DataFrame:
    """Return exact ``shared_sources, jaccard`` for pairs sharing at least ``min_shared`` sources.

    ``large_source`` affects only performance, never the result.
    """
    links = materialize(graph.simple_edges())
    targets = materialize(_profile_targets(links, min_shared, large_source))
    prefix_links = lookup(links, targets, "dst").filter(
        ~array_contains("set_aside", col("src"))
    )
    prefix_links = materialize(prefix_links.select("src", "dst"))
    pair_counts = materialize(
        _generate_target_pairs(prefix_links).groupBy(*_PAIR_KEY).count()
    )
    num_deferred = size(array_union("page_a_set_aside", "page_b_set_aside"))
    enriched_pairs = lookup_endpoints(pair_counts, targets, key="dst", ends=_PAIR_KEY)
    candidates = materialize(
        enriched_pairs.filter(col("count") + num_deferred >= min_shared)
    )
    num_shared = col("count") + coalesce("confirmed", lit(0))
    union_size = col("page_a_sources") + col("page_b_sources") - num_shared
    return (
        candidates.join(
            _count_deferred_sources(candidates, links), list(_PAIR_KEY), "left"
        )
        .filter(num_shared >= min_shared)
        .select(
            *_PAIR_KEY,
            num_shared.alias("shared_sources"),
            (num_shared / union_size).alias("jaccard")
        )
    )
