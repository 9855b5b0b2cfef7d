"""Ranking with a chosen place to jump to, and on graphs that are reshaped first."""

import sys
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from linkloom.functions import urls
from linkloom.loops import STEPS_PER_CHECKPOINT, LoopState, iterate_with_checkpoints
from linkloom.operators.blocks import Block, blocked
from linkloom.operators.graph import Graph, explode_endpoints
from linkloom.operators.ordering import top_rows
from linkloom.operators.ranking import surfer_ranks
from linkloom.operators.routing import routed
from linkloom.operators.skew import lookup, lookup_endpoints, profile_keys
from linkloom.scratch import materialize, materialize_with_totals
from linkloom.settings import DAMPING, ITERATIONS

# So many rankings are held as an array each. More, such as one per host, are held as rows of just
# the vertices that they reach.
_MAX_DENSE_GROUPS = 32

# A block of full size holds the messages of this many rankings.
_GROUPS_PER_BLOCK = 8


def _transition_probabilities(graph: Graph) -> DataFrame:
    """One row per linked pair, with the ``chance`` that a surfer at ``src`` picks ``dst``."""
    degrees = graph.edges().groupBy("src").agg(F.sum("weight").alias("out_degree"))
    edges = lookup(graph.merged_edges(), degrees, "src", keys_from=graph.edges())
    return edges.selectExpr("src", "dst", "weight / out_degree AS chance")


def _teleport_and_propagate(
    sizes: np.ndarray, damping: float, is_last: bool, block: Block
) -> None:
    """Add each group's jump to its seeds, and pool how much of its rank follows a link next."""
    seed_of = block.column("seed_of")
    out_degree = block.column("out_degree").fill_null(0.0).to_numpy()
    seeds = pc.list_parent_indices(seed_of).to_numpy()
    groups = pc.list_flatten(seed_of).to_numpy()
    following = np.zeros(len(sizes))
    for number, jump in enumerate((1 - block.pooled()) / sizes):
        ranks = damping * block.receive(number)
        ranks[seeds[groups == number]] += jump
        following[number] = damping * ranks[out_degree > 0].sum()
        if not is_last:
            block.send(ranks / np.where(out_degree > 0, out_degree, 1), number)
        elif len(reached := np.flatnonzero(ranks)):
            ids = block.column("vertex_id").take(reached)
            numbers = np.full(len(reached), number)
            block.keep(
                "ranks",
                number,
                vertex_id=ids,
                _number=numbers,
                rank_score=ranks[reached],
            )
    block.pool(following)


def _dense_personalized_ranks(
    graph: Graph, seeds: DataFrame, sizes: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """``seeded_ranks`` for a few groups, whose jumps the blocks sum up among themselves."""
    group = sizes.columns[0]
    numbered = top_rows(sizes.toDF("_group", "size"), ["_group"], _MAX_DENSE_GROUPS)
    in_order = sorted(numbered.collect(), key=lambda row: row.position)
    iterate = partial(
        _teleport_and_propagate, np.array([row["size"] for row in in_order]), damping
    )
    names = broadcast(
        numbered.selectExpr("_group", "position - 1").toDF(group, "_number")
    )
    seed_of = seeds.join(names, group).groupBy("vertex_id").agg(collect_list("_number"))
    degrees = graph.edges().groupBy("src").agg(F.sum("weight").cast("double"))
    vertices = (
        degrees.toDF("vertex_id", "out_degree")
        .join(materialize(seed_of.toDF("vertex_id", "seed_of")), "vertex_id", "full")
        .withColumn("seed_of", coalesce("seed_of", array()))
    )
    with blocked(
        graph.edges(), vertices, load=len(in_order) / _GROUPS_PER_BLOCK
    ) as blocks:
        state = LoopState(mail := blocks.start(partial(iterate, not iterations)))
        for done in range(1, iterations + 1):
            mail = blocks.step(mail, partial(iterate, done == iterations))
            if done % STEPS_PER_CHECKPOINT == 0 and done < iterations:
                state.advance(mail)
                mail = state.frame
        state.advance(mail)
    ranks = blocks.rows(state.frame, "ranks", "_number bigint, rank_score double")
    return ranks.join(names, "_number").select(group, "vertex_id", "rank_score")


def personalized_ranks(
    graph: Graph,
    seeds: DataFrame,
    group: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """One ranking per ``group``, whose surfer starts at, and always jumps to, that group's seeds.

    ``seeds`` holds distinct ``group, vertex_id`` rows, all of them vertices. Only the vertices
    that a group's surfer can have reached get a ``rank_score``; each group's ranks sum to 1.
    """
    seeds = materialize(seeds.select(group, "vertex_id"))
    sizes, counted = materialize_with_totals(
        seeds.dropna(subset=group).groupBy(group).agg(count("*").alias("size")),
        groups=count("*"),
    )
    if 0 < counted["groups"] <= _MAX_DENSE_GROUPS:
        return _dense_personalized_ranks(graph, seeds, sizes, iterations, damping)
    groups = profile_keys(seeds, group)

    def with_jumps(followed: DataFrame) -> DataFrame:
        # Whatever did not follow a link jumps, which covers damping and dead ends alike.
        jumps = (
            followed.unionByName(sizes, allowMissingColumns=True)
            .groupBy(group)
            .agg(expr("(1 - coalesce(sum(rank_score), 0)) / max(size) AS rank_score"))
        )
        parts = followed.unionByName(groups.join(seeds, jumps)).repartition("vertex_id")
        return parts.groupBy(group, "vertex_id").agg(
            expr("sum(rank_score) AS rank_score")
        )

    def follow_links(followed: DataFrame) -> DataFrame:
        sent = router.send(with_jumps(followed))
        received = sent.groupBy(group, "dst").agg(
            expr("sum(rank_score * chance)") * damping
        )
        return received.toDF(group, "vertex_id", "rank_score")

    with routed(_transition_probabilities(graph), keys_from=graph.edges()) as router:
        nothing_yet = seeds.withColumn("rank_score", lit(0.0))
        followed = iterate_with_checkpoints(
            nothing_yet, follow_links, iterations, store_every=1
        )
    return with_jumps(followed)


def topic_rank(
    graph: Graph, topic_pages: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """``seeded_ranks`` per ``topic``; picks that are null or not in the graph are ignored."""
    picks = topic_pages.select("topic", "vertex_id").dropna().distinct()
    seeds = lookup(explode_endpoints(graph.links), picks, "vertex_id").distinct()
    return personalized_ranks(graph, seeds, "topic", iterations).filter(
        col("rank_score") > 0
    )


def trust_and_distrust(
    graph: Graph, trusted: DataFrame, spam: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Spread ``trust_score`` forward from good pages and ``distrust_score`` back from spam."""
    scores = graph.vertices()
    for name, direction, seeds in (
        ("trust_score", graph, trusted),
        ("distrust_score", graph.reversed(), spam),
    ):
        ranks = topic_rank(direction, seeds.withColumn("topic", lit(0)), iterations)
        spread = ranks.select("vertex_id", col("rank_score").alias(name))
        scores = scores.join(spread, "vertex_id", "left").fillna({name: 0.0})
    return scores


def rank_within_hosts(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Rank every host's pages by that host's internal links alone: ``host, url, rank_score``.

    ``links`` holds ``src_url, dst_url``, where a null target only shows that the page exists.
    All hosts run together, and a large one is spread over as many tasks as it needs.
    """
    internal = when(urls.host("src_url") == urls.host("dst_url"), col("dst_url"))
    pairs = materialize(links.select("src_url", internal).toDF("src", "dst").distinct())
    # Iterations move ids, not URLs. The ids are arbitrary, and fixed by being stored.
    pages = Graph.from_links(pairs).vertices().toDF("url")
    pages = materialize(pages.withColumn("id", monotonically_increasing_id()))
    edges = (
        lookup_endpoints(pairs, pages, key="url")
        .select("src_id", "dst_id")
        .toDF("src", "dst")
    )
    seeds = pages.select(urls.host("url").alias("host"), col("id").alias("vertex_id"))
    ranks = personalized_ranks(
        Graph.from_links(materialize(edges)), seeds, "host", iterations
    )
    return ranks.join(pages.toDF("url", "vertex_id"), "vertex_id").drop("vertex_id")


def host_rank(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Rank each ``host`` by the number of distinct page links between different hosts."""
    hosts = links.withColumns(
        {"src": urls.host("src_url"), "dst": urls.host("dst_url")}
    )
    # A link within a host only shows that the host exists, so its URLs stay out of the shuffle.
    external = (
        f"if(src != dst, {name}, NULL) AS {name}"
        for name in ("dst", "src_url", "dst_url")
    )
    host_links = (
        hosts.selectExpr("src", *external).distinct().groupBy("src", "dst").count()
    )
    graph = Graph.from_links(materialize(host_links), weight="count")
    return surfer_ranks(graph, iterations=iterations).withColumnRenamed(
        "vertex_id", "host"
    )


def rank_without_navigation(
    graph: Graph, share: float, iterations: int = ITERATIONS
) -> DataFrame:
    """Rank without the links into pages that more than ``share`` of all linking pages link to."""
    pairs = materialize(graph.merged().links)
    degrees, totals = materialize_with_totals(
        Graph.from_links(pairs).degrees(), linking=count_if(col("out_degree") > 0)
    )
    is_navigation = col("in_degree") / max(totals["linking"], 1) > share
    menu = materialize(
        degrees.filter(is_navigation).select(col("vertex_id").alias("dst"))
    )
    editorial = Graph.from_links(
        lookup(pairs, menu, "dst", "left_anti"), weight="weight"
    )
    ranks = surfer_ranks(editorial.with_vertices(degrees), iterations=iterations)
    flags = degrees.select("vertex_id", is_navigation.alias("is_navigation"))
    return flags.join(ranks, "vertex_id")


def rank_merged_variants(
    graph: Graph, index: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Rank each ``page_url`` after merging its www, query, fragment and final-slash variants."""
    variants = materialize(
        index.join(graph.vertices(), "vertex_id", "left_semi").select(
            "vertex_id", urls.page_identity("url").alias("page_url")
        )
    )
    pages = materialize(
        variants.groupBy("page_url").agg(
            F.min("vertex_id").alias("page"), count("*").alias("variant_count")
        )
    )
    page_of = lookup(variants, pages.select("page_url", "page"), "page_url").drop(
        "page_url"
    )
    ends = lookup_endpoints(graph.edges(), materialize(page_of)).select(
        "src_page", "dst_page"
    )
    edges = materialize(Graph.from_links(ends.toDF("src", "dst")).simple_edges())
    pages = pages.withColumnRenamed("page", "vertex_id")
    ranks = surfer_ranks(
        Graph.from_links(edges).with_vertices(pages), iterations=iterations
    )
    return pages.join(ranks, "vertex_id").drop("vertex_id")


# The code travels with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
