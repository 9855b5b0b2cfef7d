"""Reports on a table of ``vertex_id, rank_score, authority_score, hub_score``."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from linkloom.functions import urls
from linkloom.functions.columns import round_significant, explode_rows, total
from linkloom.operators.graph import Graph
from linkloom.operators.indexing import add_vertex_urls
from linkloom.operators.ordering import running_sums, top_rows, top_rows_per_group
from linkloom.operators.skew import lookup, lookup_endpoints
from linkloom.operators.urls import filter_site
from linkloom.scratch import materialize, materialize_with_totals
from linkloom.settings import TOP_PAGES

METRICS = ("rank", "authority", "hub")


def top_pages(
    scores: DataFrame,
    url_index: DataFrame,
    top_n: int = TOP_PAGES,
    *,
    ignore_noise: bool = False,
) -> DataFrame:
    """Return the top indexed pages per ``metric`` with their ``position``, breaking ties by URL.

    With ``ignore_noise``, scores that differ only in their least significant digits count as tied.
    """
    metric_rows = (
        {"metric": lit(name), "score": col(f"{name}_score")} for name in METRICS
    )
    scored = add_vertex_urls(scores, url_index, "inner").select(
        "vertex_id", "url", explode_rows(*metric_rows)
    )
    sort_key = round_significant(col("score")) if ignore_noise else col("score")
    top_per_metric = top_rows_per_group(
        scored.dropna(), ["metric"], [sort_key.desc(), "url"], top_n
    )
    return top_per_metric.select("metric", "position", "vertex_id", "url", "score")


def rank_positions(scores: DataFrame) -> DataFrame:
    """Compute each ranked page's ``position``, ``percentile`` and ``mass_share``.

    The mass share is the fraction of total rank held by pages scoring at least as high as this
    one. Tied pages get the same value for all three columns.
    """
    ranked = scores.select("vertex_id", "rank_score").dropna()
    score_groups = ranked.groupBy("rank_score").agg(
        count("*").alias("pages"), F.sum("rank_score").alias("mass")
    )
    cumulative, totals = running_sums(
        score_groups, [desc("rank_score")], pages_so_far="pages", mass_so_far="mass"
    )
    num_higher = col("pages_so_far") - col("pages")
    positions = cumulative.select(
        "rank_score",
        (num_higher + 1).alias("position"),
        ((totals["pages_so_far"] - num_higher) / totals["pages_so_far"]).alias(
            "percentile"
        ),
        try_divide("mass_so_far", lit(totals["mass_so_far"])).alias("mass_share"),
    )
    return lookup(ranked, positions, "rank_score").select(
        "vertex_id", *positions.columns
    )


def rank_movers(
    ranks: DataFrame, saved_ranks: DataFrame, url_index: DataFrame, top_n: int
) -> DataFrame:
    """Return the top 'up' and 'down' movers by the ``ratio`` of current to saved rank score."""
    old_scores = saved_ranks.filter(col("rank_score") > 0).selectExpr(
        "vertex_id", "rank_score AS old_score"
    )
    changes = old_scores.join(
        ranks.selectExpr("vertex_id", "rank_score AS new_score"), "vertex_id"
    )
    changes = changes.withColumn("ratio", col("new_score") / col("old_score"))
    ratio = round_significant(col("ratio"))
    gainers, losers = (
        top_rows(changes, [sort_order, "vertex_id"], top_n).withColumn(
            "direction", lit(direction)
        )
        for direction, sort_order in (("up", ratio.desc()), ("down", ratio.asc()))
    )
    movers = materialize(gainers.union(losers))
    # Semi-join the index to the two small top-N lists first, so it is scanned but never shuffled.
    mover_urls = url_index.join(movers, "vertex_id", "left_semi")
    return add_vertex_urls(movers, mover_urls).select(
        "direction", "position", "vertex_id", "url", "old_score", "new_score", "ratio"
    )


def _with_average_ranks(scores: DataFrame) -> DataFrame:
    """Add ``<a>_among_<b>``: the tie-averaged rank by metric a among pages that also have b."""
    ranked = scores
    for metric in METRICS:
        score_col = f"{metric}_score"
        other_metrics = [other for other in METRICS if other != metric]
        counts = (count(f"{other}_score").alias(other) for other in other_metrics)
        score_groups = (
            scores.filter(col(score_col).isNotNull()).groupBy(score_col).agg(*counts)
        )
        sum_cols = {f"{metric}_among_{other}": other for other in other_metrics}
        cumulative, _ = running_sums(score_groups, [score_col], **sum_cols)
        avg_ranks = (
            (col(name) - (col(count_col) - 1) / 2).alias(name)
            for name, count_col in sum_cols.items()
        )
        ranked = lookup(
            ranked,
            cumulative.select(score_col, *avg_ranks),
            score_col,
            "left",
            keys_from=scores,
        )
    return ranked


def _agreement_aggregates(metric_a: str, metric_b: str) -> dict[str, Column]:
    has_both = (
        col(f"{metric_a}_score").isNotNull() & col(f"{metric_b}_score").isNotNull()
    )
    x = when(has_both, col(f"{metric_a}_among_{metric_b}"))
    y = when(has_both, col(f"{metric_b}_among_{metric_a}"))
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return {
        "metric_a": lit(metric_a),
        "metric_b": lit(metric_b),
        "page_count": count_if(has_both),
        "spearman": when(has_variance, correlation),
        "top_overlap": count_if(col(f"top_{metric_a}") & col(f"top_{metric_b}")).cast(
            "int"
        ),
    }


def metric_agreement(scores: DataFrame, top_n: int = TOP_PAGES) -> DataFrame:
    """Compute the Spearman correlation and top-N overlap for each pair of metrics."""
    pages = _with_average_ranks(scores)
    for metric in METRICS:
        score = col(f"{metric}_score")
        top_scores = (
            scores.filter(score.isNotNull())
            .orderBy(score.desc(), "vertex_id")
            .limit(top_n)
        )
        top_flags = top_scores.select("vertex_id", lit(True).alias(f"top_{metric}"))
        pages = pages.join(top_flags, "vertex_id", "left")
    return pages.agg(
        explode_rows(
            *(_agreement_aggregates(*pair) for pair in combinations(METRICS, 2))
        )
    )


def top_pages_per_section(
    scores: DataFrame, url_index: DataFrame, site: str, top_n: int
) -> DataFrame:
    """Return the top pages per host and section, with the section's page count and rank share."""
    ranked = scores.select("vertex_id", "rank_score").dropna()
    url_parts = urls.host("url").alias("host"), urls.section("url").alias("section")
    site_pages = filter_site(url_index, "url", site).select("*", *url_parts)
    pages = materialize(ranked.join(site_pages, "vertex_id").drop("vertex_id"))
    group_cols = ["host", "section"]
    sections, totals = materialize_with_totals(
        pages.groupBy(group_cols).agg(
            count("*").alias("pages"), F.sum("rank_score").alias("mass")
        ),
        mass=total("mass"),
    )
    top_per_section = top_rows_per_group(
        pages, group_cols, [desc("rank_score"), "url"], top_n
    )
    return top_per_section.join(sections, group_cols).select(
        *group_cols,
        "position",
        "url",
        "rank_score",
        col("pages").alias("section_pages"),
        try_divide("mass", lit(totals["mass"])).alias("section_share"),
    )


def section_rank_flow(
    graph: Graph, scores: DataFrame, url_index: DataFrame
) -> DataFrame:
    """Aggregate edge counts and rank flow between sections; unindexed pages get section '?'."""
    sections = url_index.select("vertex_id", urls.section("url").alias("section"))
    vertices = materialize(
        graph.degrees()
        .join(sections, "vertex_id", "left")
        .join(scores.select("vertex_id", "rank_score"), "vertex_id", "left")
        .select(
            "vertex_id",
            "section",
            try_divide("rank_score", "out_degree").alias("share"),
        )
        .fillna({"section": "?"})
    )
    rank_flow = total(col("src_share") * col("weight"))
    return (
        lookup_endpoints(graph.edges(), vertices)
        .groupBy("src_section", "dst_section")
        .agg(F.sum("weight").alias("edge_count"), rank_flow.alias("rank_flow"))
    )


def top_backlinks(graph: Graph, scores: DataFrame, top_n: int) -> DataFrame:
    """Return each page's top backlinks by contribution, with their ``share`` of its inbound rank."""
    sources = materialize(
        graph.edges()
        .groupBy("src")
        .agg(F.sum("weight").alias("out_degree"))
        .join(
            scores.filter("rank_score > 0").selectExpr(
                "vertex_id AS src", "rank_score"
            ),
            "src",
        )
    )
    scored_edges = lookup(graph.merged_edges(), sources, "src", keys_from=graph.edges())
    contributions = materialize(
        scored_edges.selectExpr(
            "dst", "src", "rank_score * weight / out_degree AS contribution"
        )
    )
    inbound_totals = contributions.groupBy("dst").agg(
        F.sum("contribution").alias("received")
    )
    sort_order = [round_significant(col("contribution")).desc(), "src"]
    top_sources = top_rows_per_group(contributions, ["dst"], sort_order, top_n).join(
        inbound_totals, "dst"
    )
    share = try_divide("contribution", "received").alias("share")
    return top_sources.select("dst", "position", "src", "contribution", share)
