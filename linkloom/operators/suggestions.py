"""Link prediction based on a site's link history.

Pages tend to reciprocate inbound links and to copy links from the pages they link to. A temporal
split of the history is used to estimate both rates for each link type. A candidate's score is the
highest such rate among the links that generate it, so each page's exact top-N list can be computed
without enumerating every path through a hub.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    inline,
    least,
    lit,
    log,
    percentile,
    sort_array,
    struct,
    try_divide,
    unix_micros,
)

from linkloom import settings
from linkloom.functions.columns import total
from linkloom.operators.graph import Graph, first_seen
from linkloom.operators.ordering import number_edges, top_rows_per_group
from linkloom.operators.skew import lookup, lookup_endpoints, tiled_join
from linkloom.scratch import materialize, materialize_with_totals

# The oldest fraction of links provides the graph features; the rest are the training outcomes.
_HISTORY_FRACTION = 0.7

# Pseudo-count for smoothing each link type's rate toward the overall rate.
_PRIOR_TRIALS = 200

# A page's targets are shuffled in arrays of at most this many elements.
_SLOTS_PER_CHUNK = 64

_LINK_TYPE_COLUMNS = ["is_mutual", "src_out_class", "src_in_class", "dst_in_class"]


def _degree_bucket(degree_col: str) -> Column:
    return floor(log(3.0, col(degree_col) + 1))


def _add_link_features(links: DataFrame) -> DataFrame:
    """Add endpoint degrees and the link type columns to each link."""
    links = links.select("src", "dst")
    reverse_links = links.selectExpr("dst AS src", "src AS dst", "true AS is_mutual")
    with_degrees = lookup_endpoints(
        links, materialize(Graph.from_links(links).degrees())
    )
    return materialize(
        with_degrees.join(reverse_links, ["src", "dst"], "left")
        .fillna({"is_mutual": False})
        .withColumns(
            {
                name: _degree_bucket(name.replace("class", "degree"))
                for name in _LINK_TYPE_COLUMNS[1:]
            }
        )
    )


def _count_copied_links(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """For each ``src, dst``, count the pages that linked to src and later linked to dst.

    Each new link is joined to intermediate pages from its lower-degree endpoint.
    """
    old_links = old_links.select("src", "dst")
    new_links = materialize(
        lookup_endpoints(new_links, materialize(Graph.from_links(old_links).degrees()))
    )
    expand_from_src = col("src_out_degree") <= col("dst_in_degree")
    forward = tiled_join(
        new_links.filter(expand_from_src), old_links.toDF("src", "via"), "src"
    )
    backward = tiled_join(
        new_links.filter(~expand_from_src), old_links.toDF("via", "dst"), "dst"
    )
    backward = lookup(
        backward, old_links.toDF("src", "via"), ["src", "via"], "left_semi"
    )
    second_hops = forward.select("via", "dst").union(backward.select("via", "dst"))
    return second_hops.groupBy("via", "dst").count().toDF("src", "dst", "copied")


def estimate_link_rates(links: DataFrame) -> DataFrame:
    """Estimate ``answer_rate`` (reciprocation) and ``copy_rate`` per type of timestamped link."""
    seen_micros = unix_micros("seen_at")
    hourly_counts = links.groupBy(floor(seen_micros / 3.6e9).alias("hour")).count()
    split_hour = (
        hourly_counts.agg(percentile("hour", _HISTORY_FRACTION, col("count"))).first()[
            0
        ]
        or 0
    )
    is_old = seen_micros < split_hour * 3.6e9
    old_links = _add_link_features(links.filter(is_old))
    new_links = links.filter(~is_old).select("src", "dst")
    reverse_links = new_links.selectExpr("dst AS src", "src AS dst", "1 AS answered")
    count_exprs = {
        "answers": total("answered"),
        "answer_trials": count_if(~col("is_mutual")),
        "copies": total("copied"),
        "copy_trials": total("src_in_degree"),
    }
    counts_by_type, totals = materialize_with_totals(
        old_links.join(reverse_links, ["src", "dst"], "left")
        .join(_count_copied_links(old_links, new_links), ["src", "dst"], "left")
        .groupBy(_LINK_TYPE_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items())),
        **{name: total(name) for name in count_exprs},
    )

    def smoothed_rate(successes_col: str, trials_col: str) -> Column:
        prior = totals[successes_col] / max(totals[trials_col], 1)
        return (col(successes_col) + prior * _PRIOR_TRIALS) / (
            col(trials_col) + _PRIOR_TRIALS
        )

    return counts_by_type.select(
        *_LINK_TYPE_COLUMNS,
        smoothed_rate("answers", "answer_trials").alias("answer_rate"),
        smoothed_rate("copies", "copy_trials").alias("copy_rate"),
    )


def _top_copy_candidates(scored_links: DataFrame, length: int) -> DataFrame:
    """For each link ``src -> via``, return via's top targets that could rank in src's top-N list.

    Takes ``length`` targets, plus one for each that may be an existing link of src or src itself.
    """
    sort_order = [desc("copy_rate"), "dst"]
    numbered, slot_ranges = number_edges(
        scored_links.select("src", "dst", "copy_rate"), sort_order
    )
    sorted_links = sort_array(collect_list(struct("slot", "dst", "copy_rate"))).alias(
        "links"
    )
    target_chunks = materialize(
        numbered.groupBy("src", F.expr(f"slot div {_SLOTS_PER_CHUNK} AS piece"))
        .agg(sorted_links, F.min("slot").alias("from_slot"))
        .select("src", "piece", "from_slot", "links.dst", "links.copy_rate")
        .toDF("dst", "piece", "from_slot", "targets", "scores")
    )
    last_slot = col("first_slot") + least("slots", col("src_out_degree") + length) - 1
    chunk_ids_expr = (
        f"sequence(first_slot div {_SLOTS_PER_CHUNK}, last_slot div {_SLOTS_PER_CHUNK})"
    )
    required_chunks = materialize(
        lookup(scored_links, slot_ranges.withColumnRenamed("src", "dst"), "dst")
        .withColumn("last_slot", last_slot)
        .selectExpr("src", "dst", "last_slot", f"explode({chunk_ids_expr}) AS piece")
    )
    slice_length = least(
        F.expr("last_slot - from_slot + 1"), lit(_SLOTS_PER_CHUNK)
    ).cast("int")
    sliced_cols = (
        F.slice(name, 1, slice_length).alias(name) for name in ("targets", "scores")
    )
    return lookup(required_chunks, target_chunks, ["dst", "piece"]).select(
        "src", *sliced_cols
    )


def _select_top_candidates(candidate_lists: DataFrame, length: int) -> DataFrame:
    """Select the top candidate ``targets`` per ``src``, excluding self-links and known links."""
    candidates = (
        candidate_lists.select(
            "src", "is_known", inline(arrays_zip("targets", "scores"))
        )
        .groupBy("src", col("targets").alias("dst"))
        .agg(F.max("scores").alias("score"), F.max("is_known").alias("is_known"))
        .filter("src != dst AND NOT is_known")
    )
    top_candidates = top_rows_per_group(
        candidates, ["src"], [desc("score"), "dst"], length
    )
    return top_candidates.select("src", "position", "dst", "score")


def top_new_links(scored_links: DataFrame, length: int) -> DataFrame:
    """Compute each page's exact top-N new links from known links with their degrees and rates."""
    candidate_lists = (
        scored_links.filter(col("dst_out_degree") > 0)
        .selectExpr(
            "dst AS src", "array(src) AS targets", "array(answer_rate) AS scores"
        )
        .union(_top_copy_candidates(scored_links, length))
        .withColumn("is_known", lit(False))
        .union(scored_links.selectExpr("src", "array(dst)", "array(0.0D)", "true"))
    )
    # One shuffle co-locates a page's candidates. For hubs, they are first pruned across many tasks.
    max_candidates = (
        F.pow("out_degree", 2) + col("out_degree") * length + col("in_degree")
    )
    is_hub = max_candidates > settings.get_rows_per_task(scored_links.sparkSession)
    hubs = Graph.from_links(scored_links).degrees().filter(is_hub)
    hubs = materialize(hubs.selectExpr("vertex_id AS src"))
    non_hub_candidates = lookup(candidate_lists, hubs, "src", "left_anti").repartition(
        "src"
    )
    hub_candidates = lookup(candidate_lists, hubs, "src", "left_semi")
    return _select_top_candidates(non_hub_candidates, length).union(
        _select_top_candidates(hub_candidates, length)
    )


def suggest_links(link_edges: DataFrame, cutoff: datetime, length: int) -> DataFrame:
    """Return the top new targets, as ``src, position, dst, score``, for each page with out-links.

    Only links seen before ``cutoff`` are used.
    """
    known_links = materialize(first_seen(link_edges.filter(col("seen_at") < cutoff)))
    # Safe to broadcast: degree buckets are logarithmic, so there are at most a few thousand types.
    rates = broadcast(estimate_link_rates(known_links))
    scored_links = (
        _add_link_features(known_links)
        .join(rates, _LINK_TYPE_COLUMNS, "left")
        .fillna(0.0, ["answer_rate", "copy_rate"])
    )
    return top_new_links(scored_links, length)


def suggestion_recall(
    suggestions: DataFrame, link_edges: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return one row: predictable ``future_links``, how many were ``suggested``, and ``recall``."""
    links = materialize(first_seen(link_edges))
    is_known = col("seen_at") < cutoff
    degrees = materialize(Graph.from_links(links.filter(is_known)).degrees())
    future_links = lookup_endpoints(links.filter(~is_known), degrees).filter(
        col("src_out_degree") > 0
    )
    return future_links.join(suggestions, ["src", "dst"], "left").agg(
        count("*").alias("future_links"),
        count("position").alias("suggested"),
        try_divide(count("position"), count("*")).alias("recall"),
    )
