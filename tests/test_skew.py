"""Tests that skew handling spreads hot keys across tasks without changing results."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from linkloom.jobs import graphs, scoring
from linkloom.operators import (
    adjacency,
    cocitation,
    hits,
    mirrors,
    ordering,
    ranking,
    skew,
)
from linkloom.operators.routing import routed
from linkloom.settings import overridden
from tests.support import plain_graph
from tests.support.compare import assert_rows, rows
from tests.support.five_pages import read_lines

pytestmark = pytest.mark.usefixtures("split_everything")

_random = random.Random(3)
# Vertex 0 is the source of a third of the edges, and vertex 1 the target of another third.
SKEWED_EDGES = [
    edge
    for vertex in range(2, 202)
    for edge in ((0, vertex), (vertex, 1), (vertex, _random.randrange(20)))
]


def largest_partition_share(df):
    sizes = [size for _, size in rows(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(table, how):
    keys = [7] * 100 + [None] * 100 + [9] * 100 + list(range(20))
    facts_df = table(list(enumerate(keys)), "_salt int, key bigint")
    names_df = table(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, name string"
    )
    assert len(skew.profile_keys(facts_df, "key").hot_hashes) == 3
    assert_rows(
        skew.lookup(facts_df, names_df, "key", how),
        rows(facts_df.join(names_df, "key", how)),
    )


@pytest.mark.parametrize("lookup", [skew.lookup, skew.wide_lookup])
def test_lookup_spreads_hot_key_across_partitions(spark, lookup):
    facts_df = spark.range(3000).withColumn("key", expr("if(id < 2000, 0, id)"))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(facts_df, spark.range(3000).toDF("key"), ["key"])
        assert largest_partition_share(joined_df) < 0.45


def test_tiled_join_handles_skew_on_both_sides(spark):
    left_df = spark.range(120).selectExpr("id AS a", "if(id < 100, 0, id) AS key")
    right_df = left_df.toDF("b", "key")
    joined_df = skew.tiled_join(left_df, right_df, "key")
    assert_rows(joined_df, rows(left_df.join(right_df, "key")))
    assert largest_partition_share(joined_df) < 0.45


def test_router_spreads_hot_source_edges_across_partitions(graph_of):
    with routed(graph_of([(0, dst) for dst in range(1000)]).edges()) as router:
        assert largest_partition_share(router.edges) < 0.45


def test_scores_match_reference_with_hot_source_and_target(graph_of):
    graph = graph_of(SKEWED_EDGES)
    adjacency_lists = plain_graph.out_lists(SKEWED_EDGES)
    assert_rows(
        ranking.surfer_ranks(graph, iterations=3),
        plain_graph.pagerank(adjacency_lists, 3).items(),
    )
    authorities, hubs = plain_graph.hits(adjacency_lists, 3)
    expected = [
        (vertex, authorities.get(vertex), hubs.get(vertex))
        for vertex in adjacency_lists
    ]
    assert_rows(hits.hits(graph, iterations=3), expected)


def test_chunked_adjacency_list_is_written_as_single_row(spark, graph_of, tmp_path):
    edges = SKEWED_EDGES + [(0, 50)] * 60
    forward_lists = plain_graph.out_lists(edges)

    def format_adjacency(adjacency_lists):
        return sorted(
            (str(v), " ".join(map(str, sorted(ids))) or "HANG")
            for v, ids in adjacency_lists.items()
        )

    def read_adjacency(subdir, field_index):
        lines = (line.split("\t") for line in read_lines(tmp_path / subdir))
        return sorted((fields[0], fields[field_index].strip()) for fields in lines)

    adjacency_path = str(tmp_path / "adjacency")
    output_dir = str(tmp_path)
    result_df = graphs.export_adjacency(graph_of(edges), adjacency_path)
    assert_rows(
        result_df,
        [
            (int(v), ids, len(forward_lists[int(v)]))
            for v, ids in format_adjacency(forward_lists)
        ],
    )
    graphs.build_reverse_graph(spark, adjacency_path, output_dir)
    scoring.rank_pages(spark, adjacency_path, output_dir, iterations=1, files=3)
    scoring.score_hubs_authorities(
        spark, adjacency_path, output_dir, iterations=1, files=1
    )
    reverse_rows = format_adjacency(plain_graph.reverse(forward_lists))
    assert (
        read_adjacency("adjacency", 1)
        == read_adjacency("ranks/iteration=0", 2)
        == format_adjacency(forward_lists)
    )
    assert read_adjacency("reverse_adjacency", 1) == reverse_rows
    assert read_adjacency("authority/iteration=0", 1) == [
        row for row in reverse_rows if row[1] != "HANG"
    ]
    assert [
        len(list(tmp_path.glob(f"{name}/*/part-*"))) for name in ("ranks", "hub")
    ] == [3, 1]


def test_raises_when_adjacency_list_exceeds_size_limit(graph_of, monkeypatch):
    monkeypatch.setattr(adjacency, "MAX_LIST_BYTES", 500)
    with pytest.raises(ValueError, match="vertex 1 has"):
        adjacency.AdjacencyLists(graph_of(SKEWED_EDGES)).sources()


def test_detects_all_hot_keys_with_high_partition_count(spark):
    facts_df = spark.range(1500 * 50).selectExpr("id % 1500 AS key")
    with overridden(spark, {"spark.sql.shuffle.partitions": "2000"}):
        assert len(skew.profile_keys(facts_df, "key").hot_hashes) == 1500


def test_row_numbers_and_running_sums_continue_across_range_partitions(spark, table):
    words = [f"{letter}{n}" for letter in "aZé\uffff\U0001f600" for n in range(20)]
    df = table([(word, len(word)) for word in words], "word string, size bigint")
    sorted_words = sorted(words, key=str.encode)
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = ordering.number_rows(df.drop("size"), ["word"], "n", start=5)
        running_sums_df, totals = ordering.running_sums(df, ["word"], so_far="size")
    assert_rows(numbered_df, zip(sorted_words, range(5, 105)))
    assert_rows(
        running_sums_df.drop("size"),
        zip(sorted_words, accumulate(map(len, sorted_words))),
    )
    assert totals == {"so_far": sum(map(len, words))}


def test_top_n_is_exact_above_window_group_limit_threshold(spark):
    numbers_df = spark.range(200).selectExpr("id", "id < 190 AS is_hot")
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        top_df = ordering.top_rows_per_group(numbers_df, ["is_hot"], [desc("id")], 2)
        assert_rows(
            top_df, [(189, True, 1), (188, True, 2), (199, False, 1), (198, False, 2)]
        )


def test_cocitation_is_exact_when_large_sources_are_handled_separately(graph_of):
    rng = random.Random(5)
    sitemap_edges = [
        (src, dst) for src in range(100, 105) for dst in rng.sample(range(60), 30)
    ]
    edges = sitemap_edges + [
        (src, rng.randrange(60)) for src in range(150) for _ in range(4)
    ]
    result_df = cocitation.find_cocited_pages(
        graph_of(edges), min_shared=3, large_source=10
    )
    assert_rows(result_df, plain_graph.cocited(plain_graph.out_lists(edges), 3))


def test_near_duplicate_search_is_exact_with_many_duplicates_and_shared_menu(graph_of):
    menu_targets = list(range(7))
    link_sets = (
        [[*menu_targets, 7]] * 30
        + [[*menu_targets, 100 + n] for n in range(30)]
        + [list(range(10))] * 8
    )
    link_sets += [
        list(range(start, end + 10)) for start, end in pairwise(range(200, 220))
    ]
    edges = [(page, dst) for page, targets in enumerate(link_sets) for dst in targets]
    result_df = mirrors.near_duplicate_link_sets(graph_of(edges), 0.8, 8)
    assert_rows(
        result_df, plain_graph.similar_sets(plain_graph.out_lists(edges), 0.8, 8)
    )


def test_pages_linking_only_to_popular_targets_generate_few_candidate_pairs(graph_of):
    rng = random.Random(7)
    link_sets = [rng.sample(range(60), 10) for _ in range(1000)]
    link_sets += [*link_sets[:20], *(targets[:8] for targets in link_sets[20:120])]
    edges = [
        (page, dst) for page, targets in enumerate(link_sets, 100) for dst in targets
    ]
    graph = graph_of(edges)
    assert (
        mirrors._generate_candidate_pairs(graph.edges(), 0.8).count()
        < 0.01 * len(link_sets) ** 2 / 2
    )
    result_df = mirrors.near_duplicate_link_sets(graph, 0.8, 8)
    assert_rows(
        result_df, plain_graph.similar_sets(plain_graph.out_lists(edges), 0.8, 8)
    )


def test_exact_near_duplicate_search_does_not_use_signatures(graph_of, monkeypatch):
    monkeypatch.delattr(mirrors, "_bands")
    rng = random.Random(8)
    edges = [
        (page, dst) for page in range(100, 250) for dst in rng.sample(range(14), 9)
    ]
    result_df = mirrors.near_duplicate_link_sets(graph_of(edges), 0.8, 8, exact=True)
    assert_rows(
        result_df, plain_graph.similar_sets(plain_graph.out_lists(edges), 0.8, 8)
    )
