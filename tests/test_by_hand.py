"""Tests for named queries on small synthetic tables with hand-computed results."""

import math

import pytest

from linkloom.plans import crawl, files, links, reports, scoring, upkeep
from linkloom.sources.tables import SCHEMAS
from tests.support.compare import assert_rows
from tests.support.warehouse import SITE, at, encode_payload

# With one edge from a to the dangling vertex b and all teleports going to a, the rank of a follows
# x -> 1 - 0.85 x, starting at 1. With uniform teleports, it follows x -> 0.5 - 0.425 x from 0.5.
SEEDED_RANK = 1 / 1.85 + (1 - 1 / 1.85) * 0.85**10
UNSEEDED_RANK = 0.5 / 1.425 + (0.5 - 0.5 / 1.425) * 0.425**10


@pytest.fixture
def warehouse(table, tmp_path):
    """Provide a function that writes null-padded rows as Parquet and returns the directory."""

    def write_tables(**tables):
        for name, rows in tables.items():
            num_columns = SCHEMAS[name].count(",") + 1
            padded_rows = [(*row, *[None] * (num_columns - len(row))) for row in rows]
            table(padded_rows, SCHEMAS[name]).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def four_pages(warehouse):
    """Page 1 links twice to 2 and once to 3, 2 to itself and to 3; page 4 has no links."""
    return warehouse(
        link_edges=[(1, 2), (1, 2), (1, 3), (2, 2), (2, 3), (None, 4), (None, None)],
        saved_scores=[
            (1, 0.3, 7.0, 2.0),
            (2, 0.4, 5.0, None),
            (3, None, None, 9.0),
            (99, 1.0),
        ],
        url_index=[(1, f"{SITE}/a"), (3, f"{SITE}/c")],
    )


def test_single_pagerank_iteration(spark, four_pages):
    # Each page gets 0.15 / 4 + 0.85 * 0.5 / 4 = 0.14375, plus 0.85 of its inbound contributions.
    expected = [(1, 0.3, 0.0, 0.14375), (2, 0.4, 0.4, 0.48375), (3, 0.25, 0.3, 0.39875)]
    assert_rows(
        scoring.rank_step(spark, four_pages), [*expected, (4, 0.25, 0.0, 0.14375)]
    )


def test_single_hits_iteration_uses_only_previous_scores(spark, four_pages):
    expected = [(1, None, 5.0 + 5 + 1), (2, 2.0 + 2 + 1, 5.0 + 1), (3, 2.0 + 1, None)]
    assert_rows(scoring.hub_authority_step(spark, four_pages), expected)


def test_records_get_latest_valid_url_or_first_rejection_reason(spark, warehouse):
    payload = encode_payload("page")
    fetched_at = at(3, 1)
    lines = [
        (1, 7, f"{SITE}/old"),
        (2, 7, "https://Site.example/a/../New/"),
        (3, 7, "no url"),
    ]
    tables = warehouse(
        crawl_records=[
            *[(7, payload, fetched_at)] * 2,
            (7, "!"),
            (7, ""),
            (8, payload),
            (None, None),
        ],
        doc_urls=[*lines, (4, 8, None), (5, None, SITE)],
    )
    url = f"{SITE}/new"
    accepted = [(7, fetched_at, url, "accepted")] * 2 + [(7, None, url, "accepted")]
    rejected = [
        (7, None, url, "no_payload"),
        (8, None, None, "no_url"),
        (None, None, None, "no_id"),
    ]
    assert_rows(crawl.attach_page_urls(spark, tables), accepted + rejected)


def test_encode_edges_counts_internal_links_once_per_fetch(spark, warehouse):
    hrefs = {
        1: ["/b", "/B/", "/a", "/unlisted", "http://other.example", "mailto:b"],
        2: ["/b"],
    }
    tables = warehouse(
        raw_anchors=[
            (fetch, f"{SITE}/a", f'<a href="{href}"', href)
            for fetch in hrefs
            for href in hrefs[fetch]
        ],
        url_index=[(10, f"{SITE}/a"), (20, f"{SITE}/b"), (30, "http://other.example")],
    )
    assert_rows(links.encode_edges(spark, tables), [(10, 20, 2), (10, 10, 1)])


def test_top_pages_breaks_ties_by_url_and_limits_to_thirty(spark, warehouse):
    urls = {page: f"{SITE}/{99 - page}" for page in range(40)}
    scores = [(0, 0.9, None, 2.0), (1, 0.1, None, 3.0), (77, 1.0, 1.0, 1.0)]
    tables = warehouse(
        saved_scores=scores + [(page, 0.5) for page in range(2, 40)],
        url_index=list(urls.items()),
    )
    tied = [("rank", 41 - page, page, urls[page], 0.5) for page in range(39, 10, -1)]
    hubs = [("hub", 1, 1, urls[1], 3.0), ("hub", 2, 0, urls[0], 2.0)]
    assert_rows(
        reports.top_pages(spark, tables), [("rank", 1, 0, urls[0], 0.9), *tied, *hubs]
    )


def test_topic_rank_trust_and_distrust(spark, warehouse):
    tables = warehouse(
        link_edges=[(1, 2), (3, None)],
        topic_pages=[
            ("trusted", 1),
            ("trusted", 1),
            ("trusted", 99),
            ("ends", 2),
            ("ends", 3),
        ],
        spam_reviews=[(2, True), (2, None), (3, True), (3, False)],
    )
    topic_ranks = [
        ("trusted", 1, SEEDED_RANK),
        ("trusted", 2, 1 - SEEDED_RANK),
        ("ends", 2, 0.5),
        ("ends", 3, 0.5),
    ]
    assert_rows(scoring.topic_rank(spark, tables), topic_ranks)
    trust_scores = [
        (1, SEEDED_RANK, 1 - SEEDED_RANK),
        (2, 1 - SEEDED_RANK, SEEDED_RANK),
        (3, 0.0, 0.0),
    ]
    assert_rows(scoring.trust_and_distrust(spark, tables), trust_scores)


def test_ranks_within_and_between_hosts(spark, warehouse):
    hrefs = ["/x", "/x", "http://b.example/y"]
    tables = warehouse(
        raw_anchors=[
            (1, "http://a.example", f'<a href="{href}"', href) for href in hrefs
        ]
    )
    page_ranks = [
        (1, "http://a.example/x", 1 - UNSEEDED_RANK),
        (2, "http://a.example", UNSEEDED_RANK),
    ]
    assert_rows(
        scoring.rank_each_site(spark, tables),
        [("a.example", *row) for row in page_ranks],
    )
    host_ranks = [("a.example", UNSEEDED_RANK), ("b.example", 1 - UNSEEDED_RANK)]
    assert_rows(scoring.host_rank(spark, tables), host_ranks)


def test_normalized_hits_scores_with_duplicate_edge(spark, warehouse):
    tables = warehouse(link_edges=[(1, 2), (1, 2), (1, 3), (4, None)])
    expected = [
        (1, 0.0, 1.0),
        (2, 2 / math.sqrt(5), 0.0),
        (3, 1 / math.sqrt(5), 0.0),
        (4, 0.0, 0.0),
    ]
    assert_rows(scoring.normalized_hubs_authorities(spark, tables), expected)


def test_metric_agreement_with_anticorrelated_and_tied_scores(spark, warehouse):
    scores = [
        (1, 0.1, 9.0, 1.0),
        (2, 0.2, 5.0, 1.0),
        (3, 0.3, 2.0, 4.0),
        (4, 0.4, None, None),
    ]
    rho = math.sqrt(3) / 2
    expected = [
        ("rank", "authority", -1.0),
        ("rank", "hub", rho),
        ("authority", "hub", -rho),
    ]
    actual_df = reports.metric_agreement(spark, warehouse(saved_scores=scores))
    assert_rows(
        actual_df,
        [(first, second, 3, spearman, 3) for first, second, spearman in expected],
    )


def test_load_state_files_quarantines_invalid_lines(spark, warehouse):
    tables = warehouse(
        rank_state_lines=[(1, "7\t2.5E-1\t1  1"), (2, "8\tHANG"), (3, "9\t0,5\t1")],
        hub_authority_lines=[
            (1, "hub", "7\t1 2 3 \t4.0"),
            (2, "authority", "7\t1 \tNaN"),
        ],
    )
    valid = [
        ("rank", 1, True, 7, 0.25, 2),
        ("rank", 2, True, 8, None, 0),
        ("hub", 1, True, 7, 4.0, 3),
    ]
    invalid = [("rank", 3, "9\t0,5\t1"), ("authority", 2, "7\t1 \tNaN")]
    actual_df = files.load_state_files(spark, tables, output=tables)
    assert_rows(
        actual_df, valid + [(*row[:2], False, None, None, None) for row in invalid]
    )
    assert_rows(spark.read.parquet(f"{tables}/quarantine/lines"), invalid)


def test_converts_adjacency_lines_to_edge_and_vertex_tables(spark, warehouse):
    tables = warehouse(adjacency_lines=[(1, "1\t2 2"), (2, "3\tHANG"), (3, "4\t5 x")])
    assert_rows(files.adjacency_to_edges(spark, tables, output=tables), [(1, 1, 2)] * 2)
    assert_rows(spark.read.parquet(f"{tables}/vertices"), [(1,), (2,), (3,)])
    assert_rows(spark.read.parquet(f"{tables}/quarantine/lines"), [(3, "4\t5 x")])


def test_compact_vertex_ids_writes_index_and_quarantines_unmatched_edges(
    spark, warehouse
):
    tables = warehouse(
        url_index=[
            (10, "http://b.example"),
            (20, "http://a.example"),
            (30, "http://unused.example"),
        ],
        link_edges=[(10, 20), (10, 20), (10, 99)],
    )
    assert_rows(
        upkeep.compact_vertex_ids(spark, tables, output=tables), [(1, 0, 10, 20, 2)]
    )
    index_df = spark.read.parquet(f"{tables}/url_index").select(
        "vertex_id", "url", "old_id"
    )
    assert_rows(index_df, [(0, "http://a.example", 20), (1, "http://b.example", 10)])
    quarantined_df = spark.read.parquet(f"{tables}/quarantine/edges")
    assert_rows(quarantined_df.select("old_src", "old_dst"), [(10, 99)])
