"""Tests for queries that decompress pages, against a row-by-row reference implementation."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from linkloom.plans import crawl, files, reports, streams, upkeep
from tests.support import plain_crawl, plain_graph
from tests.support.compare import assert_rows
from tests.support.warehouse import encode_payload


@pytest.fixture(scope="module")
def plain(duck):
    return plain_crawl.Crawl(
        duck.execute(
            "SELECT doc_id, fetched_at, payload FROM crawl_records"
        ).fetchall(),
        duck.execute("SELECT doc_id, url FROM doc_urls ORDER BY line_no").fetchall(),
        duck.execute("SELECT url, vertex_id FROM url_index").fetchall(),
    )


def test_decode_pages(spark, tables, plain):
    expected = [(r.doc_id, r.fetched_at, r.html, r.status) for r in plain.records]
    assert_rows(crawl.decode_pages(spark, tables), expected)


def test_extract_links(spark, tables, plain):
    expected = [
        (record.doc_id, record.fetched_at, position, anchor, href, "mailto:" in anchor)
        for record in plain.records
        for position, (anchor, href) in enumerate(plain_crawl.anchors(record.html), 1)
    ]
    assert_rows(crawl.extract_links(spark, tables), expected)


def test_extract_links_custom_pattern(spark, tables, plain):
    pattern = re.compile(
        r"""<a\s+(?:[^>]*?\s)??href\s*=\s*["']?([^"'\s>]*)""", re.I | re.A
    )
    records = [
        record for record in plain.records if record.doc_id is not None and record.html
    ]
    match_counts = Counter(
        (r.doc_id, href) for r in records for href in pattern.findall(r.html)
    )
    default_matches = {
        (r.doc_id, href) for r in records for _, href in plain_crawl.anchors(r.html)
    }
    expected = [
        (*key, count, key not in default_matches) for key, count in match_counts.items()
    ]
    assert_rows(crawl.extract_links_custom_pattern(spark, tables), expected)


def test_distinct_page_links(spark, tables, plain):
    assert_rows(crawl.distinct_page_links(spark, tables), plain.links)


def test_build_url_index(spark, tables, plain):
    assert_rows(files.build_url_index(spark, tables), enumerate(sorted(plain.urls)))


def test_build_link_graph(spark, tables, plain):
    expected = [
        (vertex, " ".join(map(str, sorted(targets))) or "HANG", len(targets))
        for vertex, targets in plain.out_lists(plain.site_ids).items()
    ]
    assert_rows(files.build_link_graph(spark, tables), expected)


def expected_top_lists(adjacency):
    scores = (plain_graph.pagerank(adjacency, 10), *plain_graph.hits(adjacency, 10))
    for metric, by_url in zip(("rank", "authority", "hub"), scores):
        top_pages = sorted(
            (-float(f"{score:.8e}"), url) for url, score in by_url.items()
        )[:30]
        yield from (
            (metric, n, url, float(by_url[url]))
            for n, (_, url) in enumerate(top_pages, 1)
        )


def test_rank_site(spark, tables, plain):
    adjacency = plain.out_lists(
        {url: url for url in plain.urls if plain_crawl.on_site(url)}
    )
    assert_rows(files.rank_site(spark, tables), expected_top_lists(adjacency))


def test_rank_page_table(spark, tables, duck):
    pages = duck.execute(
        "SELECT page_id, url, coalesce(html, '') FROM pages"
    ).fetchall()
    fetches = [(page_id, None, encode_payload(html)) for page_id, _, html in pages]
    reference = plain_crawl.Crawl(fetches, [page[:2] for page in pages])
    adjacency = reference.out_lists({url: url for url in reference.urls})
    assert_rows(reports.rank_page_table(spark, tables), expected_top_lists(adjacency))


def test_broken_links(spark, tables, plain):
    ok_urls = {record.url for record in plain.records if record.status == "ok"}
    failures = Counter(
        record.url for record in plain.records if record.url not in ok_urls
    )
    expected = {
        (src, dst, failures[dst]) for _, src, dst in plain.links if dst in failures
    }
    assert_rows(crawl.broken_links(spark, tables), expected)


def test_crawl_frontier(spark, tables, plain):
    fetched = {page.url for page in plain.pages}
    referrers = defaultdict(set)
    for _, source, target in plain.links:
        if plain_crawl.on_site(target) and target not in fetched:
            referrers[target].add(source)
    queue = sorted(referrers.items(), key=lambda item: (-len(item[1]), item[0]))
    expected = [
        (n, url, len(pages), min(pages)) for n, (url, pages) in enumerate(queue, 1)
    ]
    assert_rows(crawl.crawl_frontier(spark, tables), expected)


def expected_link_changes(reference):
    targets_by_fetch = defaultdict(set)
    for page in reference.pages:
        if page.fetched_at and page.status == "ok":
            targets_by_fetch[page.doc_id, page.fetched_at] |= page.targets
    return [
        (*current_key, previous_key[1], len(new - old), len(old - new), len(old & new))
        for (previous_key, old), (current_key, new) in pairwise(
            sorted(targets_by_fetch.items())
        )
        if previous_key[0] == current_key[0]
    ]


def test_link_changes_between_fetches(spark, tables, plain):
    assert_rows(
        crawl.link_changes_between_fetches(spark, tables), expected_link_changes(plain)
    )


@pytest.mark.parametrize("options", [{}, {"prior_days": 2.5, "weekly_fetches": 7}])
def test_recrawl_schedule(spark, tables, duck, plain, options):
    urls = {
        page.doc_id: page.url for page in plain.pages if plain_crawl.on_site(page.url)
    }
    changes, days = Counter(), defaultdict(float)
    for doc_id, fetched_at, previous_at, added, removed, _ in expected_link_changes(
        plain
    ):
        changes[urls.get(doc_id)] += bool(added or removed)
        days[urls.get(doc_id)] += (fetched_at - previous_at).total_seconds() / 86400
    saved_ranks = dict(
        duck.execute("SELECT vertex_id, rank_score FROM saved_scores").fetchall()
    )
    min_rank = min(filter(None, saved_ranks.values()), default=1.0)
    ranks = {
        url: saved_ranks.get(plain.index.get(url)) or min_rank for url in urls.values()
    }
    rates = {
        url: (changes[url] + 1) / (days[url] + options.get("prior_days", 30))
        for url in ranks
    }
    weights = {url: math.sqrt(ranks[url] * rates[url]) for url in ranks}
    budget = options.get("weekly_fetches", len(ranks))
    total_weight = sum(weights.values())
    expected = [
        (
            url,
            ranks[url],
            changes[url],
            days[url],
            rates[url],
            168 * total_weight / (budget * weight),
        )
        for url, weight in weights.items()
    ]
    assert_rows(crawl.recrawl_schedule(spark, tables, **options), expected)


def test_merge_url_index_is_idempotent(spark, tables, plain, tmp_path):
    next_id = max(plain.index.values(), default=-1) + 1
    added = enumerate(sorted(plain.urls - set(plain.index)), next_id)
    expected = [(vertex, url, False) for url, vertex in plain.index.items()]
    expected += [(vertex, url, True) for vertex, url in added]
    for _ in range(2):
        assert_rows(
            upkeep.merge_url_index(spark, tables, output=str(tmp_path)), expected
        )


def test_merge_recrawled_edges_is_idempotent(spark, tables, duck, plain, tmp_path):
    recrawled = {
        plain.site_ids.get(page.url) for page in plain.pages if page.status == "ok"
    }
    old = plain_graph.out_lists(
        duck.execute("SELECT src, dst FROM link_edges").fetchall()
    )
    new = {
        src: dsts
        for src, dsts in plain.out_lists(plain.site_ids).items()
        if src in recrawled
    }
    merged = Counter(
        (src, dst) for src, targets in (old | new).items() for dst in targets
    )
    expected = [
        (src, dst, count, src in recrawled) for (src, dst), count in merged.items()
    ]
    for _ in range(2):
        assert_rows(
            upkeep.merge_recrawled_edges(spark, tables, output=str(tmp_path)), expected
        )


def test_stream_link_graph(spark, tables, plain):
    ids = plain.site_ids
    pages_by_edge = defaultdict(list)
    for page in plain.pages:
        for target in page.targets:
            if page.url in ids and target in ids:
                pages_by_edge[ids[page.url], ids[target]].append(page)
    expected = []
    for edge, pages in pages_by_edge.items():
        timestamps = sorted(page.fetched_at for page in pages if page.fetched_at) or [
            None
        ]
        expected.append(
            (*edge, len({page.doc_id for page in pages}), timestamps[0], timestamps[-1])
        )
    assert_rows(streams.stream_link_graph(spark, tables), expected)


def test_stream_latest_pages(spark, tables, plain):
    valid_records = [
        r for r in plain.records if r.doc_id is not None and r.status == "ok"
    ]
    valid_records.sort(key=lambda r: (r.fetched_at is not None, r.fetched_at, r.html))
    latest_by_doc = {r.doc_id: (r.doc_id, r.fetched_at, r.html) for r in valid_records}
    assert_rows(streams.stream_latest_pages(spark, tables), latest_by_doc.values())


def test_link_history(spark, tables, plain):
    assert_rows(streams.link_history(spark, tables), plain.link_periods())


def test_build_search_index(spark, tables, duck, plain):
    valid_pages = [
        page
        for page in plain.pages
        if page.status == "ok" and plain_crawl.on_site(page.url)
    ]
    valid_pages.sort(
        key=lambda page: (page.fetched_at is not None, page.fetched_at, page.html)
    )
    saved_ranks = dict(
        duck.execute("SELECT vertex_id, rank_score FROM saved_scores").fetchall()
    )
    inverted_index = defaultdict(list)
    for page in {page.doc_id: page for page in valid_pages}.values():
        runs = groupby(
            re.sub("<[^>]*>", " ", page.html), lambda c: c.isalpha() or c.isdecimal()
        )
        terms = Counter("".join(run).lower() for is_term, run in runs if is_term)
        for term, count in terms.items():
            inverted_index[term].append(
                (
                    page.doc_id,
                    page.url,
                    count,
                    saved_ranks.get(plain.index.get(page.url)),
                )
            )

    def posting_sort_key(posting):
        doc_id, url, _, rank = posting
        return rank is None, -(rank or 0), url.encode(), doc_id

    expected = [
        (term, position, *posting)
        for term, postings in inverted_index.items()
        for position, posting in enumerate(sorted(postings, key=posting_sort_key), 1)
    ]
    assert_rows(crawl.build_search_index(spark, tables), expected)


def test_stream_crawl_health(spark, tables, plain):
    hourly_docs = defaultdict(list)
    for record in set(plain.records):
        if record.fetched_at:
            hour = record.fetched_at.replace(minute=0, second=0, microsecond=0)
            hourly_docs[hour, record.status].append(record.doc_id)
    expected = [
        (*key, len(docs), len(set(docs) - {None})) for key, docs in hourly_docs.items()
    ]
    assert_rows(streams.stream_crawl_health(spark, tables), expected)
