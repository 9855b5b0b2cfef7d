"""Tests for building and searching the inverted index, using synthetic pages."""

import pytest

from linkloom import cli
from linkloom.operators.search import search, word_index
from linkloom.sources.snapshots import write_table
from tests.support.compare import assert_rows, rows


@pytest.fixture
def index_of(table):
    """Return a factory that indexes ``doc_id, url, html`` rows, given a partial URL-to-rank map."""

    def build_index(pages, ranks):
        return word_index(
            table(pages, "doc_id bigint, url string, html string"),
            table(list(enumerate(ranks)), "vertex_id bigint, url string"),
            table(
                list(enumerate(ranks.values())), "vertex_id bigint, rank_score double"
            ),
        )

    return build_index


def test_tokenizes_alphanumeric_text_outside_tags(index_of):
    html = "A<b\nx>a&amp;ΟΔΟΣ 42_٣ ½ > b<<i>c" + " <" * 300_000 + "end"
    term_counts = {
        "a": 2,
        "amp": 1,
        "οδος": 1,
        "42": 1,
        "٣": 1,
        "b": 1,
        "c": 1,
        "end": 1,
    }
    index_df = index_of([(1, "u", html), (2, "v", ""), (3, "w", None)], {})
    assert_rows(index_df.select("term", "occurrences"), term_counts.items())


def test_common_term_positions_are_consecutive_across_blocks(
    index_of, split_everything
):
    pages = [(n, f"u{n}", "all" + " some" * (n % 500 == 7)) for n in range(1500)]
    index_df = index_of(pages, {f"u{n}": n / 1500 for n in range(1500)})
    common_postings = [("all", 1500 - n, n) for n in range(1500)]
    rare_postings = [("some", 1, 1007), ("some", 2, 507), ("some", 3, 7)]
    assert_rows(
        index_df.select("term", "position", "doc_id"), common_postings + rare_postings
    )


def test_search_requires_all_terms_and_orders_by_rank(spark, index_of, tmp_path):
    pages = [
        (1, "unranked", "red wine"),
        (3, "b", "Wine, red red"),
        (2, "b", "red wine"),
    ]
    pages += [(4, "a", "red wine"), (5, "best", "red"), (6, "zero", "wine <i>red</i>")]
    write_table(index_of([(9, "old", "red wine")], {}), f"{tmp_path}/index")
    ranks = {"a": 0.5, "b": 0.5, "best": 0.9, "zero": 0.0}
    index_df = write_table(index_of(pages, ranks), f"{tmp_path}/index")
    expected = [(1, 4, 2), (2, 2, 2), (3, 3, 3), (4, 6, 2), (5, 1, 2)]
    assert (
        rows(search(index_df, "RED wine, red!")["position", "doc_id", "occurrences"])
        == expected
    )
    assert search(index_df, "red beer").isEmpty() and search(index_df, "?").isEmpty()
    options = ["--search-index", f"{tmp_path}/index", "--words", "red", "--length", "1"]
    assert cli.main(["search-site", *options, "--output", str(tmp_path)]) == 0
    assert_rows(spark.read.parquet(f"{tmp_path}/matches"), [(1, 5, "best", 1, 0.9)])
