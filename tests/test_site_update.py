"""Tests for merging a crawl into a site's index and graph and publishing the result atomically."""

from pathlib import Path

import pytest

from linkloom import cli
from linkloom.jobs import site_update
from linkloom.operators import indexing
from linkloom.plans import upkeep
from linkloom.sources.snapshots import VersionedFileSets
from tests.support import five_pages, plain_crawl, plain_graph, warehouse
from tests.support.compare import assert_rows
from tests.support.five_pages import collect_by_vertex, read_lines, write_lines


def expected_merge_result(conn):
    """Return the expected merged index, new index entries and merged adjacency lists."""
    reference_crawl = plain_crawl.Crawl(
        conn.execute(
            "SELECT doc_id, fetched_at, payload FROM crawl_records"
        ).fetchall(),
        conn.execute("SELECT doc_id, url FROM doc_urls ORDER BY line_no").fetchall(),
    )
    index = dict(conn.execute("SELECT vertex_id, url FROM url_index").fetchall())
    old_adjacency = plain_graph.out_lists(
        conn.execute("SELECT src, dst FROM link_edges").fetchall()
    )
    new_entries = dict(
        enumerate(
            sorted(reference_crawl.urls - set(index.values())),
            max([-1, *index, *old_adjacency]) + 1,
        )
    )
    id_by_url = {
        url: vertex
        for vertex, url in (index | new_entries).items()
        if plain_crawl.on_site(url)
    }
    recrawled_ids = {
        id_by_url.get(page.url) for page in reference_crawl.pages if page.status == "ok"
    }
    new_adjacency = {
        src: targets
        for src, targets in reference_crawl.out_lists(id_by_url).items()
        if src in recrawled_ids
    }
    edges = [
        (src, dst)
        for src, targets in (old_adjacency | new_adjacency).items()
        for dst in [None, *targets]
    ]
    return index | new_entries, new_entries, plain_graph.out_lists(edges)


@pytest.mark.parametrize("name", ["sf0.01", warehouse.EMPTY])
def test_update_site_ranking(spark, tmp_path, name):
    tables = warehouse.get_or_create_warehouse(name, tmp_path)
    output_dir = tmp_path / "out"
    index, new_entries, adjacency_lists = expected_merge_result(
        warehouse.connect(tables)
    )
    ranks = plain_graph.pagerank(
        adjacency_lists, 10, vertex_count=3286223, keep_isolated=False
    )
    authorities, hubs = plain_graph.hits(adjacency_lists, 10)
    expected = [
        (vertex, index.get(vertex), vertex in new_entries, rank)
        + tuple(
            float(hits_scores[vertex]) if vertex in hits_scores else None
            for hits_scores in (authorities, hubs)
        )
        for vertex, rank in ranks.items()
    ]
    assert_rows(
        upkeep.update_site_ranking(spark, tables, output=str(output_dir)), expected
    )

    version_dir = Path(VersionedFileSets(spark, str(output_dir)).current())
    assert set(read_lines(version_dir / "url_index")) == {
        f"{id}\t{url}" for id, url in index.items()
    }
    assert len(read_lines(version_dir / "adjacency")) == len(adjacency_lists)
    for metric, scores in {
        "rank": ranks,
        "authority": authorities,
        "hub": hubs,
    }.items():
        assert len(read_lines(version_dir / metric)) == len(scores)
        assert len(list((version_dir / metric).glob("part-*"))) == (5 if scores else 1)
        ranked_urls = sorted(
            (-float(f"{scores[id]:.8e}"), index[id]) for id in scores.keys() & index
        )
        assert read_lines(version_dir / "top" / metric) == [
            url for _, url in ranked_urls[:30]
        ]


def test_failed_update_keeps_previous_version_and_retry_succeeds(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    published = VersionedFileSets(spark, str(output_dir))
    first_version_dir = output_dir / "version=0"
    # The last record is synthetic and deliberately invalid.
    crawl_path = write_lines(tmp_path / "crawl.txt", [*five_pages.CRAWL_LINES, "10"])
    urls_path = write_lines(tmp_path / "urls.txt", five_pages.URL_LINES)

    def run_update(index_path, adjacency_path):
        paths = dict(
            crawl=crawl_path,
            urls=urls_path,
            index=index_path,
            adjacency=adjacency_path,
            output=output_dir,
        )
        options = [
            f"--site={five_pages.SITE}",
            "--vertex-count=6",
            "--keep-isolated",
            "--files=2",
        ]
        options += [f"--{name}={path}" for name, path in paths.items()]
        return cli.main(["update-site-ranking", *options])

    def failing_publish(*_):
        raise OSError("stopped")

    index_path = write_lines(tmp_path / "index.txt", five_pages.INDEX_LINES[:2])
    assert (
        run_update(index_path, write_lines(tmp_path / "adjacency.txt", ["1\t0 0"])) == 0
    )
    with monkeypatch.context() as patch:
        patch.setattr(site_update, "publish_top_lists", failing_publish)
        assert (
            run_update(first_version_dir / "url_index", first_version_dir / "adjacency")
            == 1
        )
    assert published.current() == str(first_version_dir)

    assert (
        run_update(first_version_dir / "url_index", first_version_dir / "adjacency")
        == 0
    )
    assert published.current() == str(output_dir / "version=2")
    for version_dir in (first_version_dir, output_dir / "version=2"):
        assert sorted(read_lines(version_dir / "url_index")) == five_pages.INDEX_LINES
        assert (
            sorted(read_lines(version_dir / "adjacency")) == five_pages.ADJACENCY_LINES
        )
        assert len(list(version_dir.glob("rank/part-*"))) == 2
        scores_df = spark.read.parquet(str(version_dir / "scores"))
        assert collect_by_vertex(scores_df, "rank_score") == pytest.approx(
            five_pages.RANKS[10]
        )
        quarantined_df = spark.read.parquet(str(version_dir / "quarantine" / "records"))
        assert_rows(quarantined_df.select("doc_id", "status"), [(10, "no_payload")])


def test_raises_when_vertex_ids_are_exhausted(table):
    index_df = table([(0, "http://a.example")], "vertex_id bigint, url string")
    used_ids_df = table([(warehouse.LARGEST_ID,)], "vertex_id bigint")
    with pytest.raises(ValueError, match="No vertex id is left"):
        indexing.new_index_entries(
            index_df, table([("http://b.example",)], "url string"), used_ids_df
        )
