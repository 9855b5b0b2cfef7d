"""Tests for batch jobs and the CLI: output files, invalid input and failure recovery."""

import inspect
from pathlib import Path

import pytest

from linkloom import cli
from linkloom.jobs import graphs, restartable, scoring, top_lists
from linkloom.operators.ranking import RankOptions
from linkloom.plans.catalog import QUERIES
from linkloom.sources import text
from tests.support import five_pages
from tests.support.compare import assert_rows
from tests.support.five_pages import (
    RANKS,
    SITE,
    URLS,
    collect_by_vertex,
    read_lines,
    write_lines,
)
from tests.support.warehouse import page


class Stop(Exception):
    """Raised to simulate a job failing mid-run."""


def stop(*_arguments, **_options):
    raise Stop


def get_file_mtimes(folder: Path):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture
def crawl_files(tmp_path):
    crawl_path = write_lines(tmp_path / "crawl.txt", five_pages.CRAWL_LINES)
    return crawl_path, write_lines(tmp_path / "urls.txt", five_pages.URL_LINES)


@pytest.fixture
def adjacency(tmp_path):
    return write_lines(tmp_path / "adjacency.txt", five_pages.ADJACENCY_LINES)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_index_job_quarantines_and_overwrites_only_its_own_output(
    spark, tmp_path, crawl_files, out
):
    # The three invalid records are synthetic.
    invalid_lines = [f"x\t{page('/lost')}", "10", f"99\t{page('/lost')}"]
    crawl_path = write_lines(
        tmp_path / "dirty.txt", five_pages.CRAWL_LINES + invalid_lines
    )
    (out / "url_index").mkdir(parents=True)
    write_lines(out / "url_index" / "part-old", ["0\thttp://stale.example"])
    unrelated_file = Path(write_lines(out / "notes.txt", ["keep me"]))
    command = [
        "build-url-index",
        "--crawl",
        crawl_path,
        "--urls",
        crawl_files[1],
        "--output",
        str(out),
    ]

    assert cli.main([*command, "--strict"]) == 1
    assert read_lines(out / "url_index") == ["0\thttp://stale.example"]

    assert cli.main([*command, "--files", "2"]) == 0
    assert read_lines(out / "url_index") == five_pages.INDEX_LINES
    assert len(list(out.glob("url_index/part-*"))) == 2 and unrelated_file.exists()
    quarantined_df = spark.read.parquet(str(out / "quarantine" / "records"))
    expected = [
        (None, "no_id", page("/lost")),
        (10, "no_payload", None),
        (99, "no_url", None),
    ]
    assert_rows(quarantined_df.select("doc_id", "status", "stray_payload"), expected)


def test_graph_job_quarantines_unindexed_pages(spark, tmp_path, crawl_files, out):
    index_path = write_lines(tmp_path / "index.txt", five_pages.INDEX_LINES[1:])
    graphs.build_link_graph(spark, *crawl_files, index_path, SITE, str(out))
    assert sorted(read_lines(out / "adjacency")) == [
        "1\t2",
        "2\t2 3",
        "3\tHANG",
        "4\t2",
        "5\tHANG",
    ]
    assert_rows(
        spark.read.parquet(str(out / "quarantine" / "unindexed_pages")), [(URLS[0],)]
    )


def test_reversing_twice_restores_original_graph(spark, tmp_path, out):
    # The invalid line is synthetic.
    adjacency = write_lines(
        tmp_path / "lines.txt", ["7\t1 x", *five_pages.ADJACENCY_LINES]
    )
    graphs.build_reverse_graph(spark, adjacency, str(out))
    assert sorted(read_lines(out / "reverse_adjacency")) == five_pages.REVERSE_LINES
    quarantined_df = spark.read.parquet(str(out / "quarantine" / "lines"))
    assert_rows(quarantined_df.select("line_text"), [("7\t1 x",)])
    graphs.build_reverse_graph(spark, str(out / "reverse_adjacency"), str(out))
    assert sorted(read_lines(out / "reverse_adjacency")) == five_pages.ADJACENCY_LINES


def test_pagerank_resumes_from_state_files(spark, tmp_path, adjacency, out):
    scoring.rank_pages(spark, adjacency, str(out), iterations=1)
    scoring.resume_rank(
        spark, str(out / "ranks" / "iteration=0"), str(tmp_path), iterations=1
    )
    for folder, iterations in ((out, 1), (tmp_path, 2)):
        fields = sorted(
            line.split("\t") for line in read_lines(folder / "ranks" / "iteration=0")
        )
        assert [
            f"{vertex}\t{targets}" for vertex, _, targets in fields
        ] == five_pages.ADJACENCY_LINES
        assert [float(rank) for _, rank, _ in fields] == pytest.approx(
            RANKS[iterations], abs=1e-9
        )


def test_failed_iteration_aborts_job(spark, adjacency, out, monkeypatch):
    original_write = text.write_rank_state

    def fail_on_second_iteration(ranks, adjacency_lists, path, num_files):
        (stop if path.endswith("=1") else original_write)(
            ranks, adjacency_lists, path, num_files
        )

    monkeypatch.setattr(text, "write_rank_state", fail_on_second_iteration)
    assert cli.main(["rank-pages", "--adjacency", adjacency, "--output", str(out)]) == 1
    assert [folder.name for folder in (out / "ranks").iterdir()] == ["iteration=0"]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_hits_resumes_from_state_files(spark, tmp_path, adjacency, out):
    scoring.score_hubs_authorities(spark, adjacency, str(out), iterations=2)
    hubs, authorities = (
        read_lines(out / metric / "iteration=0") for metric in ("hub", "authority")
    )
    assert sorted(hubs) == [
        "0\t1 2 \t2.0",
        "1\t2 \t1.0",
        "2\t0 2 3 \t3.0",
        "4\t2 \t1.0",
    ]
    assert sorted(authorities) == [
        "0\t2 \t1.0",
        "1\t0 \t1.0",
        "2\t0 1 2 4 \t4.0",
        "3\t2 \t1.0",
    ]
    state_paths = [str(out / metric / "iteration=1") for metric in ("hub", "authority")]
    scores = scoring.resume_hubs_authorities(
        spark, *state_paths, str(tmp_path), iterations=1
    )
    assert collect_by_vertex(scores, "authority_score") == five_pages.AUTHORITIES[3]
    assert collect_by_vertex(scores, "hub_score") == five_pages.HUBS[3]


def test_site_job_resumes_after_last_completed_stage(
    spark, crawl_files, out, monkeypatch
):
    def run():
        return top_lists.rank_site(
            spark, *crawl_files, SITE, str(out), length=3, iterations=2
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(top_lists, "hits", stop)
        run()
    mtimes_before = get_file_mtimes(out)
    assert any(path.parent.name == "ranks" for path in mtimes_before)

    run()
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    assert sorted(read_lines(out / "url_index")) == five_pages.INDEX_LINES
    assert sorted(read_lines(out / "adjacency")) == five_pages.ADJACENCY_LINES
    assert sorted(read_lines(out / "reverse_adjacency")) == five_pages.REVERSE_LINES
    for metric, top_vertices in (
        ("rank", [2, 0, 3]),
        ("authority", [2, 0, 3]),
        ("hub", [2, 0, 1]),
    ):
        assert read_lines(out / "top" / metric) == [
            URLS[vertex] for vertex in top_vertices
        ]

    write_lines(Path(crawl_files[0]), five_pages.CRAWL_LINES[:2])
    monkeypatch.setattr(top_lists, "links_of_crawl_files", stop)
    with pytest.raises(Stop):
        run()


def test_partial_rank_snapshot_is_overwritten(graph_of, out):
    graph = graph_of(five_pages.PAIRS)
    snapshots = restartable.rank_with_snapshots(graph, str(out), iterations=1)
    mtimes_before = get_file_mtimes(out)
    (out / "iteration=1").mkdir()
    (out / "iteration=1" / "part-0.parquet").write_text("cut off; made up for the test")
    assert snapshots.latest() == 0

    restartable.rank_with_snapshots(graph, str(out), iterations=2)
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    assert collect_by_vertex(snapshots.read(0), "rank_score") == pytest.approx(
        RANKS[1], abs=1e-9
    )
    assert collect_by_vertex(snapshots.read(), "rank_score") == pytest.approx(
        RANKS[2], abs=1e-9
    )


def test_rejects_snapshots_from_different_graph_or_options(graph_of, out):
    graph = graph_of([(1, 2), (2, 3)])
    other_graph = graph_of([(7, 8)])
    for job in (restartable.rank_with_snapshots, restartable.hits_with_snapshots):
        job(graph, str(out / job.__name__), iterations=1)
        with pytest.raises(ValueError, match="another graph"):
            job(other_graph, str(out / job.__name__), iterations=1)
    with pytest.raises(ValueError, match="other options"):
        restartable.rank_with_snapshots(
            graph, str(out / "rank_with_snapshots"), 2, RankOptions(0.5)
        )


def test_site_job_supports_fixed_vertex_count(spark, crawl_files, out):
    options = {"vertex_count": 10, "keep_isolated": False}
    top_df = top_lists.rank_site(spark, *crawl_files, SITE, str(out), **options).filter(
        "metric = 'rank'"
    )
    assert top_df.count() == 5
    assert top_df.filter("position = 1").first().score == pytest.approx(
        0.150036248, abs=1e-9
    )


def test_hits_resumes_hub_and_authority_scores_from_same_iteration(graph_of, out):
    graph = graph_of(five_pages.PAIRS)
    restartable.hits_with_snapshots(graph, str(out), iterations=2)
    (out / "hub_score" / "iteration=1" / "_SUCCESS").unlink()
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(out).items()
        if path.parent.name == "iteration=0"
    }

    scores = restartable.hits_with_snapshots(graph, str(out), iterations=3)
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    assert collect_by_vertex(scores, "authority_score") == five_pages.AUTHORITIES[3]
    assert collect_by_vertex(scores, "hub_score") == five_pages.HUBS[3]


def test_cli_runs_named_query(spark, tables, out):
    assert (
        cli.main(
            ["query", "audit-graph-tables", "--tables", tables, "--output", str(out)]
        )
        == 0
    )
    summary = spark.read.parquet(str(out / "result"))
    details = (
        spark.read.parquet(str(out / "findings")).groupBy("check_name").sum("found")
    )
    assert_rows(details, map(tuple, summary.filter("found > 0").collect()))


def test_all_cli_options_have_help_text(capsys):
    parser = cli.build_parser()
    for prefix, functions in (([], cli.JOBS), (["query"], QUERIES.values())):
        for function in functions:
            assert set(inspect.signature(function).parameters) <= {
                "spark",
                *cli.OPTION_HELP,
            }
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args(
                    [*prefix, function.__name__.replace("_", "-"), "--help"]
                )
            assert "--output" in capsys.readouterr().out


def test_invalid_invocations_exit_with_error(spark, tmp_path, out):
    missing_path = str(tmp_path / "absent")
    assert (
        cli.main(
            ["build-reverse-graph", "--adjacency", missing_path, "--output", str(out)]
        )
        == 1
    )
    with pytest.raises(SystemExit, match="2"):
        cli.main(["rank-pages", "--output", str(out)])
