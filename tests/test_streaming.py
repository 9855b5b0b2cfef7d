"""Tests for late-arriving data and restarts in the streaming jobs."""

from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from linkloom.plans import streams
from linkloom.settings import BUCKETS, overridden
from linkloom.sources.snapshots import Snapshots
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming import crawl, discovery, edges
from linkloom.streaming.tables import MergeOnReadTable
from tests.support import plain_graph
from tests.support.compare import assert_rows, rows
from tests.support.warehouse import SITE, at, page


@pytest.fixture
def deliver(table, tmp_path):
    def append_to_inbox(table_name, records):
        table(records, SCHEMAS[table_name]).write.mode("append").parquet(
            str(tmp_path / "inbox" / table_name)
        )
        return str(tmp_path / "inbox")

    return append_to_inbox


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def fail_before_writing(monkeypatch, dir_name):
    """Inject a one-time failure into the next write under ``dir_name``, except version or batch 0."""
    write_version = Snapshots.write
    write_batch = MergeOnReadTable._write_folder

    def maybe_fail(path):
        if f"/{dir_name}" in path and not path.endswith("=0"):
            monkeypatch.undo()
            raise OSError("stopped")

    def failing_write_version(snapshots, version, df):
        return maybe_fail(snapshots.path(version)) or write_version(
            snapshots, version, df
        )

    def failing_write_batch(state_table, df, path):
        return maybe_fail(path) or write_batch(state_table, df, path)

    monkeypatch.setattr(Snapshots, "write", failing_write_version)
    monkeypatch.setattr(MergeOnReadTable, "_write_folder", failing_write_batch)


def shuffles_bucketed_scan(df):
    """Return whether a bucketed scan feeds a shuffle with no join in between."""

    def has_shuffled_scan(node, is_shuffled):
        name, children = node.nodeName(), node.children()
        if name.startswith("Scan"):
            return "linkloom_" in name and is_shuffled
        is_shuffled = name == "Exchange" or is_shuffled and "Join" not in name
        return any(
            has_shuffled_scan(children.apply(i), is_shuffled)
            for i in range(children.size())
        )

    plan = df._jdf.queryExecution().executedPlan()
    return has_shuffled_scan(
        plan.executedPlan() if "Adaptive" in plan.nodeName() else plan, False
    )


@pytest.mark.parametrize(
    ("query", "last_table"),
    [
        (streams.stream_link_graph, "edges"),
        (streams.stream_latest_pages, "pages"),
        (streams.stream_crawl_health, "health"),
        (streams.stream_url_discovery, "queue"),
        (streams.stream_discovery_lag, "lags"),
        (streams.stream_link_bursts, "daily_links"),
    ],
)
def test_recovers_from_mid_batch_failure_without_shuffling_history(
    spark, tables, out, monkeypatch, query, last_table
):
    expected = rows(query(spark, tables))
    original_earlier = MergeOnReadTable.earlier
    shuffle_flags = []

    def earlier_spy(state_table, batch_df, batch_id):
        history_df = original_earlier(state_table, batch_df, batch_id)
        shuffle_flags.append(shuffles_bucketed_scan(history_df))
        return history_df

    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKETS: "3"}
    ):
        fail_before_writing(monkeypatch, f"{last_table}/")
        with pytest.raises(StreamingQueryException) if expected else nullcontext():
            query(spark, tables, output=out)
        monkeypatch.setattr(MergeOnReadTable, "earlier", earlier_spy)
        result_df = query(spark, tables, output=out)
    assert (
        shuffle_flags
        and not any(shuffle_flags)
        and not shuffles_bucketed_scan(result_df)
    )
    assert_rows(result_df, expected)


def test_invalid_records_are_quarantined_by_batch(spark, tables, deliver, out):
    # The three invalid records are synthetic.
    invalid_records = [
        (None, page(), None, 1),
        (-71, None, None, 1),
        (-72, page(), None, 1),
    ]
    crawl.grow_link_graph(
        spark, deliver("crawl_records", invalid_records), tables, "site.example", out
    )
    quarantined_df = spark.read.parquet(f"{out}/quarantine/records").select(
        "doc_id", "status", "delivery"
    )
    assert_rows(
        quarantined_df, [(None, "no_id", 0), (-71, "no_payload", 0), (-72, "no_url", 0)]
    )


def test_late_row_retracts_burst_across_restart(spark, deliver, out, monkeypatch):
    inbox = deliver("link_edges", [(src, 0, at(2, 9, 23), 1) for src in range(1, 6)])
    edges.flag_link_bursts(spark, inbox, out)
    assert_rows(edges.read_bursts(spark, out), [(0, date(2024, 2, 9), 5, 0)])

    deliver("link_edges", [(1, 0, at(2, 1), 2)])
    fail_before_writing(monkeypatch, "daily_links")
    with pytest.raises(StreamingQueryException):
        edges.flag_link_bursts(spark, inbox, out)
    edges.flag_link_bursts(spark, inbox, out)
    assert_rows(edges.read_bursts(spark, out), [])


def test_restart_does_not_duplicate_edges(spark, deliver, out, monkeypatch):
    first_batch = [(0, 1), (3, None)]
    second_batch = [(0, 2)]
    inbox = deliver("link_edges", [(*edge, None, 1) for edge in first_batch])
    edges.keep_ranks_current(spark, inbox, out)

    deliver("link_edges", [(*edge, None, 2) for edge in second_batch])
    fail_before_writing(monkeypatch, "ranks")
    with pytest.raises(StreamingQueryException):
        edges.keep_ranks_current(spark, inbox, out)
    for expected_edges in (first_batch, first_batch + second_batch):
        expected = plain_graph.pagerank(plain_graph.out_lists(expected_edges), 100)
        assert dict(rows(edges.rank_table(spark, out).read())) == pytest.approx(
            expected, rel=0.01
        )
        edges.keep_ranks_current(spark, inbox, out)


def test_late_anchors_and_fetches_update_discovery_lag(
    spark, table, deliver, tmp_path, out
):
    url = f"{SITE}/a"
    table([(1, 7, url)], SCHEMAS["doc_urls"]).write.parquet(
        str(tmp_path / "doc_urls.parquet")
    )

    def ingest_and_read_lag(discovered_at, fetched_at):
        deliver("raw_anchors", [(1, SITE, "<a", "/a", "text", discovered_at, 1)])
        inbox = deliver("crawl_records", [(7, page(), fetched_at, 1)])
        discovery.measure_discovery_lag(
            spark, inbox, str(tmp_path), "site.example", out
        )
        return rows(discovery.lag_table(spark, out).read())

    assert ingest_and_read_lag(at(3, 10), at(3, 8)) == [(url, at(3, 10), None, None)]
    assert ingest_and_read_lag(at(3, 1), at(3, 8, seconds=1)) == [
        (url, at(3, 1), at(3, 8), 168 * 3600)
    ]
