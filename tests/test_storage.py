"""Tests for text files, versioned tables, merge-on-read tables and the scratch directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count

from linkloom import scratch
from linkloom.loops import LoopState
from linkloom.operators import crawl
from linkloom.settings import overridden
from linkloom.sources import text
from linkloom.sources.snapshots import VersionedTable
from linkloom.streaming.tables import MergeOnReadTable
from tests.support.compare import assert_rows, rows
from tests.support.five_pages import write_lines


def test_keeps_last_url_per_document_across_files_and_splits(spark, tmp_path):
    write_lines(
        tmp_path / "a.txt", [f"{n % 3}\thttp://a.example/{n}" for n in range(300)]
    )
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"1\thttp://b.example\n2\t\n"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        documents_df = crawl.document_urls(text.read_url_table(spark, str(tmp_path)))
        actual = dict(rows(documents_df))
    assert actual == {
        0: "http://a.example/297",
        1: "http://b.example",
        2: "http://a.example/299",
    }


def test_rejects_malformed_url_index(spark, tmp_path):
    # The malformed line is synthetic.
    path = write_lines(
        tmp_path / "index.txt", ["0\thttp://a.example", "", "http://b.example"]
    )
    with pytest.raises(Exception, match="Damaged URL index line"):
        text.read_url_index(spark, path).filter("vertex_id = 0").collect()


def test_failed_publish_keeps_previous_version(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.publish(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        versioned_table.publish(
            spark.range(8).filter(assert_true(col("id") < 7, "stopped").isNull())
        )
    assert_rows(versioned_table.read(), [(0,), (1,)])
    versioned_table.publish(versioned_table.read().filter("id = 1"))
    assert_rows(versioned_table.read(), [(1,)])


def test_merge_on_read_table_counts_each_batch_once_across_compactions(
    spark, table, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    counts_table = MergeOnReadTable(
        spark, str(tmp_path / "it's here"), ["key"], sum_by_key, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        batch_df = table([("all", 1), (f"only {batch_id}", 1)], "key string, n bigint")
        counts_table.add(batch_df, batch_id)
        assert (
            sum(n for _, n in rows(counts_table.earlier(batch_df, batch_id)))
            == batch_id
        )
    assert dict(rows(counts_table.read())) == {
        "all": 5,
        **{f"only {n}": 1 for n in range(5)},
    }
    input_dirs = {
        "/".join(uri.split("/")[-3:-1]) for uri in counts_table.read().inputFiles()
    }
    assert (
        input_dirs == {"level-2/delivery=3", "level-0/delivery=4"}
        and not spark.catalog.listTables()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    outer_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scope(spark):
        inner_paths = get_input_paths(scratch.materialize(spark.range(3)))
        assert all(path.exists() for path in inner_paths)
    assert all(path.exists() for path in outer_paths) and not any(
        path.exists() for path in inner_paths
    )


def test_scratch_path_does_not_fall_back_to_local_temp_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "table"
        )


def test_loop_retains_two_checkpoints_and_bounds_size_estimate(spark):
    state = LoopState(spark.range(3))
    state.advance(state.frame)
    state.advance(state.frame.filter("id >= 0"))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoint_count = len(list(checkpoint_dir.iterdir()))
    for _ in range(10):
        state.advance(state.frame.join(state.frame.toDF("id"), "id"), rows=count("*"))
        assert (
            state.totals == {"rows": 3}
            and scratch.estimate_size_bytes(state.frame) < 10**301
        )
    assert len(list(checkpoint_dir.iterdir())) <= checkpoint_count
