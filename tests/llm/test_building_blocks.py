"""Tests for utilities shared across operators."""

import inspect
import pkgutil
import random
import re
import subprocess
import sys
from importlib import import_module
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import xxhash64

from linkloom import llm
from linkloom.llm import arrays, bloom, frames
from linkloom.llm.components import component_labels
from linkloom.llm.words import WordBatch, build_translation_table
from linkloom.overlap import run_concurrently
from linkloom.session import get_effective_session
from linkloom.settings import overridden
from tests.llm import brute_force
from tests.support.compare import assert_rows, rows


@given(
    st.lists(st.text("aAbé \n", max_size=40) | st.text(), min_size=1), st.integers(1, 5)
)
def test_shingle_hashes_match_iff_shingles_are_equal(texts, length):
    batch = WordBatch(
        [text.encode() for text in texts], build_translation_table(b" \n")
    )
    tokenized = [re.findall(rb"[^ \n]+", text.encode().lower()) for text in texts]
    shingles = [
        tuple(words[i : i + length]) for words in tokenized for i in range(len(words))
    ]
    hashes = batch.shingles(length).tolist()
    assert batch.counts.tolist() == [len(words) for words in tokenized]
    assert batch.spelled(np.arange(len(shingles))).to_pylist() == [
        shingle[0].decode() for shingle in shingles
    ]
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


@given(st.lists(st.integers(0, 5)), st.integers(1, 7))
def test_rebatch_reassembles_groups_split_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in arrays.rebatch_by_group(batches, "key")
        for start, end in pairwise(bounds)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_bloom_filter_has_no_false_negatives_even_when_undersized(spark, monkeypatch):
    hashes_df = spark.range(4000).select(xxhash64("id").alias("hash"), "id")
    all_hashes = hashes_df.toArrow()["hash"].to_numpy()
    matches = bloom.BloomFilter.of(hashes_df.filter("id < 1000"), "hash").passing(
        all_hashes
    )
    assert matches[:1000].tolist() == list(range(1000)) and len(matches) < 1010
    monkeypatch.setattr(bloom, "MAX_CELLS", 16)
    undersized = bloom.BloomFilter.of(hashes_df.filter("id < 1000"), "hash")
    assert len(undersized.cells) == 16 and set(undersized.passing(all_hashes)) >= set(
        range(1000)
    )


def test_distributed_bloom_filter_has_low_false_positive_rate(spark):
    candidates_df, rejected_df = bloom.Sieve.of(spark.range(1000), "id").split(
        spark.range(11_000), "id"
    )
    assert (
        rejected_df.filter("id < 1000").isEmpty()
        and 1000 <= candidates_df.count() < 1400
    )
    assert candidates_df.count() + rejected_df.count() == 11_000


@pytest.mark.parametrize("cells", [1, 4, bloom.MAX_SIEVE_CELLS])
def test_sparse_lookup_matches_join_for_any_filter_size(spark, monkeypatch, cells):
    monkeypatch.setattr(bloom, "MAX_SIEVE_CELLS", cells)
    facts_df = spark.range(500).selectExpr("nullif(id % 400, 7) AS key", "id")
    lookup_df = spark.range(100).selectExpr("id * 3 AS key", "-id AS value")
    for how in ("inner", "left"):
        expected = rows(facts_df.join(lookup_df, "key", how))
        assert_rows(frames.sparse_lookup(facts_df, lookup_df, ["key"], how), expected)


def test_operators_share_private_session_that_inherits_caller_conf(spark):
    def get_session_state():
        with frames.frugal(spark):
            private_session = get_effective_session(spark)
            return (
                private_session,
                private_session.conf.get("spark.made.up", None),
                spark.conf.getAll,
            )

    original_conf = spark.conf.getAll
    with overridden(spark, {"spark.made.up": "1"}):
        overridden_state = get_session_state()
    first, second = run_concurrently(spark, get_session_state, get_session_state)
    assert (
        first == second == (overridden_state[0], None, original_conf)
        and overridden_state[1] == "1"
    )
    assert first[0] is not spark and spark.conf.getAll == original_conf


def test_connected_components_of_chains_and_stars_across_batches(spark, table):
    edges = [
        *pairwise(range(200)),
        *((300, leaf) for leaf in range(301, 500)),
        (-5, -6),
        (-6, -5),
    ]
    random.Random(0).shuffle(edges)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}):
        labels = dict(rows(component_labels(table(edges, "src bigint, dst bigint"))))
    roots = brute_force.min_reachable_nodes(
        {node for edge in edges for node in edge}, edges
    )
    assert labels == {node: labels[root] for node, root in roots.items()}
    assert len(set(labels.values())) == 3


def test_executor_functions_unpickle_without_library_installed():
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(llm.__path__, "linkloom.llm.")
    ]
    executor_functions = [
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
        if "batches" in inspect.signature(function).parameters
    ]
    script = "import pickle, sys; sys.modules['linkloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_functions),
        check=True,
    )
