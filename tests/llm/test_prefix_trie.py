"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from linkloom.llm import prefix_trie, queries
from linkloom.llm.digests import list_digests
from linkloom.llm.perfect_hash import ABSENT, PerfectHash
from linkloom.llm.prefix_trie import build_prefix_trie
from linkloom.settings import overridden
from tests.llm import brute_force
from tests.support.compare import assert_rows, rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
HASH_HALVES = st.integers(0, 2**64 - 1) | st.integers(0, 3)


def make_branching_conversations():
    """Generate shuffled turns for conversations with overlapping prefixes.

    Most share a system prompt, a third are identical, and many are prefixes of others.
    """
    rng, turns = random.Random(3), []
    for conv_id in range(-20, 280):
        messages = [("system", "be brief and kind")] * (conv_id % 10 > 0)
        messages += [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "no thanks"]))
            for _ in range(rng.randint(1, 7) if conv_id % 3 else 0)
        ]
        turns += [(conv_id, 10 * index, *turn) for index, turn in enumerate(messages)]
    rng.shuffle(turns)
    return turns


@given(st.sets(st.tuples(HASH_HALVES, HASH_HALVES), max_size=300), st.integers(0, 300))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(digests, n_known):
    digests = np.array(list(digests), np.uint64).reshape(-1, 2)
    slots = PerfectHash.of(digests[:n_known]).slots(digests).tolist()
    assert sorted(slots[:n_known]) == list(range(len(digests[:n_known])))
    assert set(slots[n_known:]) <= {ABSENT}


def test_perfect_hash_is_compact_and_rejects_duplicate_digests():
    digests = np.random.default_rng(0).integers(
        2**64, size=(50_000, 2), dtype=np.uint64
    )
    assert sum(64 * len(bits) for bits, _ in PerfectHash.of(digests).arrays) < 4 * len(
        digests
    )
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(digests[[0, 1, 0]])


def test_report_matches_brute_force(table, stored):
    turns = stored("conversations", "conv_id", "turn", "role", "text")
    turns += [
        (conv_id + 1000, *rest) for conv_id, *rest in make_branching_conversations()
    ]
    expected = brute_force.trie(brute_force.conversations(turns))
    assert_rows(queries.trie_report(table(turns, TURNS_SCHEMA)), expected)


def test_small_subtries_preserve_nodes_and_limit_shard_size(
    table, split_everything, monkeypatch
):
    turns = make_branching_conversations()
    original_fn = prefix_trie._layer_by_layer
    calls = []
    monkeypatch.setattr(
        prefix_trie,
        "_layer_by_layer",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    nodes_df, _ = build_prefix_trie(
        table(turns, TURNS_SCHEMA), piece_leaves=3, piece_depth=3
    )
    expected = [row[:-1] for row in brute_force.trie(brute_force.conversations(turns))]
    assert_rows(nodes_df.select(COUNT_COLUMNS), expected)
    shard_sizes_df = calls[0][0].groupBy("layer", "shard").count()
    assert shard_sizes_df.agg(F.max("count")).first()[0] < len(expected) / 10


def test_nodes_point_to_their_parents_and_conversations_to_their_last_node(table):
    turns = [(1, 0, "user", "a b"), (1, 1, "assistant", "c"), (2, 5, "user", "a b")]
    nodes_df, end_nodes_df = build_prefix_trie(
        table(turns, TURNS_SCHEMA), tokens=length("text")
    )
    root, first, second = nodes_df.orderBy("depth").collect()
    assert [row.parent for row in (root, first, second)] == [
        None,
        root.node,
        first.node,
    ]
    assert (root.saved_tokens, first.n_tokens) == (3, 3)
    assert dict(end_nodes_df.collect()) == {1: second.node, 2: first.node}


def test_edge_case_rows(table, words):
    long_text = " ".join(words(100_000))
    turns = [
        (1, None, None, None),
        (2, 7, "", ""),
        (3, 0, "us", "er"),
        (4, 0, "user", ""),
    ]
    turns += [
        (5, 1, "user", long_text),
        (6, 1, "user", long_text),
        (7, 1, "user", f"{long_text}."),
    ]
    turns += [
        *[(8, 0, "user", "again")] * 2,
        (9, None, "user", "again"),
        (9, -4, "user", "again"),
    ]
    turns += [(10, 1, "user", "b"), (10, 1, "user", "a")]
    turns += [(11, 1, "user", "a"), (11, 2, "user", "b")]
    extra_cols = {
        name: lit(name) for name in ("depth", "node", "high", "n_turns", "start", "a.b")
    }
    conv_ids_df = table([(0,), (0,), (1,)], "conv_id bigint")
    result_df = queries.trie_report(
        table(turns, TURNS_SCHEMA).withColumns(extra_cols), conv_ids_df
    )
    assert_rows(result_df, brute_force.trie(brute_force.conversations(turns) | {0: ()}))


def test_null_ids_form_one_conversation_that_sorts_last(table):
    turns = [(None, 0, "user", "a"), (None, 1, "user", "b"), (5, 0, "user", "a")]
    nodes_df, end_nodes_df = build_prefix_trie(table(turns, TURNS_SCHEMA))
    assert_rows(
        nodes_df.select(COUNT_COLUMNS[:4]),
        [(5, 0, None, 2), (5, 1, 5, 2), (None, 2, 5, 1)],
    )
    assert_rows(end_nodes_df.select("conv_id"), [(None,), (5,)])


def test_empty_input_returns_no_nodes(table):
    assert queries.trie_report(table([], TURNS_SCHEMA)).collect() == []


def test_digest_collision_raises(table, monkeypatch):
    steps = [
        (1, 1, 2, 0, 1, 0),
        (1, 2, 2, 0, 2, 0),
        (2, 1, 2, 0, 2, 0),
        (2, 2, 2, 0, 1, 0),
    ]
    schema = (
        "conv_id long, depth long, n_turns long, n_tokens long, high long, low long"
    )
    monkeypatch.setattr(prefix_trie, "_steps", lambda *_: table(steps, schema))
    with pytest.raises(RuntimeError, match="same digest"):
        build_prefix_trie(table([], TURNS_SCHEMA))


def test_list_digest_across_partitions_and_arrow_batches(spark):
    values_df = spark.range(-3000, 9000).selectExpr(
        "if(id % 4 = 0, id, 1) AS key", "id AS value"
    )
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with overridden(spark, conf_overrides):
        actual = dict(rows(list_digests(values_df, "key", "value", "digest")))
    hot_key_values = ",".join(str(value) for value in range(-3000, 9000) if value % 4)
    assert (
        len(actual) == 3001
        and actual[1] == hashlib.sha256(hot_key_values.encode()).hexdigest()
    )
    assert actual[-8] == hashlib.sha256(b"-8").hexdigest()
