"""A prefix trie of conversation turns, represented as a table of nodes.

The trie shows which prefixes a corpus shares, and how many tokens prefix caching or tree-based
training would save. No text is stored: a prefix is a 128-bit digest, and its node groups the
conversations that start with it. Nodes are partitioned into shards. Within a shard, a minimal
perfect hash maps them to slots in flat arrays, and subtree sums propagate bottom-up through an
array of parent slots.

One prefix, such as a system prompt, may start most conversations, so shards cannot be whole
subtrees. The trie is split into *pieces* wherever the conversation count falls below the next power
of ``piece_leaves``, and after every ``piece_depth`` turns, which bounds the size of a piece. The
pieces form a few *layers*; each layer takes one pass and propagates one sum per parent upward.
"""

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    left,
    lit,
    log,
    min_by,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from linkloom import settings
from linkloom.llm.arrays import run_start_mask
from linkloom.llm.frames import MAX_ID
from linkloom.llm.perfect_hash import ABSENT, PerfectHash
from linkloom.llm.words import word_count
from linkloom.operators.ordering import SortOrder, number_rows
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize, materialize_with_totals

PIECE_LEAVES = 64
PIECE_DEPTH = 16_384

# Turns with the same number and role are ordered by this many leading characters, then by hash.
_TIE_CHARS = 40

_HALVES = ("high", "low")
_DIGEST = "struct<high: long, low: long>"
_SUMS = ("n_children", "n_leaves", "saved_tokens")
_KEPT = ("node", "parent", "depth", "conv_id", "n_convs", "n_tokens", "above")
_ACCUMULATED = (
    f"node {_DIGEST}, parent {_DIGEST}, depth long, conv_id long, n_convs long, n_tokens long, "
    "above struct<conv_id: long, layer: long, shard: long>, parent_conv_id long, "
    "n_children long, n_leaves long, saved_tokens long"
)


class PrefixTrie(NamedTuple):
    """A trie of conversations. A node's *members* are the conversations that start with its prefix.

    Attributes:
        nodes: one row per node, with the ``node`` and ``parent`` digests; ``depth``; the smallest
            member ids, ``conv_id`` and ``parent_conv_id``; the member count, ``n_convs``; the last
            turn's ``n_tokens``; and ``n_children``. Two totals cover the subtree, including the
            node itself: ``n_leaves``, and the ``saved_tokens`` from storing each node's turn once
            instead of once per member.
        ends: the ``node`` at which each ``conv_id`` ends.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``depth``, each row's 1-based position within its ``conv_id``, and the total ``n_turns``.

    Rows are range-partitioned, so a long conversation can span partitions. Ids must not be null.
    """
    ranked = number_rows(turns, ["conv_id", *order], "depth")
    conv_ranges = ranked.groupBy("conv_id").agg(
        F.min("depth").alias("first_place"), count("*").alias("n_turns")
    )
    numbered = lookup(ranked, materialize(conv_ranges), "conv_id")
    return numbered.withColumn("depth", expr("depth - first_place + 1")).drop(
        "first_place"
    )


def _conversation_id() -> Column:
    return coalesce(col("conv_id").cast("bigint"), lit(MAX_ID)).alias("conv_id")


def _steps(turns: DataFrame, tokens: Column, seed: int) -> DataFrame:
    """Return one row per turn, with two 64-bit hashes of its depth, role and text."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    hashed = turns.select(
        _conversation_id(),
        "turn",
        role.alias("role"),
        left(text, lit(_TIE_CHARS)).alias("start"),
        coalesce(tokens.cast("bigint"), lit(0)).alias("n_tokens"),
        *(xxhash64(lit(half), lit(seed), role, text).alias(half) for half in _HALVES),
    )
    numbered = number_turns(materialize(hashed), ["turn", "role", "start", *_HALVES])
    turn_hashes = (
        xxhash64(*_HALVES, "depth", lit(half)).alias(half) for half in _HALVES
    )
    return numbered.select("conv_id", "depth", "n_turns", "n_tokens", *turn_hashes)


def _build_prefixes(
    steps: DataFrame, turn_counts: DataFrame, piece_depth: int
) -> DataFrame:
    """Return one row per conversation prefix, whose digest is the XOR of its turn hashes.

    The running XOR is computed in bands of ``piece_depth`` turns, so a conversation does not have
    to fit in a single task.
    """
    steps = steps.withColumn("band", floor(col("depth") / piece_depth))
    preceding_bands = Window.partitionBy("conv_id").orderBy("band")
    preceding_bands = preceding_bands.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        steps.filter(col("n_turns") >= piece_depth)
        .groupBy("conv_id", "band")
        .agg(*(bit_xor(bit_xor(half)).over(preceding_bands) for half in _HALVES))
        .toDF("conv_id", "band", *(f"carried_{half}" for half in _HALVES))
    )
    window = Window.partitionBy("conv_id", "band").orderBy("depth")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    node = (
        bit_xor(half)
        .over(window)
        .bitwiseXOR(coalesce(f"carried_{half}", lit(0)))
        .alias(half)
        for half in _HALVES
    )
    parent = (col(f"node.{half}").bitwiseXOR(col(half)).alias(half) for half in _HALVES)
    prefixes = (
        steps.join(carryover, ["conv_id", "band"], "left")
        .withColumn("node", struct(*node))
        .withColumn("parent", struct(*parent))
        .select("conv_id", "depth", "band", "n_turns", "n_tokens", "node", "parent")
    )
    zero = lit(0).cast("bigint")
    root = struct(*(zero.alias(half) for half in _HALVES))
    empty_prefixes = turn_counts.withColumns(
        {"depth": zero, "band": zero, "n_tokens": zero, "node": root}
    )
    return materialize(prefixes.unionByName(empty_prefixes, allowMissingColumns=True))


def _distinct_prefixes(
    prefixes: DataFrame, piece_leaves: int
) -> tuple[DataFrame, dict]:
    """Deduplicate prefixes into nodes, each with a ``layer`` no higher than its parent's."""
    parent_halves = [col(f"parent.{half}") for half in _HALVES]
    # At the first hash collision between two prefixes, their parent digests still differ.
    has_collision = array(*map(F.min, parent_halves)) != array(
        *map(F.max, parent_halves)
    )
    magnitude = floor(log(float(piece_leaves), "n_convs"))
    nodes, totals = materialize_with_totals(
        prefixes.groupBy("node")
        .agg(
            struct(*(F.min(f"parent.{half}").alias(half) for half in _HALVES)).alias(
                "parent"
            ),
            *(
                F.min(name).alias(name)
                for name in ("depth", "band", "conv_id", "n_tokens")
            ),
            count("*").alias("n_convs"),
            (has_collision | (F.min("depth") != F.max("depth"))).alias("collides"),
        )
        .withColumn("layer", magnitude - col("band")),
        nodes=count("*"),
        layers=collect_set("layer"),
        collisions=count_if("collides"),
    )
    if totals["collisions"]:
        raise RuntimeError(
            "Two different prefixes have the same digest; pass another seed."
        )
    return nodes, totals


def _assign_shards(nodes: DataFrame, prefixes: DataFrame, n_shards: int) -> DataFrame:
    """Assign each node a ``shard`` from the digest of its piece's root.

    That root is the shortest prefix of the node's smallest member that is in the same layer.
    """
    frequent_nodes = materialize(
        nodes.filter("layer + band > 0").select("node", "layer")
    )
    piece_shards = (
        lookup(prefixes, frequent_nodes, "node", "left")
        .groupBy("conv_id", coalesce("layer", -col("band")).alias("layer"))
        .agg(pmod(min_by("node.low", "depth"), lit(n_shards)).alias("shard"))
    )
    return materialize(nodes.join(piece_shards, ["conv_id", "layer"]))


def _with_junctions(nodes: DataFrame, piece_depth: int) -> DataFrame:
    """Add the parent's ``conv_id, layer, shard`` as ``above`` if it may be in another piece."""
    may_end_piece = (col("layer") + col("band") > 0) | (
        (col("depth") + 1) % piece_depth == 0
    )
    boundary_nodes = nodes.filter(may_end_piece).select(
        col("node").alias("parent"), struct("conv_id", "layer", "shard").alias("above")
    )
    return lookup(nodes, materialize(boundary_nodes), "parent", "left")


def _digests_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    halves = [half.fill_null(ABSENT).to_numpy() for half in column.flatten()]
    return np.column_stack(halves).view(np.uint64)


def _aggregate_shard(nodes: pa.Table, handed_up: pa.Table) -> pa.Table:
    """Compute subtree sums for one shard, given the sums from lower layers in ``handed_up``."""
    index = PerfectHash.of(_digests_to_numpy(nodes["node"]))
    nodes = nodes.take(np.argsort(index.slots(_digests_to_numpy(nodes["node"]))))
    parent_slot = index.slots(_digests_to_numpy(nodes["parent"]))
    depth, conv_id, n_convs, n_tokens = (
        nodes[name].to_numpy() for name in ("depth", "conv_id", "n_convs", "n_tokens")
    )
    # The last slot is a sentinel that absorbs updates from piece roots, whose parent is ABSENT.
    n_children, n_leaves, saved_tokens = sums = np.zeros(
        (len(_SUMS), len(nodes) + 1), np.int64
    )
    if len(handed_up):
        sums[:, index.slots(_digests_to_numpy(handed_up["parent"]))] = [
            handed_up[name] for name in _SUMS
        ]
    np.add.at(n_children, parent_slot, 1)
    n_leaves += n_children == 0
    saved_tokens[:-1] += (n_convs - 1) * n_tokens
    deepest_first = np.argsort(-depth)
    for slots in np.split(
        deepest_first, np.flatnonzero(run_start_mask(depth[deepest_first]))
    ):
        np.add.at(n_leaves, parent_slot[slots], n_leaves[slots])
        np.add.at(saved_tokens, parent_slot[slots], saved_tokens[slots])
    parent_conv_id = pa.array(conv_id[parent_slot], mask=parent_slot == ABSENT)
    columns = [*nodes.select(_KEPT).columns, parent_conv_id, *sums[:, :-1]]
    return pa.table(columns, [*_KEPT, "parent_conv_id", *_SUMS])


def _layer_by_layer(nodes: DataFrame, layers: list[int]) -> DataFrame:
    layer_results = [nodes.sparkSession.createDataFrame([], _ACCUMULATED).limit(0)]
    for layer in sorted(layers):
        child_sums = (
            reduce(DataFrame.union, layer_results)
            .filter(col("above.layer") == layer)
            .groupBy("above.shard", "parent")
            .agg(count("*"), F.sum("n_leaves"), F.sum("saved_tokens"))
            .toDF("shard", "parent", *_SUMS)
        )
        shards = (
            nodes.filter(col("layer") == layer).select("shard", *_KEPT).groupBy("shard")
        )
        cogrouped = shards.cogroup(child_sums.groupBy("shard"))
        layer_results.append(
            materialize(cogrouped.applyInArrow(_aggregate_shard, _ACCUMULATED))
        )
    return reduce(DataFrame.union, layer_results)


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    piece_leaves: int = PIECE_LEAVES,
    piece_depth: int = PIECE_DEPTH,
    seed: int = 0,
) -> PrefixTrie:
    """Build a prefix trie from a table with one ``conv_id, turn, role, text`` row per turn.

    Args:
        conversations: additional ``conv_id`` values; those without turns are members of the root.
        tokens: a turn's token count, which must be equal for equal texts. Defaults to word count.
        piece_leaves, piece_depth: bound the number of nodes per task without affecting the result.
        seed: the hash seed for the digests. Collisions are detected and raise an error.

    Turns are ordered by ``turn``, nulls first, with ties broken by role, text prefix and hash. A
    null role or text is treated as empty, texts are compared in full, and duplicate rows count as
    separate turns. Rows with a null ``conv_id`` form one conversation, which sorts last. Other
    columns are ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    if piece_leaves < 2 or piece_depth < 1:
        raise ValueError("A piece needs room for two leaves and one turn.")
    spark = turns.sparkSession
    extra_ids = (turns.limit(0) if conversations is None else conversations).select(
        _conversation_id()
    )
    turn_counts = (
        turns.select(_conversation_id(), lit(1).alias("turn"))
        .unionByName(extra_ids, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(count("turn").alias("n_turns"))
    )
    steps = _steps(turns, word_count() if tokens is None else tokens, seed)
    prefixes = _build_prefixes(steps, turn_counts, piece_depth)
    nodes, totals = _distinct_prefixes(prefixes, piece_leaves)
    min_shards = math.ceil(totals["nodes"] / settings.get_rows_per_task(spark))
    # Shards are hash-partitioned across tasks, so several shards per task balance the load best.
    sharded = _assign_shards(
        nodes, prefixes, max(min_shards, 4 * settings.get_shuffle_partitions(spark))
    )
    aggregated = _layer_by_layer(
        _with_junctions(sharded, piece_depth), totals["layers"]
    )

    def restore_null_id(conv_id: Column | str, name: str) -> Column:
        return nullif(conv_id, lit(MAX_ID)).alias(name)

    return PrefixTrie(
        aggregated.select(
            "node",
            when(col("depth") > 0, col("parent")).alias("parent"),
            "depth",
            restore_null_id("conv_id", "conv_id"),
            restore_null_id(
                coalesce("parent_conv_id", "above.conv_id"), "parent_conv_id"
            ),
            "n_convs",
            "n_tokens",
            *_SUMS,
        ),
        prefixes.filter("depth = n_turns").select(
            restore_null_id("conv_id", "conv_id"), "node"
        ),
    )
