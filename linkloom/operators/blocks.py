"""Partition a graph into vertex blocks for iterative algorithms that pass values along edges.

Edges between two blocks are grouped into *channels*. A channel holds either edges with the same
target, whose values are summed before the shuffle, or edges with the same source, whose value is
replicated after it. Each edge is grouped by its higher-degree endpoint. Edges of a hot source are
partitioned by target. Both blocks agree on the channel order once. Each step then shuffles one
packed array per block pair, without ids or row headers, and no task gets more than a block's share.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, pmod, to_json, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import AtomicType, StructType

from linkloom import settings
from linkloom.loops import loop_settings
from linkloom.operators.graph import explode_endpoints
from linkloom.operators.skew import profile_keys
from linkloom.session import (
    bind_to_effective_session,
    bind_to_session,
    private_settings,
)

# A task can comfortably hold this multiple of ``get_rows_per_task`` edges when they are in arrays.
_BLOCK_LOAD = 40

# Bytes of input that a task buffers before serializing the rows by block.
_CHUNK_BYTES = 1 << 25

SENT = "sent"
_EDGES = "edges"
_VERTICES = "vertices"
_WIRES = "wires"
_TOTALS = "totals"
_POOLED = "pooled"
_OUT, _IN = range(2)

_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "kind": pa.string(),
        "part": pa.int32(),
        "peer": pa.int32(),
        "payload": pa.binary(),
        "totals": pa.map_(pa.string(), pa.float64()),
    }
)


def _serialize(columns: Mapping | pa.Table) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    encodings = {
        field.name: (
            "BYTE_STREAM_SPLIT" if field.type == pa.float64() else "DELTA_BINARY_PACKED"
        )
        for field in table.schema
        if field.type == pa.float64() or pa.types.is_integer(field.type)
    }
    options = {"use_dictionary": False, "write_statistics": False}
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **options
    )
    return sink.getvalue().to_pybytes()


def _deserialize(payload: pa.Scalar, columns: list[str] | None = None) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
        columns, use_threads=False
    )


def _deserialize_arrays(payload: pa.Scalar) -> list[np.ndarray]:
    return [column.to_numpy() for column in _deserialize(payload).columns]


def _build_message(
    block_id: int, kind: str, part: int, peer: int, columns: Mapping | pa.Table
) -> dict:
    return {
        "block": block_id,
        "kind": kind,
        "part": part,
        "peer": peer,
        "payload": _serialize(columns),
    }


def _index_payloads(*tables: pa.Table) -> dict[tuple[str, int], dict[int, pa.Scalar]]:
    """Index payloads by ``(kind, part)``, then by peer in ascending order."""
    index = defaultdict(dict)
    for table in tables:
        keys = zip(*(table[name].to_pylist() for name in ("kind", "part", "peer")))
        for (kind, part, peer), payload in zip(keys, table["payload"]):
            index[kind, part][peer] = payload
    return {key: dict(sorted(peers.items())) for key, peers in index.items()}


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``keys`` and the sums of their values, omitting zero sums."""
    unique_keys = None
    if keys.max(initial=0) > 16 * len(keys):
        unique_keys, keys = np.unique(keys, return_inverse=True)
    sums = np.bincount(keys, values).astype(float, copy=False)
    nonzero = np.flatnonzero(sums != 0)
    return nonzero if unique_keys is None else unique_keys[nonzero], sums[nonzero]


class _RaggedArray:
    """A variable-length list of ``items`` for each of ``size`` keys."""

    def __init__(self, keys: np.ndarray, items: np.ndarray, size: int):
        self._items = np.sort(keys << 32 | items) & 0xFFFFFFFF
        self._counts = np.bincount(keys, minlength=size)
        self._ends = np.cumsum(self._counts)

    def expand(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``keys``, repeated once per item, and the matching items."""
        counts = self._counts[keys]
        rows = np.repeat(np.arange(len(keys)), counts)
        offsets = self._ends[keys] - np.cumsum(counts)
        return rows, self._items[np.arange(len(rows)) + offsets[rows]]


class Block:
    """A task's view of one block during one step. Vertices are addressed by block-local index.

    ``part`` distinguishes multiple payloads that are sent or saved in the same step.
    """

    def __init__(self, count: int, layout: pa.Table, *mail: pa.Table):
        self._count = count
        self._number = layout["block"][0].as_py()
        self._held = _index_payloads(layout, *mail)
        self._unpacked = {}
        self._listed = {}
        self._vertices = self._held[_VERTICES, 0][0]
        self.size = _deserialize(self._vertices, []).num_rows
        self.letters: list[dict] = []

    def column(self, name: str) -> pa.ChunkedArray:
        """Return a column of the vertex table."""
        return _deserialize(self._vertices, [name])[name]

    def parts(self, kind: str) -> list[int]:
        """Return the sorted part numbers of ``kind`` that are available in this step."""
        return sorted(part for message_kind, part in self._held if message_kind == kind)

    def keep(
        self, kind: str, part: int = 0, **columns: np.ndarray | pa.ChunkedArray
    ) -> None:
        """Save equal-length columns as state for a later step or for ``BlockGraph.rows``."""
        self.letters.append(_build_message(self._number, kind, part, 0, columns))

    def kept(self, kind: str, part: int = 0) -> list[np.ndarray]:
        """Return the columns saved by an earlier step."""
        return _deserialize_arrays(self._held[kind, part][0])

    def _wires(self, side: int) -> dict[int, list[np.ndarray]]:
        """Return endpoint arrays by peer: vertex, channel (ascending) and optional weight."""
        if side not in self._unpacked:
            payloads = self._held.get((_WIRES, side), {})
            self._unpacked[side] = {
                peer: _deserialize_arrays(payload) for peer, payload in payloads.items()
            }
        return self._unpacked[side]

    def send(
        self,
        values: np.ndarray,
        part: int = 0,
        backward: bool = False,
        grain: float = 0,
    ) -> None:
        """Send vertex values along the edges, truncating sums to multiples of ``grain`` if set."""
        for peer, (vertex, channel, *weight) in self._wires(
            _IN if backward else _OUT
        ).items():
            sums = np.bincount(channel, math.prod(weight, start=values[vertex]))
            sums = np.trunc(sums / grain) * grain if grain else sums
            self.letters.append(
                _build_message(peer, SENT, part, self._number, {"sum": sums})
            )

    def receive(self, part: int = 0, backward: bool = False) -> np.ndarray:
        """Return the edge-weighted sum of the values sent to each vertex."""
        sums = np.zeros(self.size)
        for peer, payload in self._held.get((SENT, part), {}).items():
            vertex, channel, *weight = self._wires(_OUT if backward else _IN)[peer]
            np.add.at(
                sums,
                vertex,
                math.prod(weight, start=_deserialize_arrays(payload)[0][channel]),
            )
        return sums

    def pool(self, values: np.ndarray) -> None:
        """Add a small array to an all-reduce sum that every block can read in the next step."""
        message = _build_message(0, _POOLED, 0, self._number, {"sum": values})
        self.letters.extend(message | {"block": peer} for peer in range(self._count))

    def pooled(self) -> np.ndarray | int:
        """Return the sum of the arrays all blocks passed to ``pool`` in the previous step, or 0."""
        return sum(
            _deserialize_arrays(payload)[0]
            for payload in self._held.get((_POOLED, 0), {}).values()
        )

    def can_receive(self, backward: bool = False) -> np.ndarray:
        """Return a mask of the vertices with an incoming edge (outgoing if ``backward``)."""
        mask = np.zeros(self.size, bool)
        for vertex, *_ in self._wires(_OUT if backward else _IN).values():
            mask[vertex] = True
        return mask

    def _lists(self, side: int, by_vertex: bool) -> tuple[_RaggedArray, np.ndarray]:
        """Return a side's vertex/channel index, numbered across peers, and each peer's offset."""
        if (side, by_vertex) not in self._listed:
            endpoints = self._wires(side).values()
            offsets = np.cumsum([0, *(arrays[1][-1] + 1 for arrays in endpoints)])
            vertex = np.concatenate([arrays[0] for arrays in endpoints])
            channel = np.concatenate(
                [arrays[1] + offset for arrays, offset in zip(endpoints, offsets)]
            )
            index_args = (
                (vertex, channel, self.size)
                if by_vertex
                else (channel, vertex, offsets[-1])
            )
            self._listed[side, by_vertex] = _RaggedArray(*index_args), offsets
        return self._listed[side, by_vertex]

    def send_tagged(
        self,
        vertex: np.ndarray,
        tag: np.ndarray,
        value: np.ndarray,
        part: int = 0,
        backward: bool = False,
    ) -> None:
        """Send unweighted values from a subset of vertices; those with equal tags may be summed."""
        side = _IN if backward else _OUT
        if not len(vertex) or not self._wires(side):
            return
        (index, offsets), num_tags = self._lists(side, by_vertex=True), tag.max() + 1
        rows, channel = index.expand(vertex)
        keys, sums = sum_by_key(channel * num_tags + tag[rows], value[rows])
        channel, tag = np.divmod(keys, num_tags)
        bounds = np.searchsorted(channel, offsets)
        for peer, offset, low, high in zip(
            self._wires(side), offsets, bounds, bounds[1:]
        ):
            if low < high:
                span = slice(low, high)
                columns = {
                    "channel": channel[span] - offset,
                    "tag": tag[span],
                    "sum": sums[span],
                }
                self.letters.append(
                    _build_message(peer, SENT, part, self._number, columns)
                )

    def receive_tagged(
        self, part: int = 0, backward: bool = False
    ) -> tuple[np.ndarray, ...]:
        """Return the vertices, tags and unaggregated values received from ``send_tagged``."""
        side = _OUT if backward else _IN
        payloads = self._held.get((SENT, part))
        if not payloads:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        index, offsets = self._lists(side, by_vertex=False)
        offset_by_peer = dict(zip(self._wires(side), offsets))
        channels, tags, values = zip(*map(_deserialize_arrays, payloads.values()))
        channel = np.concatenate(
            [ids + offset_by_peer[peer] for peer, ids in zip(payloads, channels)]
        )
        rows, vertex = index.expand(channel)
        return vertex, np.concatenate(tags)[rows], np.concatenate(values)[rows]


BlockFunction = Callable[[Block], Mapping[str, float] | None]


def _run_block_step(
    work: BlockFunction, count: int, layout: pa.Table, *mail: pa.Table
) -> pa.Table:
    if not layout.num_rows:
        return _MESSAGE_SCHEMA.empty_table()
    block = Block(count, layout, *mail)
    if totals := work(block):
        metrics = [(name, float(value)) for name, value in totals.items()]
        block.letters.append({"kind": _TOTALS, "totals": metrics})
    return pa.Table.from_pylist(block.letters, _MESSAGE_SCHEMA)


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["payload"]:
            yield from _deserialize(payload).to_batches(max_chunksize=100_000)


def block_metric(name: str) -> Column:
    """Return a metric reported by each block, to be aggregated over a step's messages."""
    return col("totals")[name]


def filter_by_kind(mail: DataFrame, *kinds: str) -> DataFrame:
    """Filter a step's messages to the given kinds: names of saved state, or ``SENT``."""
    return mail.where(col("kind").isin(*kinds))


@dataclass(frozen=True)
class BlockGraph:
    """A block-partitioned graph; see ``blocked``. ``mail`` holds a step's messages and state."""

    layout: DataFrame
    count: int
    rows_per_block: int
    vertex_id: StructType

    def start(self, work: BlockFunction) -> DataFrame:
        """Run the first step, with no incoming messages, and return its output messages."""
        run_step = partial(_run_block_step, work, self.count)
        return self.layout.groupBy("block").applyInArrow(
            lambda layout: run_step(layout), self.layout.schema
        )

    def step(self, mail: DataFrame, work: BlockFunction) -> DataFrame:
        """Deliver ``mail`` in one shuffle, run ``work`` on every block and return its messages."""
        shuffled = mail.where(col("kind") != _TOTALS).repartitionById(
            self.count, "block"
        )
        cogrouped = self.layout.groupBy("block").cogroup(shuffled.groupBy("block"))
        run_step = partial(_run_block_step, work, self.count)
        return cogrouped.applyInArrow(
            lambda layout, messages: run_step(layout, messages), self.layout.schema
        )

    def rows(self, mail: DataFrame, kind: str, columns_ddl: str) -> DataFrame:
        """Return the state saved under ``kind`` as ``vertex_id`` and the ``columns_ddl`` fields."""
        schema = StructType([*self.vertex_id, *StructType.fromDDL(columns_ddl)])
        return (
            filter_by_kind(mail, kind)
            .select("payload")
            .mapInArrow(_deserialize_batches, schema)
        )


def _group_indices(codes: np.ndarray) -> list[np.ndarray]:
    """Return the indices of each distinct value in ``codes``, an array of small integers."""
    order = np.argsort(codes.astype(np.min_scalar_type(codes.max())), kind="stable")
    return np.split(order, np.flatnonzero(np.diff(codes[order])) + 1)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (num_bytes := num_bytes + batch.nbytes) >= _CHUNK_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merge_hot_pairs(edges: pa.Table) -> pa.Table:
    """Sum the weights of duplicate edges from hot sources, as only those can overload a block."""
    is_hot = edges["lane"].to_numpy() % 2 == _IN
    group_keys = ["block", "lane", "near", "far"]
    if not is_hot.any():
        return edges
    sums = (
        edges.filter(is_hot)
        .group_by(group_keys, use_threads=False)
        .aggregate([("weight", "sum")])
    )
    merged = pa.table(
        sums.select([*group_keys, "weight_sum"]).columns, schema=edges.schema
    )
    return pa.concat_tables([edges.filter(~is_hot), merged])


def _pack_by_block(
    kind: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize rows by ``block`` so that Spark does not shuffle or sort them individually."""
    for chunk in _chunk_batches(batches):
        if kind == _EDGES and "weight" in chunk.column_names:
            chunk = _merge_hot_pairs(chunk)
        block_ids, chunk = (
            chunk["block"].to_numpy(),
            chunk.drop_columns("block").combine_chunks(),
        )
        messages = [
            _build_message(int(block_ids[idx[0]]), kind, 0, 0, chunk.take(idx))
            for idx in _group_indices(block_ids)
        ]
        yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _unpack_by_kind(mail: pa.Table, kind: str) -> list[pa.Table]:
    return [
        _deserialize(payload)
        for payload in mail["payload"].filter(pc.equal(mail["kind"], kind))
    ]


def _dense_ranks_and_counts(keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank and the frequency of each key."""
    codes = (
        keys if pa.types.is_integer(keys.type) else pc.rank(keys, tiebreaker="dense")
    )
    _, ranks, counts = np.unique(
        codes.to_numpy(), return_inverse=True, return_counts=True
    )
    return ranks, counts[ranks]


def _build_channel_messages(edges: pa.Table, side: int) -> Iterator[dict]:
    """Yield the near and far endpoints of the channels between two blocks.

    The result does not depend on edge order, so a lost block can be recomputed independently.
    """
    (near_rank, near_count), (far_rank, far_count) = _dense_ranks_and_counts(
        edges["near"]
    ), _dense_ranks_and_counts(edges["far"])
    is_fan_out = (near_count > far_count) & (side == _OUT)
    channel_key = np.where(is_fan_out, len(edges) + near_rank, far_rank)
    order = np.argsort(channel_key)
    is_fan_out = is_fan_out[order]
    is_channel_start = np.diff(channel_key[order], prepend=-1) != 0
    channel = np.cumsum(is_channel_start) - 1
    for endpoint_col, is_shared in (("near", is_fan_out), ("far", ~is_fan_out)):
        idx = np.flatnonzero(is_channel_start | ~is_shared)
        endpoints = {
            "key": edges[endpoint_col].take(order[idx]),
            "channel": channel[idx],
        }
        if "weight" in edges.column_names:
            endpoints["weight"] = np.where(
                is_shared[idx], 1.0, edges["weight"].to_numpy()[order[idx]]
            )
        yield endpoints


def _assign_channels(mail: pa.Table) -> pa.Table:
    """Assign channel ids to a block's edges and emit the endpoints for it and its peers."""
    block_id = mail["block"][0].as_py()
    edges = pa.concat_tables(_unpack_by_kind(mail, _EDGES))
    lane = edges["lane"].to_numpy()
    edges = edges.drop_columns("lane").combine_chunks()
    messages = []
    for rows in _group_indices(lane):
        peer, side = divmod(int(lane[rows[0]]), 2)
        near, far = _build_channel_messages(edges.take(rows), side)
        messages.append(_build_message(block_id, "near", side, peer, near))
        messages.append(_build_message(peer, "far", 1 - side, block_id, far))
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _get_channel_endpoints(mail: pa.Table) -> dict[tuple[int, int], pa.Table]:
    """Return a block's channel endpoints by ``(side, peer)``, with hot-source channels last."""
    payloads = _index_payloads(mail)
    tables = defaultdict(list)
    offsets = defaultdict(int)
    for kind, side in (("near", _OUT), ("far", _OUT), ("far", _IN), ("near", _IN)):
        for peer, payload in payloads.get((kind, side), {}).items():
            table = _deserialize(payload)
            channel = pc.add(table["channel"], offsets[side, peer])
            tables[side, peer].append(table.set_column(1, "channel", channel))
            offsets[side, peer] = channel[-1].as_py() + 1
    return {key: pa.concat_tables(group) for key, group in tables.items()}


def _build_block_layout(vertex_schema: pa.Schema, mail: pa.Table) -> pa.Table:
    """Build a block's layout, replacing channel endpoint ids with block-local vertex indices."""
    block_id = mail["block"][0].as_py()
    endpoints = _get_channel_endpoints(mail)
    vertex_tables = (
        table.cast(vertex_schema) for table in _unpack_by_kind(mail, _VERTICES)
    )
    vertices = pa.concat_tables([vertex_schema.empty_table(), *vertex_tables])
    key_type = vertices["key"].type
    chunks = [
        chunk.cast(key_type)
        for peer_table in endpoints.values()
        for chunk in peer_table["key"].chunks
    ]
    keys = pa.chunked_array(chunks, key_type).combine_chunks().dictionary_encode()
    missing_keys = keys.dictionary.filter(
        pc.invert(pc.is_in(keys.dictionary, vertices["key"]))
    )
    if len(missing_keys):
        missing_vertices = pa.table({"vertex_id": missing_keys, "key": missing_keys})
        vertices = pa.concat_tables(
            [vertices, missing_vertices], promote_options="default"
        )
    vertices = vertices.combine_chunks().sort_by("key")
    indices = (
        pc.index_in(keys.dictionary, vertices["key"])
        .cast(pa.int64())
        .take(keys.indices)
    )
    messages = [_build_message(block_id, _VERTICES, 0, 0, vertices.drop_columns("key"))]
    for (side, peer), peer_table in endpoints.items():
        peer_indices = indices[: len(peer_table)]
        indices = indices[len(peer_table) :]
        messages.append(
            _build_message(
                block_id,
                _WIRES,
                side,
                peer,
                peer_table.set_column(0, "vertex", peer_indices),
            )
        )
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def block_capacity(spark: SparkSession) -> int:
    """Return the number of edges or values that a task processes at once."""
    return _BLOCK_LOAD * settings.get_rows_per_task(spark)


def _choose_block_count(spark: SparkSession, num_rows: float) -> int:
    """Choose the fewest blocks that fit in memory and keep cores busy, to share more channels."""
    cores = min(
        spark.sparkContext.defaultParallelism, settings.get_shuffle_partitions(spark)
    )
    parallelism = min(cores, math.ceil(num_rows / settings.get_rows_per_task(spark)))
    parallelism = max(parallelism, settings.MIN_PARTITIONS)
    return parallelism * max(1, round(num_rows / block_capacity(spark) / parallelism))


@contextmanager
def blocked(
    edges: DataFrame,
    vertices: DataFrame,
    *,
    keys_from: DataFrame | None = None,
    load: float = 1,
) -> Iterator[BlockGraph]:
    """Partition ``src, dst`` edges into blocks for iteration. Duplicate pairs need a ``weight``.

    If an executor is lost, only its partitions of the layout are recomputed from the input.

    Args:
        vertices: one row per ``vertex_id``, with any columns that steps read. Endpoints missing
            from this table are added as vertices, with nulls in those columns.
        keys_from: a table with the same sources that is cheaper to scan than ``edges``.
        load: factor by which to shrink the blocks, for steps that hold many values at once.
    """
    spark = edges.sparkSession
    id_type = vertices.schema["vertex_id"].dataType
    src_profile = profile_keys(edges if keys_from is None else keys_from, "src")
    num_blocks = _choose_block_count(spark, src_profile.rows * max(load, 1))
    if not isinstance(id_type, AtomicType):
        # Non-atomic ids are shuffled as JSON, from which a block cannot restore a missing vertex.
        vertices = vertices.join(
            explode_endpoints(edges).distinct(), "vertex_id", "full"
        )

    def encode_key(name: str) -> Column:
        value = col(name).cast(id_type)
        return value if isinstance(id_type, AtomicType) else to_json(array(name))

    def get_block_id(value: Column) -> Column:
        return pmod(xxhash64(value), lit(num_blocks)).cast("int")

    is_hot = src_profile.is_hot() if src_profile.is_skewed else lit(False)
    near = when(is_hot, encode_key("dst")).otherwise(encode_key("src"))
    far = when(is_hot, encode_key("src")).otherwise(encode_key("dst"))
    weight = (
        [expr("coalesce(double(weight), 0) AS weight")]
        if "weight" in edges.columns
        else []
    )
    block_edges = edges.select(
        get_block_id(near).alias("block"),
        (get_block_id(far) * 2 + is_hot.cast("int")).alias("lane"),
        near.alias("near"),
        far.alias("far"),
        *weight,
    )
    block_vertices = vertices.withColumns(
        {"key": encode_key("vertex_id"), "block": get_block_id(encode_key("vertex_id"))}
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_blocks, "block")

    def pack_rows(df: DataFrame, kind: str) -> DataFrame:
        return df.mapInArrow(partial(_pack_by_block, kind), schema)

    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    vertex_schema = to_arrow_schema(block_vertices.drop("block").schema.toNullable())
    endpoints = (
        partition_by_block(pack_rows(block_edges, _EDGES))
        .groupBy("block")
        .applyInArrow(_assign_channels, schema)
    )
    grouped = partition_by_block(
        endpoints.union(pack_rows(block_vertices, _VERTICES))
    ).groupBy("block")
    block_layouts = grouped.applyInArrow(
        lambda mail: _build_block_layout(vertex_schema, mail), schema
    )
    layout = partition_by_block(block_layouts).sortWithinPartitions("block")
    id_schema = vertices.select("vertex_id").schema.toNullable()
    with private_settings(spark, loop_settings(num_blocks), reuse=True):
        cached = bind_to_effective_session(layout).persist()
        try:
            yield BlockGraph(
                bind_to_session(cached, spark),
                num_blocks,
                src_profile.rows // num_blocks + 1,
                id_schema,
            )
        finally:
            cached.unpersist()


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
