"""NumPy and Arrow building blocks for the work done inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Texts are worked on in portions of about this size, whose temporary arrays fit the CPU's cache.
CHUNK_BYTES = 1 << 19

# The multipliers of the SplitMix64 finalizer, and 2^64 divided by the golden ratio.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one-to-one."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= _MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each start and length, concatenated."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def find_roots(pointers: np.ndarray) -> np.ndarray:
    """For each position, where following the pointers ends: at one that points to itself."""
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return pointers


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position, the little-endian number in the eight bytes that start there."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def append_columns(batch: pa.RecordBatch, **columns: Iterable) -> pa.RecordBatch:
    """A batch with further columns."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def chunk_bounds(sizes: np.ndarray, portion: int) -> Iterator[tuple[int, int]]:
    """Cut items into consecutive runs that pass the size ``portion`` by less than their last."""
    firsts = np.flatnonzero(run_start_mask(offsets_of(sizes)[:-1] // portion))
    return pairwise([*firsts.tolist(), len(sizes)])


def split_batches(batches: Batches, *texts: str, size: int = CHUNK_BYTES) -> Batches:
    """Cut batches, between rows, into portions with about ``size`` bytes in the given columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() + 1 for name in texts
        )
        for first, end in chunk_bounds(sizes, size):
            yield batch[first:end]


def batched(items: Iterable, size_of: Callable[..., int], size: int) -> Iterator[list]:
    """Cut items, which are made one at a time, into lists that pass ``size`` only by their last."""
    batch, taken = [], 0
    for item in items:
        batch.append(item)
        if (taken := taken + size_of(item)) >= size:
            yield batch
            batch, taken = [], 0
    if batch:
        yield batch


def rebatch_by_group(
    batches: Batches, *key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by ``key`` so that no group, which must be bounded, is split.

    Each batch comes with the rows at which its groups start, followed by its length.
    """
    waiting = None
    for batch in filter(len, batches):
        rows = batch if waiting is None else pa.concat_batches([waiting, batch])
        bounds = np.flatnonzero(
            sum(run_start_mask(rows[name].to_numpy()) for name in key)
        )
        waiting = rows[bounds[-1] :]
        if len(bounds) > 1:
            yield rows[: bounds[-1]], bounds
    if waiting is not None:
        yield waiting, np.array([0, len(waiting)])
