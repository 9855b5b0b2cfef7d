"""Size-bounded Bloom filters for pruning non-matching rows before a join.

Both are blocked Bloom filters over 64-bit hashes, allowing false positives but no false negatives.
``BloomFilter`` is probed in Python tasks; ``Sieve`` uses only DataFrame functions.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from linkloom.scratch import materialize

# Caps the filter at 32 MiB. Exceeding its capacity only raises the false positive rate.
MAX_CELLS = 1 << 22
_CELLS_PER_HASH = 4

# Maximum rows broadcast for a Sieve. It is sized for few hashes per cell, giving
# a false positive rate of at most 1 in 30, and is disabled if the cells would be overloaded.
MAX_SIEVE_CELLS = 1 << 21
_FEW_PER_CELL, _MANY_PER_CELL = 8, 32

# A hash's low bits select a 64-bit cell; the 6-bit field at each of these offsets selects a bit.
_BIT_FIELDS = (40, 46, 52, 58)


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_FIELDS
    )
    bits = (call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _build_cells(rows: DataFrame, key_hash: Column, size: int) -> DataFrame:
    by_cell = rows.groupBy(key_hash.bitwiseAND(size - 1).alias("cell"))
    return by_cell.agg(bit_or(_bit_mask(key_hash)).alias("bits"))


@dataclass(frozen=True)
class BloomFilter:
    """Bloom filter backed by a NumPy array of 64-bit ``cells``."""

    cells: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame, hash_col: str) -> Self:
        """Build the filter on the executors; at most ``MAX_CELLS`` rows are collected."""
        size = min(MAX_CELLS, 1 << (_CELLS_PER_HASH * hashes_df.count()).bit_length())
        nonzero_cells = _build_cells(hashes_df, col(hash_col), size).toArrow()
        cells = np.zeros(size, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``hashes`` that may be in the filter."""
        cells = self.cells[hashes & (len(self.cells) - 1)]
        indices = np.flatnonzero(cells)
        for shift in _BIT_FIELDS:
            is_set = cells[indices] >> (hashes[indices] >> shift & 63) & 1
            indices = indices[is_set.astype(bool)]
        return indices


@dataclass(frozen=True)
class Sieve:
    """Bloom filter of ``size`` cells, stored sparsely. All rows pass if ``cells`` is None."""

    cells: DataFrame | None
    size: int

    @classmethod
    def of(cls, df: DataFrame, *key: str) -> Self:
        """Build a filter from the keys of a materialized DataFrame."""
        num_rows = df.count()
        size = min(MAX_SIEVE_CELLS, 1 << (num_rows // _FEW_PER_CELL).bit_length())
        if num_rows > _MANY_PER_CELL * size:
            return cls(None, size)
        return cls(materialize(_build_cells(df, xxhash64(*key), size)), size)

    def split(self, rows: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and non-matches. Key types must match the filter's."""
        if self.cells is None:
            return rows, rows.limit(0)
        unique_prefix = "_" * max(map(len, rows.columns))
        cell = f"{unique_prefix}cell"
        bits = f"{unique_prefix}bits"
        key_hash = xxhash64(*key)
        cells_df = broadcast(self.cells.toDF(cell, bits))
        joined_df = rows.join(
            cells_df, key_hash.bitwiseAND(self.size - 1) == col(cell), "left"
        )
        may_match = (
            col(bits).bitwiseAND(_bit_mask(key_hash)).eqNullSafe(_bit_mask(key_hash))
        )
        return joined_df.filter(may_match).drop(cell, bits), joined_df.filter(
            ~may_match
        ).drop(cell, bits)
