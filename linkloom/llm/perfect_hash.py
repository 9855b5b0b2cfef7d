"""A minimal perfect hash of 128-bit digests (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017).

Digests are hashed into a bit array. Those without a collision set their bit, and the rest are
rehashed into a smaller array at the next level. A digest's slot is the rank of its bit: the number
of set bits before it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from linkloom.llm.arrays import mix64, offsets_of

ABSENT = -1

_BITS_PER_DIGEST = 2

# About 40% of the digests collide at each level, so only duplicates reach this limit.
_MAX_ARRAYS = 100


def _positions(digests: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(mix64(digests[:, 0] + np.uint64(level)) ^ digests[:, 1])
    return hashes % np.uint64(64 * n_words)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct digests, each a row of two uint64 values, to slots 0 to n - 1.

    Attributes:
        arrays: the words of each bit array, and the slot of the first set bit in each word.
        digests: the digest in each slot, used to verify every lookup.
    """

    arrays: list[tuple[np.ndarray, np.ndarray]]
    digests: np.ndarray

    @classmethod
    def of(cls, digests: np.ndarray) -> Self:
        """Build the hash from distinct digests. Slots do not depend on the input order."""
        arrays = []
        assigned = [digests[:0]]
        remaining = digests
        while len(remaining):
            if len(arrays) == _MAX_ARRAYS:
                raise ValueError("A perfect hash needs distinct digests.")
            n_words = _BITS_PER_DIGEST * len(remaining) // 64 + 1
            positions = _positions(remaining, len(arrays), n_words).view(np.int64)
            is_set = np.bincount(positions, minlength=64 * n_words) == 1
            bits = np.packbits(is_set, bitorder="little").view("<u8")
            arrays.append(
                (
                    bits,
                    len(digests) - len(remaining) + offsets_of(np.bitwise_count(bits)),
                )
            )
            is_collision_free = is_set[positions]
            assigned.append(
                remaining[is_collision_free][np.argsort(positions[is_collision_free])]
            )
            remaining = remaining[~is_collision_free]
        return cls(arrays, np.concatenate(assigned))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or ``ABSENT`` if it is not in the original key set."""
        slots = np.full(len(digests), ABSENT)
        remaining = np.arange(len(digests))
        for level, (bits, first_slots) in enumerate(self.arrays):
            word_index, bit_offset = np.divmod(
                _positions(digests[remaining], level, len(bits)), 64
            )
            mask = np.uint64(1) << bit_offset
            is_set = bits[word_index] & mask > 0
            ranks = first_slots[word_index] + np.bitwise_count(
                bits[word_index] & (mask - np.uint64(1))
            )
            slots[remaining[is_set]] = ranks[is_set]
            remaining = remaining[~is_set]
        hits = np.flatnonzero(slots != ABSENT)
        is_false_positive = (self.digests[slots[hits]] != digests[hits]).any(axis=1)
        slots[hits[is_false_positive]] = ABSENT
        return slots
