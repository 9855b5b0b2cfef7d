"""Sort the suffixes of a single task's text using bucket-pointer refinement.

Implements the algorithm of Schürmann and Stoye (Software: Practice and Experience 37, 2007),
stopping at the depth required for deduplication.
"""

import numpy as np

from linkloom.llm.arrays import sliding_uint64, run_start_mask

# Two bucket pointers and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1

_FIRST_GRAM_BYTES = 5


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return each suffix's bucket: the rank of the first suffix sharing its ``depth``-byte prefix.

    Suffixes are initially bucketed by their first q-gram. Once buckets represent ``prefix_len``
    bytes, sorting each bucket by the pointers ``prefix_len`` bytes ahead doubles that length, so
    each pass builds on the pointers updated by the previous one. Singleton buckets need no further
    sorting. The bucket of a suffix shorter than ``depth`` is undefined.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(
            f"At most {MAX_BYTES} bytes can be sorted at once, not {len(data)}."
        )
    prefix_len = min(depth, _FIRST_GRAM_BYTES)
    keys = (sliding_uint64(data).byteswap() >> np.uint64(64 - 8 * prefix_len)).view(
        np.int64
    )
    unsorted = np.arange(len(data))
    ranks = np.arange(len(data))
    pointers = np.zeros(len(data) + depth, np.int64)
    while len(unsorted):
        packed = np.sort(keys << _POSITION_BITS | unsorted)
        unsorted = packed & MAX_BYTES
        is_bucket_start = run_start_mask(packed >> _POSITION_BITS)
        buckets = np.maximum.accumulate(ranks * is_bucket_start)
        pointers[unsorted] = buckets
        if prefix_len == depth:
            break
        tied_idx = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        unsorted = unsorted[tied_idx]
        ranks = ranks[tied_idx]
        offset = min(prefix_len, depth - prefix_len)
        keys = buckets[tied_idx] << _POSITION_BITS | pointers[unsorted + offset]
        prefix_len += offset
    return pointers[: len(data)]
