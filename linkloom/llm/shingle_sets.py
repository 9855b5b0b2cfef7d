"""Word shingle sets, MinHash signatures and exact Jaccard similarity checks."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count

from linkloom.llm import arrays
from linkloom.llm.arrays import Batches, as_bytes, split_batches
from linkloom.llm.words import WHITESPACE_TRANSLATION_TABLE, WordBatch
from linkloom.operators.skew import lookup_endpoints


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity (``threshold``) for two texts to match."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word and the threshold must lie in (0, 1]: {self}"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = WordBatch(as_bytes(texts), WHITESPACE_TRANSLATION_TABLE)
        shingles = words.shingles(self.shingle_words)
        extents = zip(words.first.tolist(), words.runs(self.shingle_words).tolist())
        sorted_hashes = (
            np.sort(shingles[start : start + count]) for start, count in extents
        )
        return [hashes[arrays.run_start_mask(hashes)] for hashes in sorted_hashes]

    def holds(
        self, overlap: Column | np.ndarray, size, other_size
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold from intersection and set sizes, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def fingerprints(sets: list[np.ndarray]) -> pa.Array:
    """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
    return pa.array([xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary())


def minhash_signatures(sets: list[np.ndarray], n_permutations: int) -> np.ndarray:
    """Compute one signature per set. The fraction of equal values estimates Jaccard similarity."""
    sizes = np.array([len(hashes) for hashes in sets])
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    offsets = arrays.offsets_of(sizes[sizes > 0])[:-1]
    permuted = np.empty_like(hashes)
    factors = arrays.mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), offsets)
        for factor in factors.astype(np.uint32) | 1
    ]
    signatures = np.zeros((len(sets), n_permutations), np.uint64)
    signatures[sizes > 0] = np.transpose(min_hashes)
    return arrays.mix64(signatures + factors)


def hamming_distance(bits: Column, other_bits: Column, n_words: int) -> Column:
    """Compute the Hamming distance between two arrays of ``n_words`` 64-bit words."""
    return sum(bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(n_words))


def _filter_similar_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for pairs in split_batches(batches, "src_text", "dst_text"):
        endpoints = np.concatenate([pairs["src"], pairs["dst"]])
        _, unique_idx, inverse_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        texts = pa.concat_arrays([pairs["src_text"], pairs["dst_text"]])
        sets = similarity.sets(texts.take(unique_idx))
        set_pairs = (
            (sets[left], sets[right]) for left, right in inverse_idx.reshape(2, -1).T
        )
        counts = [
            (
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
            )
            for left, right in set_pairs
        ]
        yield pairs.select(["src", "dst"]).filter(
            similarity.holds(*np.transpose(counts))
        )


def confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter ``src, dst`` pairs by exact Jaccard similarity. ``texts`` has columns ``node, text``.

    Pairs are sorted by ``dst`` within partitions, so pairs with the same ``dst`` reuse its shingles.
    """
    joined = lookup_endpoints(
        pairs.select("src", "dst"), texts.select("node", "text"), key="node"
    )
    joined = joined.sortWithinPartitions("dst")
    return joined.mapInArrow(
        partial(_filter_similar_pairs, similarity=similarity), "src long, dst long"
    )
