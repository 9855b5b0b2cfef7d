"""Vectorized word splitting, hashing and shingling, without a Python object per word."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from linkloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    offsets_of,
    concat_ranges,
)

SPACE = ord(" ")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Mask n keeps the first n bytes of an eight-byte value.
BYTE_MASKS = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and then maps ``separators`` to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_TRANSLATION_TABLE = build_translation_table(b" \t\n\v\f\r")


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        first: the index of each text's first word, followed by the total word count.
        counts: the number of words in each text.
        lengths: the length of each word in bytes.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b""]).translate(translation_table)
        is_space = np.frombuffer(self._data, np.uint8) == SPACE
        self._edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = self._edges[::2]
        self.lengths = self._edges[1::2] - self._starts
        self._text_starts = offsets_of([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a zero-padded uint64."""
        return (
            sliding_uint64(self._data)[self._starts]
            & BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word."""
        hashes = mix64(self.heads) + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = sliding_uint64(self._data)[self._starts[word_indices] + offsets]
        blocks &= BYTE_MASKS[np.minimum(self.lengths[word_indices] - offsets, 8)]
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix64(hashes)

    def shingles(self, length: int) -> np.ndarray:
        """Hash the ``length``-word shingle starting at each word, truncated at the end of its text.

        The hash depends only on the word sequence, not on its position or the requested ``length``.
        """
        shingle_hashes = self.hashes.copy()
        for shift, factor in enumerate(
            mix64(np.arange(1, length, dtype=np.uint64)) | 1, 1
        ):
            shifted_hashes = np.zeros_like(shingle_hashes)
            shifted_hashes[:-shift] = self.hashes[shift:] * factor
            tail_counts = np.minimum(self.counts, shift)
            shifted_hashes[concat_ranges(self.first[1:] - tail_counts, tail_counts)] = 0
            shingle_hashes += shifted_hashes
        return shingle_hashes

    def runs(self, length: int) -> np.ndarray:
        """Count the ``length``-word shingles per text. A shorter text with any words has one."""
        return self.counts - np.clip(self.counts, 1, length) + 1

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def offsets(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the byte offset of each given word within its text."""
        return (
            self._starts[word_indices] - self._text_starts[self.text_of(word_indices)]
        )

    def spelled(self, word_indices: np.ndarray) -> pa.StringArray:
        """Return the given words as strings."""
        boundaries = np.append(self._edges, len(self._data))
        buffers = pa.py_buffer(boundaries), pa.py_buffer(self._data)
        words_and_gaps = pa.LargeStringArray.from_buffers(len(self._edges), *buffers)
        return words_and_gaps.take(2 * word_indices).cast(pa.string())
