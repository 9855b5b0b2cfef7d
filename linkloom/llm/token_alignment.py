"""Byte-level token alignment between two tokenizers, A and B, over the same texts.

Cross-tokenizer distillation and vocabulary transfer both need to know which tokens cover the same
text. Each token is a byte interval. The intervals are sorted by start offset and merged: a *group*
ends wherever a start reaches the running maximum of the preceding ends, that is, at a boundary
shared by both tokenizers. A *link* is a pair of overlapping A and B tokens.

Texts are never shuffled. Corpus-wide counts are keyed by token id pair, so their cardinality is
bounded by the vocabularies, and each task pre-aggregates its counts before the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    expr,
    length,
    lit,
    size,
    try_validate_utf8,
)

from linkloom.llm import arrays, frames
from linkloom.llm.arrays import Batches, list_array, offsets_of, run_start_mask
from linkloom.llm.frames import DOCUMENT_KEY, Columns, named
from linkloom.llm.vocabularies import MultiVocabularyEncoder, Vocabulary
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize

# Maximum number of id pairs whose counts are broadcast, at 17 bytes per pair.
MAX_BROADCAST_PAIRS = 4_000_000

# Chunk sizes for encoding (in bytes) and alignment (in tokens).
_CHUNK_BYTES = 1 << 21
_CHUNK_TOKENS = 1 << 17

# Intervals are merged in segments of roughly _SEGMENT_BYTES. One in every _TOKENS_PER_TRY
# A tokens is checked as a candidate split point.
_SEGMENT_BYTES = 1 << 15
_TOKENS_PER_TRY = 61

# A task aggregates and flushes its buffered counts once they exceed this many rows.
_PENDING_PAIRS = 1 << 20

_SEPARATORS = (",", "|", ";", "")
_LIST_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_ALIGNMENT_SCHEMA = (
    ", ".join(f"{name} array<int>" for name in _LIST_COLUMNS) + ", groups string"
)
_SCORE_COLUMNS = ("n_best", "count_sum")
_PARTIAL_SCORES_SCHEMA = "n_best long, count_sum long, rare array<long>"

ArrayPair = tuple[np.ndarray, np.ndarray]


class Overlaps(NamedTuple):
    """A and B token indices of each group start (``firsts``) and overlapping pair (``links``)."""

    firsts: ArrayPair
    links: ArrayPair


def coalesce(a_offsets: np.ndarray, b_offsets: np.ndarray) -> Overlaps:
    """Align two tokenizations of the same bytes, each given as start offsets plus the final end."""
    starts = np.concatenate([a_offsets[:-1], b_offsets[:-1]])
    ends = np.concatenate([a_offsets[1:], b_offsets[1:]])
    indices = np.arange(len(starts))
    is_b = indices >= len(a_offsets) - 1
    order = np.lexsort((is_b, starts))
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(ends[order[:-1]])
    b_cumsum = np.cumsum(is_b[order])
    group_starts = np.flatnonzero(is_group_start)
    non_starts = np.flatnonzero(~is_group_start)
    b_before = b_cumsum[group_starts]
    b_inclusive = b_cumsum[non_starts]
    # Within a group, a token overlaps only one preceding token: the other tokenizer's latest.
    return Overlaps(
        (group_starts - b_before, b_before), (non_starts - b_inclusive, b_inclusive - 1)
    )


class _Tokens:
    """The A and B tokens of a batch of texts, flattened and indexed consecutively."""

    def __init__(self, id_lists: list[pa.ListArray], lengths: ArrayPair):
        self.lists = id_lists
        self.ids = [side.flatten().to_numpy() for side in id_lists]
        self._text_firsts = offsets_of(
            pc.list_value_length(id_lists[0]).fill_null(0).to_numpy()
        )
        self._bounds = [offsets_of(sizes[ids]) for sizes, ids in zip(lengths, self.ids)]

    def find(self, field: str) -> tuple[ArrayPair, np.ndarray]:
        """Return the given ``field`` of ``Overlaps`` and the per-text offsets into it."""
        a_offsets, b_offsets = self._bounds
        candidates = a_offsets[::_TOKENS_PER_TRY]
        shared = candidates[
            b_offsets[np.searchsorted(b_offsets, candidates)] == candidates
        ]
        splits = np.append(
            shared[run_start_mask(shared // _SEGMENT_BYTES)], a_offsets[-1]
        )
        segments = pairwise(
            zip(np.searchsorted(a_offsets, splits), np.searchsorted(b_offsets, splits))
        )
        results = []
        for (a_start, b_start), (a_end, b_end) in segments:
            overlaps = coalesce(
                a_offsets[a_start : a_end + 1], b_offsets[b_start : b_end + 1]
            )
            a_indices, b_indices = getattr(overlaps, field)
            results.append((a_indices + a_start, b_indices + b_start))
        a_indices, b_indices = map(np.concatenate, zip(*results))
        return (a_indices, b_indices), np.searchsorted(a_indices, self._text_firsts)

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's id pair packed into an int64, and the per-text link offsets."""
        (a_indices, b_indices), offsets = self.find("links")
        return (
            self.ids[0][a_indices].astype(np.int64) << 32 | self.ids[1][b_indices],
            offsets,
        )


def _iter_token_chunks(
    a_ids: pa.ListArray, b_ids: pa.ListArray, lengths: ArrayPair
) -> Iterator[_Tokens]:
    sizes = pc.list_value_length(a_ids).fill_null(0).to_numpy() + 1
    for start, end in arrays.chunk_bounds(sizes, _CHUNK_TOKENS):
        yield _Tokens([a_ids[start:end], b_ids[start:end]], lengths)


def _format_groups(
    ids: ArrayPair, sizes: ArrayPair, bounds: np.ndarray, id_strings: pa.Array
) -> pa.Array:
    """Format each text's groups as ``a,a|b;a|b,b``; ``id_strings`` has every id-separator pair."""
    a_offsets, b_offsets = map(offsets_of, sizes)
    indices = np.empty(len(ids[0]) + len(ids[1]), np.int32)
    group_starts = a_offsets + b_offsets
    b_starts = a_offsets[1:] + b_offsets[:-1]
    indices[arrays.concat_ranges(group_starts[:-1], sizes[0])] = (
        len(_SEPARATORS) * ids[0]
    )
    indices[arrays.concat_ranges(b_starts, sizes[1])] = len(_SEPARATORS) * ids[1]
    text_starts = group_starts[bounds]
    indices[b_starts - 1] += _SEPARATORS.index("|")
    indices[group_starts[1:] - 1] += _SEPARATORS.index(";")
    text_ends = text_starts[run_start_mask(text_starts)][1:] - 1
    indices[text_ends] += _SEPARATORS.index("") - _SEPARATORS.index(";")
    _, offsets, data = id_strings.take(indices).buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(indices) + 1)[text_starts]
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(text_offsets), data
    )


def _align(
    batches: Iterator[pa.Array], a: Vocabulary, b: Vocabulary
) -> Iterator[pa.Array]:
    encoder = MultiVocabularyEncoder([a, b])
    lengths = (a.lengths, b.lengths)
    all_ids = range(max(map(len, lengths)))
    id_strings = pa.array(
        [f"{token_id}{sep}" for token_id in all_ids for sep in _SEPARATORS]
    )
    texts = (pa.record_batch({"text": batch}) for batch in batches)
    for chunk in arrays.split_batches(texts, "text", size=_CHUNK_BYTES):
        for tokens in _iter_token_chunks(*encoder.encode(chunk["text"]), lengths):
            starts, bounds = tokens.find("firsts")
            sizes = [
                np.diff(side, append=len(ids)) for side, ids in zip(starts, tokens.ids)
            ]
            size_lists = (
                list_array(side.astype(np.int32), np.diff(bounds)) for side in sizes
            )
            groups = _format_groups(tokens.ids, sizes, bounds, id_strings)
            yield pa.StructArray.from_arrays(
                [*tokens.lists, *size_lists, groups], [*_LIST_COLUMNS, "groups"]
            )
    # Free the encoder's word cache: the worker is reused, and later stages need far less memory.
    del encoder
    pa.default_memory_pool().release_unused()


def _count_pairs(batches: Batches, lengths: ArrayPair) -> Batches:
    def aggregate_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        by_pair = pa.Table.from_batches(counts).group_by("values", use_threads=False)
        return (
            by_pair.aggregate([("counts", "sum")])
            .rename_columns(["pair", "n"])
            .to_batches()
        )

    pending = []
    for batch in batches:
        for tokens in _iter_token_chunks(*batch.columns, lengths):
            counts = pc.value_counts(tokens.linked_pairs()[0])
            pending.append(pa.RecordBatch.from_struct_array(counts))
            if sum(map(len, pending)) > _PENDING_PAIRS:
                yield from aggregate_counts(pending)
                pending = []
    if pending:
        yield from aggregate_counts(pending)


def _score_known_pairs(
    tokens: _Tokens, pair_stats: dict[str, np.ndarray]
) -> pa.StructArray:
    """Score each text's links against ``pair_stats`` and return unmatched pairs as ``rare``."""
    pairs, offsets = tokens.linked_pairs()
    encoded = pc.dictionary_encode(pairs)
    distinct_pairs = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    positions = np.searchsorted(pair_stats["pair"], distinct_pairs)
    is_known = pair_stats["pair"][positions] == distinct_pairs

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(offsets_of(values[indices])[offsets])

    scores = [
        sum_per_text(pair_stats[name][positions] * is_known)
        for name in ("is_best", "n_links")
    ]
    rare_pairs = list_array(pairs[~is_known[indices]], sum_per_text(~is_known))
    return pa.StructArray.from_arrays([*scores, rare_pairs], [*_SCORE_COLUMNS, "rare"])


def _frequent_pairs(
    counts: DataFrame, limit: int
) -> tuple[dict[str, np.ndarray], bool]:
    """Return up to ``limit`` most frequent pairs as column arrays, and whether all pairs fit."""
    bit_length = length(F.bin("n_links"))
    histogram = sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    running_totals = accumulate(n_pairs for _, n_pairs in histogram)
    cutoff = next(
        (row[0] for row, n_pairs in zip(histogram, running_totals) if n_pairs > limit),
        0,
    )
    frequent = counts.filter(bit_length > cutoff).toArrow().sort_by("pair")
    # Append a sentinel that matches no pair, so binary search results are always in bounds.
    sentinel = {"pair": np.iinfo(np.int64).max, "n_links": 0, "is_best": False}
    return {
        name: np.append(frequent[name], sentinel[name]) for name in sentinel
    }, not cutoff


@dataclass(frozen=True)
class TokenAligner:
    """Aligns the tokenizations of a corpus under vocabularies ``a`` and ``b``.

    To encode the texts only once, drop unneeded columns from the result of ``align`` and persist
    it before passing it to the other methods.
    """

    a: Vocabulary
    b: Vocabulary

    def align(self, docs: DataFrame) -> DataFrame:
        """Add the token ids and alignment groups of each ``text``, encoded with a prefix space.

        The new columns are ``a_ids`` and ``b_ids``; ``a_sizes`` and ``b_sizes``, each tokenizer's
        token count per group; ``groups``, the ids formatted as ``a,a|b;a|b,b``; and ``n_links``.
        No special tokens are added, and special token strings in a text are treated as plain text.

        A text has no tokens if it is null, empty or invalid UTF-8, or if either tokenization does
        not round-trip to its exact bytes. Texts are never truncated. Duplicate rows get the same
        result, other columns pass through, and empty input produces empty output.
        """
        vocabularies = self.a, self.b

        @arrow_udf(_ALIGNMENT_SCHEMA)
        def align(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _align(texts, *vocabularies)

        def build_outputs(result: Column) -> Columns:
            n_a, n_b, n_groups = (
                size(result[name]).cast("bigint") for name in _LIST_COLUMNS[:3]
            )
            columns = {name: result[name] for name in (*_LIST_COLUMNS, "groups")}
            return columns | {"n_links": n_a + n_b - n_groups}

        return frames.with_outputs(
            docs, align(try_validate_utf8("text")), build_outputs
        )

    def count_links(self, aligned: DataFrame) -> DataFrame:
        """Return ``a_id, b_id, n_links, is_best`` for every id pair with at least one link.

        ``is_best`` marks the pair with the most links for its ``b_id``, including all ties.
        Duplicate rows are each counted.
        """
        count_pairs = partial(_count_pairs, lengths=(self.a.lengths, self.b.lengths))
        counts = materialize(
            aligned.select("a_ids", "b_ids")
            .mapInArrow(count_pairs, "pair long, n long")
            .groupBy("pair")
            .agg(F.sum("n").alias("n_links"))
            .selectExpr(
                "int(pair >> 32) AS a_id", "int(pair & 2147483647) AS b_id", "n_links"
            )
        )
        max_counts = materialize(
            counts.groupBy("b_id").agg(F.max("n_links").alias("most"))
        )
        return lookup(counts, max_counts, "b_id").selectExpr(
            *counts.columns, "n_links = most AS is_best"
        )

    def score_links(
        self,
        aligned: DataFrame,
        counts: DataFrame,
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Add ``n_best``, the number of best-pair links, and ``count_sum``, the summed pair counts.

        ``counts`` is the output of ``count_links`` for this or another corpus; missing pairs
        contribute 0. Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast for a
        map-side lookup. Only the remaining links go through a join, which requires a ``doc_id``.
        """
        pair = expr("bigint(a_id) << 32 | b_id").alias("pair")
        counts = materialize(counts.select(pair, "n_links", "is_best"))
        frequent, all_broadcast = _frequent_pairs(counts, max_broadcast_pairs)
        broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(frequent)
        lengths = self.a.lengths, self.b.lengths

        @arrow_udf(_PARTIAL_SCORES_SCHEMA)
        def score_pairs(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for a_ids, b_ids in batches:
                for tokens in _iter_token_chunks(a_ids, b_ids, lengths):
                    yield _score_known_pairs(tokens, broadcast_pairs.value)

        temp_col = frames.unused_column_prefix(aligned)
        scores = {name: col(temp_col)[name] for name in _SCORE_COLUMNS}
        scored = aligned.withColumn(
            temp_col, score_pairs("a_ids", "b_ids")
        ).withColumns(scores)
        return (
            scored if all_broadcast else _add_rare_pair_scores(scored, temp_col, counts)
        ).drop(temp_col)


def _add_rare_pair_scores(
    scored: DataFrame, scores_col: str, counts: DataFrame
) -> DataFrame:
    """Update the partial scores with the links whose pairs were not broadcast."""
    scored = materialize(scored)
    join_key = frames.document_key(content="a_ids")
    rare_pairs = (
        scored.select(*named(join_key), col(scores_col)["rare"].alias("rare"))
        .distinct()
        .select(*DOCUMENT_KEY, explode("rare").alias("pair"))
    )
    rare_scores = lookup(materialize(rare_pairs), counts, "pair").groupBy(*DOCUMENT_KEY)
    rare_scores = rare_scores.agg(
        count_if("is_best").alias("n_best"), F.sum("n_links").alias("count_sum")
    )

    def build_outputs(result: Column) -> Columns:
        return {
            name: col(name) + F.coalesce(result[name], lit(0))
            for name in _SCORE_COLUMNS
        }

    return frames.join_results(
        scored,
        materialize(rare_scores),
        join_key,
        build_outputs,
        join=frames.sparse_lookup,
    )
