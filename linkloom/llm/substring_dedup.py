"""Remove long duplicate substrings using a suffix array built one bucket at a time.

A suffix array is many times the size of its corpus, so suffixes are first partitioned into q-gram
buckets that tasks can sort independently. A *window* is the first ``min_bytes`` of a suffix. It is
bucketed by its minimizer (the q-gram with the smallest hash), which co-locates identical windows.
Hundreds of adjacent windows share a bucket and are shuffled as one *segment*. Each bucket is then
handled according to its contents:

* One segment: its windows are unique, and no text is shuffled.
* Identical segments: all their windows are duplicates, and no text is shuffled.
* Different segments: one copy of each is fetched and sorted by ``suffix_buckets``.
* Too large for one task: the segments are repartitioned by longer q-grams. If still too large,
  they are sorted in chunks that shuffle one fingerprint per distinct window.

A duplicate passage of many short words can be shorter than ``min_bytes``. To detect these, the same
search also runs on an encoded form of the texts in which each word is a fixed-width code.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from linkloom.llm import arrays, frames, suffix_buckets
from linkloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    as_bytes,
    append_columns,
    offsets_of,
    concat_ranges,
    run_start_mask,
)
from linkloom.llm.frames import DOCUMENT_KEY, Columns, self_contained, sparse_lookup
from linkloom.llm.words import WHITESPACE_TRANSLATION_TABLE, WordBatch
from linkloom.operators.skew import lookup
from linkloom.overlap import run_concurrently
from linkloom.scratch import materialize, materialize_with_totals

MIN_BYTES = 400

# Repeated sequences of over 50 tokens usually indicate copied text (Lee et al., ACL 2022).
PASSAGE_WORDS = 51

_CODE_BYTES = 4

# Maximum bytes of text that a task loads for one bucket.
BUCKET_BYTES = 1 << 18

# Texts are scanned in slices of this many windows, and small buckets are sorted together up to
# this size. Both keep a task's arrays in the CPU cache regardless of text length.
_SLICE_BYTES = 1 << 15

_PIECE_KEY = (*DOCUMENT_KEY, "offset")
_SEGMENTS_SCHEMA = (
    "doc long, digest long, offset long, start long, length long, "
    "bucket long, content long, is_periodic boolean"
)
_SPANS_SCHEMA = "doc long, digest long, start long, end long"
_SPAN_LIST_TYPE = "array<struct<start: long, end: long>>"


def _gram_hashes(data: bytes, gram: int) -> np.ndarray:
    """Hash the ``gram`` bytes at each position using prefix doubling."""
    prefix_len = min(gram, 8)
    hashes = arrays.mix64(arrays.sliding_uint64(data) << np.uint64(64 - 8 * prefix_len))
    while prefix_len < gram:
        step = min(prefix_len, gram - prefix_len)
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * prefix_len))
            + hashes[step:]
        )
        prefix_len += step
    return hashes[: len(data) - gram + 1]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    position_mask = np.uint64(suffix_buckets.MAX_BYTES)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & position_mask).view(np.int64)


def _compute_segments(
    slices: list[bytes], window: int, gram: int
) -> tuple[np.ndarray, dict]:
    """Return each segment's slice index and metadata. Each slice must hold at least one window."""
    data = b"".join(slices)
    sizes = np.array([len(text) for text in slices])
    hashes = _gram_hashes(data, gram)
    minimizers = _sliding_argmin(hashes, window - gram + 1)
    offsets = offsets_of(sizes)[:-1]
    start_limits = offsets + sizes - window + 1
    is_boundary = np.append(run_start_mask(hashes[minimizers]), True)
    is_boundary[offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    slice_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < start_limits[slice_idx]
    slice_idx = slice_idx[is_valid]
    starts = bounds[:-1][is_valid]
    lasts = bounds[1:][is_valid] - 1
    contents = (
        data[start : last + window]
        for start, last in zip(starts.tolist(), lasts.tolist())
    )
    return slice_idx, {
        "start": starts - offsets[slice_idx],
        "length": lasts - starts + window,
        "bucket": hashes[minimizers[starts]].view(np.int64),
        "content": np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64).view(
            np.int64
        ),
        # A segment can only contain duplicate windows if its minimizer occurs more than once.
        "is_periodic": minimizers[starts] != minimizers[lasts],
    }


def _extract_segments(batches: Batches, window: int, gram: int) -> Batches:
    for pieces in arrays.split_batches(batches, "bytes"):
        texts = as_bytes(pieces["bytes"])
        positions = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text) - window + 1, _SLICE_BYTES)
        ]
        slices = [
            texts[row][start : start + _SLICE_BYTES + window - 1]
            for row, start in positions
        ]
        results = []
        for first, end in arrays.chunk_bounds(
            [len(text) for text in slices], _SLICE_BYTES
        ):
            slice_idx, segments = _compute_segments(slices[first:end], window, gram)
            rows, slice_starts = np.array(positions[first:end])[slice_idx].T
            segments["start"] += slice_starts
            results.append(
                append_columns(pieces.select(_PIECE_KEY).take(rows), **segments)
            )
        if results:
            yield pa.concat_batches(results)


class _SortedWindows:
    """Windows from a batch of text pieces, sorted so that identical windows share a bucket."""

    def __init__(self, pieces: pa.RecordBatch, window: int):
        texts = as_bytes(pieces["bytes"])
        sizes = np.array([len(text) for text in texts])
        self._pieces = pieces
        self._window = window
        self._data = b"".join(texts)
        self._firsts = offsets_of(sizes)[:-1]
        self._starts = concat_ranges(self._firsts, sizes - window + 1)
        self._buckets = suffix_buckets.bucket_pointers(self._data, window)[self._starts]

    def _spans(self, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        piece_idx = np.searchsorted(self._firsts, first, "right") - 1
        shift = (self._pieces["offset"].to_numpy() - self._firsts)[piece_idx]
        keys = self._pieces.select(DOCUMENT_KEY).take(piece_idx)
        return append_columns(
            keys, start=first + shift, end=last + shift + self._window
        )

    def repeated(self) -> pa.RecordBatch:
        """Return the document spans covered by windows that are duplicated within this batch."""
        is_duplicate = np.zeros(len(self._data) + 1, bool)
        is_duplicate[self._starts + 1] = np.bincount(self._buckets)[self._buckets] > 1
        run_starts, run_ends = np.flatnonzero(np.diff(is_duplicate)).reshape(-1, 2).T
        return self._spans(run_starts, run_ends - 1)

    def distinct(self) -> pa.RecordBatch:
        """Return the span of one window per bucket, with a ``fingerprint`` of its bytes."""
        starts = self._starts[np.unique(self._buckets, return_index=True)[1]]
        windows = (
            self._data[start : start + self._window] for start in starts.tolist()
        )
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, windows), pa.binary())
        return append_columns(self._spans(starts, starts), fingerprint=fingerprints)


def _sort_buckets(batches: Batches, window: int) -> Batches:
    for pieces, bounds in arrays.rebatch_by_group(batches, "bucket"):
        sizes = np.add.reduceat(
            pc.binary_length(pieces["bytes"]).to_numpy(), bounds[:-1]
        )
        chunk_ranges = arrays.chunk_bounds(sizes, _SLICE_BYTES)
        chunks = (pieces[bounds[first] : bounds[end]] for first, end in chunk_ranges)
        yield pa.concat_batches(
            [_SortedWindows(chunk, window).repeated() for chunk in chunks]
        )


def _sort_chunks(batches: Batches, window: int) -> Batches:
    for pieces in arrays.split_batches(batches, "bytes"):
        windows = _SortedWindows(pieces, window)
        duplicates = windows.repeated()
        yield append_columns(
            duplicates, fingerprint=pa.nulls(len(duplicates), pa.binary())
        )
        yield windows.distinct()


def _find_duplicates_across_chunks(pieces: DataFrame, window: int) -> DataFrame:
    """Sort pieces in chunks within each partition, then match fingerprints across chunks."""
    sort_fn = partial(_sort_chunks, window=window)
    spans = materialize(
        pieces.mapInArrow(sort_fn, f"{_SPANS_SCHEMA}, fingerprint binary")
    )
    distinct = spans.filter("fingerprint IS NOT NULL")
    duplicate_fingerprints = materialize(
        distinct.groupBy("fingerprint").count().filter("count > 1")
    )
    cross_chunk_spans = lookup(
        distinct, duplicate_fingerprints, "fingerprint", "left_semi"
    )
    return (
        spans.filter("fingerprint IS NULL")
        .unionByName(cross_chunk_spans)
        .drop("fingerprint")
    )


@self_contained
def _shared_segments(pieces: DataFrame, window: int, gram: int) -> DataFrame:
    """Return segments whose bucket may hold duplicate windows, with its ``is_mixed`` flag."""
    extract_fn = partial(_extract_segments, window=window, gram=gram)
    segments = materialize(
        pieces.select(*_PIECE_KEY, "bytes").mapInArrow(extract_fn, _SEGMENTS_SCHEMA)
    )
    is_mixed = expr("min(content) < max(content) OR count(*) = 1").alias("is_mixed")
    candidate_buckets = materialize(
        segments.groupBy("bucket")
        .agg(is_mixed, expr("count(*) > 1 OR some(is_periodic)").alias("may_repeat"))
        .filter("may_repeat")
        .drop("may_repeat")
    )
    return lookup(segments.drop("is_periodic"), candidate_buckets, "bucket")


def _fetch_segments(pieces: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract the ``wanted`` segments from their pieces and return each as a new piece."""
    ranges = collect_list(struct("start", "length", "bucket", "is_crowded")).alias(
        "cuts"
    )
    ranges_by_piece = materialize(wanted.groupBy(*_PIECE_KEY).agg(ranges))
    return (
        sparse_lookup(pieces.select(*_PIECE_KEY, "bytes"), ranges_by_piece, _PIECE_KEY)
        .select(*_PIECE_KEY, "bytes", inline("cuts"))
        .withColumn("bytes", substr("bytes", col("start") + 1, "length"))
        .selectExpr(
            *DOCUMENT_KEY, "offset + start AS offset", "bytes", "bucket", "is_crowded"
        )
    )


def _refine_buckets(
    pieces: DataFrame, window: int, gram: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Bucket by q-gram and return duplicate spans, plus any pieces left in oversized buckets."""
    segments = _shared_segments(pieces, window, gram)
    first_aggs = (
        F.first(name).alias(name)
        for name in (*_PIECE_KEY, "start", "length", "is_mixed")
    )
    distinct_segments = materialize(
        segments.groupBy("bucket", "content").agg(count("*").alias("n"), *first_aggs)
    )
    duplicates = lookup(
        segments, distinct_segments.filter("n > 1"), ["bucket", "content"], "left_semi"
    ).selectExpr(
        *DOCUMENT_KEY, "offset + start AS start", "offset + start + length AS end"
    )
    mixed_segments = distinct_segments.filter("is_mixed")
    bucket_flags, totals = materialize_with_totals(
        mixed_segments.groupBy("bucket").agg(
            (F.sum("length") > bucket_bytes).alias("is_crowded")
        ),
        crowded=count_if("is_crowded"),
    )
    fetched = _fetch_segments(pieces, lookup(mixed_segments, bucket_flags, "bucket"))
    # Deduplicate, because duplicate input rows emit each of their segments multiple times.
    fetched = materialize(fetched.distinct())
    sortable = (
        fetched.filter("NOT is_crowded")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    spans = duplicates.union(
        sortable.mapInArrow(partial(_sort_buckets, window=window), _SPANS_SCHEMA)
    )
    return spans, fetched.filter("is_crowded") if totals["crowded"] else None


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted array."""
    starts, ends = col("starts"), col("ends")
    # With starts and ends sorted independently, a gap occurs where an end precedes the next start.
    run_starts = F.filter(
        starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
    )
    run_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return (
        spans.groupBy(*DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("all"))
        .withColumns({"starts": sort_array("all.start"), "ends": sort_array("all.end")})
        .select(
            *DOCUMENT_KEY,
            arrays_zip(run_starts.alias("start"), run_ends.alias("end")).alias("spans"),
        )
    )


@self_contained
def _repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    pieces = texts.selectExpr(*DOCUMENT_KEY, "0L AS offset", "binary(text) AS bytes")
    results = []
    for gram in (1 + window // 3, window - window // 24):
        spans, pieces = _refine_buckets(pieces, window, gram, bucket_bytes)
        results.append(spans)
        if pieces is None:
            break
    else:
        results.append(_find_duplicates_across_chunks(pieces, window))
    return _merge_spans(reduce(DataFrame.union, results))


def _encode_words(batches: Batches) -> Batches:
    for docs in arrays.split_batches(batches, "text"):
        words = WordBatch(as_bytes(docs["text"]), WHITESPACE_TRANSLATION_TABLE)
        codes = np.split(words.hashes.astype(f"<u{_CODE_BYTES}"), words.first[1:-1])
        yield append_columns(
            docs.select(DOCUMENT_KEY), text=[text.tobytes() for text in codes]
        )


@self_contained
def _repeated_words(texts: DataFrame, min_words: int, bucket_bytes: int) -> DataFrame:
    """Return duplicate ``passages`` as word index spans, omitting documents with no matches."""

    def to_word_span(span: Column) -> Column:
        start = ceil(span.start / _CODE_BYTES)
        end = floor(span.end / _CODE_BYTES)
        return struct(start.alias("start"), end.alias("end"))

    encoded = materialize(
        texts.mapInArrow(_encode_words, "doc long, digest long, text binary")
    )
    duplicates = _repeated_spans(encoded, _CODE_BYTES * min_words, bucket_bytes)
    passages = F.filter(
        transform("spans", to_word_span), lambda x: x.end - x.start >= min_words
    )
    return duplicates.select(*DOCUMENT_KEY, passages.alias("passages"))


def _to_byte_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Convert word index spans to byte offset spans."""
    results = []
    for docs in arrays.split_batches(
        [pa.record_batch({"text": texts, "passages": passages})], "text"
    ):
        words, spans = (
            WordBatch(as_bytes(docs["text"]), WHITESPACE_TRANSLATION_TABLE),
            docs["passages"].flatten(),
        )
        counts = pc.list_value_length(docs["passages"]).fill_null(0).to_numpy()
        start, end = (
            np.repeat(words.first[:-1], counts) + bound for bound in spans.flatten()
        )
        bounds = words.offsets(start), words.offsets(end - 1) + words.lengths[end - 1]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        results.append(arrays.list_array(spans, counts))
    return pa.concat_arrays(results)


def _remove_spans(spans: Column) -> Column:
    """Return the bytes of ``text`` with ``spans`` removed. The spans may overlap."""

    def extract_remaining_parts(text: Column) -> Column:
        return zip_with(
            array_prepend(sort_array(spans["end"]), lit(0).cast("bigint")),
            array_append(sort_array(spans["start"]), octet_length(text).cast("bigint")),
            lambda start, end: substr(text, start + 1, end - start).cast("string"),
        )

    parts = frames.let(
        coalesce("text", lit("")).cast("binary"), extract_remaining_parts
    )
    return array_join(parts, "").cast("binary")


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    *,
    min_words: int | None = None,
) -> DataFrame:
    """Deduplicate substrings, adding ``removed_spans`` and the remaining ``kept_bytes``.

    A byte of UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also occurs
    at another position, overlapping or not, in any document. All occurrences are removed, including
    the first. Spans are the maximal removed ranges, given as half-open intervals ``[start, end)``.
    A span boundary may split a character; use ``make_valid_utf8`` to repair the result.

    Setting ``min_words`` adds two more columns. ``passage_spans`` holds the maximal byte ranges
    covered by duplicate sequences of ``min_words`` words, ignoring spacing and ASCII case.
    ``clean_text`` is the text with both kinds of span removed and invalid UTF-8 repaired.

    Null text is treated as empty, and text shorter than ``min_bytes`` is left intact. Long texts
    are scanned in overlapping slices. Duplicate rows match each other regardless of their IDs, and
    empty input gives empty output. ``bucket_bytes`` limits task memory without changing the result.
    """
    windows = min_bytes, _CODE_BYTES * (1 if min_words is None else min_words)
    if not (
        2 <= min(windows) <= max(windows) <= _SLICE_BYTES
        and 0 < bucket_bytes <= BUCKET_BYTES
    ):
        raise ValueError(
            f"min_bytes must be 2 to {_SLICE_BYTES}, min_words 1 to "
            f"{_SLICE_BYTES // _CODE_BYTES}, and bucket_bytes 1 to {BUCKET_BYTES}."
        )

    def build_columns(result: Column) -> Columns:
        spans = coalesce(result["spans"], array())
        columns = {"removed_spans": spans, "kept_bytes": _remove_spans(spans)}
        if min_words:
            text = when(result["passages"].isNotNull(), col("text").cast("binary"))
            columns["passage_spans"] = arrow_udf(_to_byte_spans, _SPAN_LIST_TYPE)(
                text, result["passages"]
            )
        return columns

    texts = frames.keyed_texts(docs)
    join_key = frames.document_key()
    find_spans = partial(_repeated_spans, texts, min_bytes, bucket_bytes)
    if not min_words:
        return frames.join_results(
            docs, find_spans(), join_key, build_columns, join=sparse_lookup
        )
    find_passages = partial(_repeated_words, texts, min_words, bucket_bytes)
    spans, passages = run_concurrently(docs.sparkSession, find_spans, find_passages)
    duplicates = materialize(spans.join(passages, list(DOCUMENT_KEY), "full"))
    clean_text = _remove_spans(concat("removed_spans", "passage_spans")).cast("string")
    marked = frames.join_results(
        docs, duplicates, join_key, build_columns, join=sparse_lookup
    )
    return marked.withColumn("clean_text", make_valid_utf8(clean_text))
