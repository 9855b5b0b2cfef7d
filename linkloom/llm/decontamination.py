"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document span can reach
the containment threshold only if it contains one of the set's rarest shingles, called its *prefix*
(Chaudhuri, Ganti and Kaushik, ICDE 2006; Xiao et al., WWW 2008). The corpus is scanned twice: once
to count the benchmark's shingles, and once to extract a short excerpt around each prefix shingle.
Only those excerpts are joined to the windows and verified word by word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    least,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from linkloom.llm import frames
from linkloom.llm.arrays import (
    Batches,
    as_bytes,
    append_columns,
    list_array,
    split_batches,
    concat_ranges,
)
from linkloom.llm.bloom import BloomFilter
from linkloom.llm.frames import DOCUMENT_KEY, self_contained
from linkloom.llm.words import WordBatch, build_translation_table
from linkloom.operators.skew import is_broadcastable, lookup, tiled_join
from linkloom.scratch import materialize, materialize_with_totals

# Every non-alphanumeric ASCII character is a word delimiter.
WORD_RULE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_WINDOWS_SCHEMA = "item_id string, words array<string>, tokens array<long>"
_PROBES_SCHEMA = (
    "doc long, digest long, n_words long, "
    "probes array<struct<token long, position long, excerpt_start long, excerpt array<string>>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages against documents.

    Attributes:
        window_words: the number of consecutive words per window. A shorter, non-empty item forms
            a single window.
        shingle_words: the number of words per shingle.
        containment: the minimum fraction of a window's shingles that a document span of the same
            length must contain at the same offsets. A value of 1 requires an exact match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                f"Shingles must fit a window and containment lie in (0, 1]: {self}"
            )


def _shingle_tokens(words: WordBatch, lengths: list[int]) -> np.ndarray:
    """Return the shingle hash at each word position, with one row per entry in ``lengths``."""
    return np.stack([words.shingles(length) for length in lengths]).view(np.int64)


def _extract_windows(batches: Batches, matching: MatchConfig) -> Batches:
    for items in split_batches(batches, "text"):
        words = WordBatch(as_bytes(items["text"]), WORD_RULE)
        starts = concat_ranges(words.first[:-1], words.runs(matching.window_words))
        item_idx = words.text_of(starts)
        sizes = np.minimum(words.counts[item_idx], matching.window_words)
        shingle_sizes = np.minimum(sizes, matching.shingle_words)
        num_shingles = sizes - shingle_sizes + 1
        tokens_by_length = _shingle_tokens(
            words, list(range(1, matching.shingle_words + 1))
        )
        tokens = tokens_by_length[
            np.repeat(shingle_sizes - 1, num_shingles),
            concat_ranges(starts, num_shingles),
        ]
        yield append_columns(
            items.select(["item_id"]).take(item_idx),
            words=list_array(words.spelled(concat_ranges(starts, sizes)), sizes),
            tokens=list_array(tokens, num_shingles),
        )


def _count_tokens(batches: Batches, wanted: BloomFilter, lengths: list[int]) -> Batches:
    for docs in split_batches(batches, "text"):
        tokens = _shingle_tokens(
            WordBatch(as_bytes(docs["text"]), WORD_RULE), lengths
        ).ravel()
        unique_tokens, counts = np.unique(
            tokens[wanted.passing(tokens)], return_counts=True
        )
        yield pa.record_batch({"token": unique_tokens, "in_corpus": counts})


def _extract_probes(
    batches: Batches, wanted: BloomFilter, lengths: list[int], window_words: int
) -> Batches:
    """Yield each document's word count and excerpts around shingles that pass the Bloom filter."""
    for docs in split_batches(batches, "text"):
        words = WordBatch(as_bytes(docs["text"]), WORD_RULE)
        tokens = _shingle_tokens(words, lengths).T.ravel()
        candidate_idx = wanted.passing(tokens)
        word_idx = candidate_idx // len(lengths)
        doc_idx = words.text_of(word_idx)
        starts = np.maximum(word_idx - window_words + 1, words.first[doc_idx])
        sizes = np.minimum(word_idx + window_words, words.first[doc_idx + 1]) - starts
        probes = {
            "token": tokens[candidate_idx],
            "position": word_idx - words.first[doc_idx],
            "excerpt_start": starts - words.first[doc_idx],
            "excerpt": list_array(words.spelled(concat_ranges(starts, sizes)), sizes),
        }
        probes_per_doc = np.bincount(doc_idx, minlength=len(docs))
        yield append_columns(
            docs.select(DOCUMENT_KEY),
            n_words=words.counts,
            probes=list_array(
                pa.record_batch(probes).to_struct_array(), probes_per_doc
            ),
        )


def _build_window_prefixes(
    windows: DataFrame, docs: DataFrame, lengths: list[int], containment: float
) -> DataFrame:
    """Select each distinct window's rarest shingles; any match must contain at least one."""
    window_shingles = materialize(
        windows.select("window", "words", "tokens")
        .distinct()
        .select("*", posexplode("tokens").alias("offset", "token"))
        .withColumn("shingles", size("tokens"))
        .withColumn("needed", ceil(F.round(containment * col("shingles"), 9)))
        .drop("tokens")
    )
    count_fn = partial(
        _count_tokens, wanted=BloomFilter.of(window_shingles, "token"), lengths=lengths
    )
    # Measure rarity by the number of candidate pairs a shingle would produce in the join.
    pair_counts = materialize(
        docs.select("text")
        .mapInArrow(count_fn, "token long, in_corpus long")
        .unionByName(
            window_shingles.select("token", "window"), allowMissingColumns=True
        )
        .groupBy("token")
        .agg((F.sum("in_corpus").cast("double") * count("window")).alias("pairs"))
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("pairs"), "token", "offset"
    )
    return materialize(
        lookup(window_shingles, pair_counts, "token")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= shingles - needed + 1 AND pairs > 0")
        .drop("rank", "pairs")
    )


def _join_benchmark(df: DataFrame, benchmark: DataFrame, join_key: str) -> DataFrame:
    """Run a many-to-many join: broadcast if the benchmark side is small enough, otherwise tiled."""
    join_fn = lookup if is_broadcastable(benchmark) else tiled_join
    return join_fn(df, benchmark, join_key)


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``start`` and ``length``, in words, of each document span matching a window."""
    length = size("words")
    start = col("position") - col("offset")
    shingle_words = length - col("shingles") + 1

    def shingle_matches(offset: Column) -> Column:
        excerpt_offset = (start - col("excerpt_start") + offset).cast("int")
        expected = F.slice("words", offset, shingle_words)
        return F.slice("excerpt", excerpt_offset, shingle_words) == expected

    # The window, once aligned on the shingle, must lie entirely within the document.
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    overlap = size(F.filter(sequence(lit(1), "shingles"), shingle_matches))
    return (
        _join_benchmark(probes, prefixes, "token")
        .filter(when(in_bounds, overlap >= col("needed")))
        .select(*DOCUMENT_KEY, "window", start.alias("start"), length.alias("length"))
        .distinct()
    )


@self_contained
def _contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Compute ``n_words, n_hit, item_ids`` for each document key."""
    items = benchmark.select(coalesce(col("item_id").cast("string"), lit("")), "text")
    windows, totals = materialize_with_totals(
        items.toDF("item_id", "text")
        .mapInArrow(partial(_extract_windows, matching=matching), _WINDOWS_SCHEMA)
        .withColumn("window", md5(array_join("words", " ")))
        .distinct(),
        lengths=collect_set(least(size("words"), lit(matching.shingle_words))),
    )
    lengths = sorted(totals["lengths"]) or [matching.shingle_words]
    prefixes = _build_window_prefixes(windows, docs, lengths, matching.containment)
    bloom = BloomFilter.of(prefixes, "token")
    probe_fn = partial(
        _extract_probes,
        wanted=bloom,
        lengths=lengths,
        window_words=matching.window_words,
    )
    doc_probes = materialize(
        frames.keyed_texts(docs).mapInArrow(probe_fn, _PROBES_SCHEMA)
    )
    probes = doc_probes.select(*DOCUMENT_KEY, "n_words", inline("probes"))
    matches = materialize(_find_occurrences(probes, prefixes))
    hit_words = (
        matches.selectExpr(
            *DOCUMENT_KEY, "explode(sequence(start, start + length - 1)) AS word"
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(count_distinct("word").alias("n_hit"))
    )
    hit_items = (
        _join_benchmark(matches, windows.select("window", "item_id"), "window")
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = hit_words.join(hit_items, list(DOCUMENT_KEY))
    return doc_probes.drop("probes").distinct().join(hits, list(DOCUMENT_KEY), "left")


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add columns measuring each document's overlap with a ``benchmark`` of ``item_id, text``.

    The new columns are ``n_words``; ``n_hit``, the number of words covered by a window match;
    ``item_ids``, the ids of the matched items as sorted strings; and ``contaminated``.
    Matching ignores ASCII case, punctuation and whitespace.

    Null or empty text on either side has no words and never matches, and an empty benchmark flags
    no documents. Texts are never truncated. Duplicate rows get the same result, duplicate items
    count once, and a null ``item_id`` is reported as an empty string. Empty ``docs`` input gives
    empty output.
    """
    return frames.join_results(
        docs,
        _contamination(docs, benchmark, matching),
        frames.document_key(),
        lambda result: {
            "n_words": result["n_words"],
            "n_hit": coalesce(result["n_hit"], lit(0)),
            "item_ids": coalesce(result["item_ids"], array()),
            "contaminated": result["n_hit"].isNotNull(),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` would flag, leaving the rest unchanged."""
    results = _contamination(docs, benchmark, matching)
    contaminated_keys = materialize(results.filter("n_hit > 0").select(*DOCUMENT_KEY))
    return frames.exclude_documents(docs, contaminated_keys)
