"""Exact and near-duplicate (edit distance 1) line removal, using only DataFrame functions.

Two lines are within one edit if and only if they share a *variant*: the prefix and suffix around a
gap that deletes zero or one characters (the deletion neighborhood of Bocek, Hunt and Stiller,
2007). All lines that share a variant are within one edit of each other, so each is compared only
with the first occurrence, which avoids expanding groups into pairs.

A line has two variants per character, too many to shuffle for a whole corpus. However, all variants
whose gap lies in the same span share the text around that span. Variant keys are therefore hashed
hierarchically: line halves, then blocks, then single gaps. A span whose surrounding text matches no
other line is pruned without losing any matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    isnotnull,
    least,
    left,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from linkloom.llm import frames
from linkloom.llm.bloom import Sieve
from linkloom.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    named,
    self_contained,
    sparse_lookup,
)
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize

_LINE_KEY = (*DOCUMENT_KEY, "line_no")

# A span is the substring ``text`` of a line, starting at ``offset``, with gap positions 0 to
# ``last``. Each gap deletes ``cut`` characters, and ``key`` hashes the text outside the span.
_SPAN_COLUMNS = ("key", "cut", "offset", "last", "text")


def _subspan(span: Columns, first: Column, last: Column) -> Columns:
    """Return the subspan covering gap positions ``first`` through ``last``."""
    text, deleted_chars = span["text"], span["cut"]
    context = left(text, first), substr(text, last + deleted_chars + 1)
    return {
        "key": xxhash64(span["key"], span["last"], *context),
        "cut": deleted_chars,
        "offset": span["offset"] + first,
        "last": last - first,
        "text": substr(text, first + 1, last - first + deleted_chars),
    }


def _half_span(line: Column, line_length: Column, span_index: Column) -> Columns:
    """Return one of a line's four top-level spans: either half, with or without a deletion."""
    deleted_chars = span_index % 2
    is_second_half = span_index >= 2
    full_span = dict(
        zip(
            _SPAN_COLUMNS,
            (lit(0), deleted_chars, lit(0), line_length - deleted_chars, line),
        )
    )
    middle = shiftright(full_span["last"], 1)
    first = when(is_second_half, middle + 1).otherwise(0)
    return _subspan(
        full_span, first, when(is_second_half, full_span["last"]).otherwise(middle)
    )


def _split_spans(spans: DataFrame, max_gaps: Column) -> DataFrame:
    """Split each span into subspans of at most ``max_gaps`` gap positions."""
    span = {name: col(name) for name in _SPAN_COLUMNS}
    first = col("first")
    subspan = _subspan(span, first, least(first + max_gaps - 1, "last"))
    starts = explode(sequence(lit(0), "last", max_gaps))
    return spans.withColumn("first", starts).select(*_LINE_KEY, *named(subspan))


def _filter_duplicate_keys(spans: DataFrame) -> DataFrame:
    """Keep only the rows whose ``key`` occurs more than once."""
    duplicate_keys = materialize(
        spans.groupBy("key").count().filter("count > 1").select("key")
    )
    return lookup(spans, duplicate_keys, "key", "left_semi")


def _with_first_occurrence(
    df: DataFrame, key_cols: list[str], *extra_cols: str
) -> DataFrame:
    """Attach the first occurrence of each duplicated key, and flag later rows with ``is_later``.

    The ``earliest`` struct holds the line key and ``extra_cols`` of the first occurrence.
    """
    first_occurrences = materialize(
        df.groupBy(*key_cols)
        .agg(
            F.min(struct(*_LINE_KEY, *extra_cols)).alias("earliest"),
            count("*").alias("rows"),
        )
        .filter("rows > 1")
        .drop("rows")
    )
    is_later = struct(*_LINE_KEY) > struct(*(f"earliest.{name}" for name in _LINE_KEY))
    joined = lookup(df, first_occurrences, key_cols, "left")
    return joined.withColumn("is_later", isnotnull("earliest") & is_later)


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _hash_lines(texts: DataFrame, is_near: Column) -> DataFrame:
    """Return each non-blank line's key, a 96-bit hash and, if ``is_near``, its half-span keys."""
    line, line_length = col("line"), col("chars")
    keys = array(*(_half_span(line, line_length, lit(i))["key"] for i in range(4)))
    return (
        _explode_lines(texts)
        .filter(line.rlike(r"\S"))
        .withColumn("chars", length(line))
        .withColumns({"hash": xxhash64(line), "check": F.hash(line)})
        .select(*_LINE_KEY, "hash", "check", when(is_near, keys).alias("keys"))
    )


def _lines_with_shared_half(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return near-duplicate candidates with their ``line`` text and the ``halves`` to expand."""
    halves = lines.filter("NOT is_later").select(
        *_LINE_KEY, posexplode("keys").alias("half", "key")
    )
    candidates = (
        _filter_duplicate_keys(halves)
        .groupBy(*_LINE_KEY)
        .agg(collect_set("half").alias("halves"))
    )
    candidates = materialize(candidates)
    bloom_matches, _ = Sieve.of(candidates, *_LINE_KEY).split(
        _explode_lines(texts), *_LINE_KEY
    )
    return materialize(
        bloom_matches.dropDuplicates(list(_LINE_KEY)).join(candidates, list(_LINE_KEY))
    )


def _find_near_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the line keys of the ``lines`` that are one edit away from an earlier line."""
    halves = lines.withColumns({"chars": length("line")}).withColumn(
        "half", explode("halves")
    )
    halves = halves.select(
        *_LINE_KEY, *named(_half_span(col("line"), col("chars"), col("half")))
    )
    # Drop empty spans: a single-character line has no deletion in its second half.
    halves = halves.filter("last >= 0")
    # A block size of sqrt(line length) limits the cost of hashing very long lines.
    blocks = materialize(_split_spans(halves, sqrt(2 * col("last") + 2).cast("int")))
    variants = materialize(
        _split_spans(_filter_duplicate_keys(blocks), lit(1)).drop("last", "text")
    )
    candidates = materialize(
        _with_first_occurrence(variants, ["key"], "cut")
        .filter("is_later")
        .groupBy(*_LINE_KEY, "cut", "earliest")
        .agg(F.min("offset").alias("gap"))
        .withColumn("other", col("earliest").dropFields("cut"))
    )
    other_lines = lines.select(
        struct(*_LINE_KEY).alias("other"), col("line").alias("other_line")
    )
    pairs = lookup(candidates, other_lines, "other").join(lines, list(_LINE_KEY))
    # Comparing the prefix and suffix around the gap verifies edit distance <= 1 in linear time.
    return pairs.filter(
        "left(line, gap) = left(other_line, gap) AND "
        "substr(line, gap + cut + 1) = substr(other_line, gap + earliest.cut + 1)"
    ).select(*_LINE_KEY)


@self_contained
def _repeated_lines(texts: DataFrame, max_edits: int, min_near_chars: int) -> DataFrame:
    """Return each document that has duplicate lines, with their sorted numbers in ``repeated``."""
    lines = _marked_lines(texts, lit(max_edits > 0) & (col("chars") >= min_near_chars))
    duplicates = lines.filter("is_later").select(*_LINE_KEY)
    if max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(_lines_with_shared_half(texts, lines))
        )
    line_numbers = sort_array(collect_set("line_no"))
    return duplicates.groupBy(*DOCUMENT_KEY).agg(line_numbers.alias("repeated"))


@self_contained
def _marked_lines(texts: DataFrame, is_near: Column) -> DataFrame:
    """Flag exact duplicates of an earlier line with ``is_later`` and set their ``keys`` to null."""
    flagged = _with_first_occurrence(
        materialize(_hash_lines(texts, is_near)), ["hash", "check"]
    )
    return flagged.selectExpr(
        *_LINE_KEY, "is_later", "if(is_later, NULL, keys) AS keys"
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the ``lines`` at the sorted ``line_numbers`` and join the rest with newlines."""
    slices = zip_with(
        array_prepend(line_numbers, -1),
        array_append(line_numbers, size(lines)),
        lambda prev_idx, next_idx: F.slice(
            lines, prev_idx + 2, next_idx - prev_idx - 1
        ),
    )
    return array_join(flatten(slices), "\n")


def _cleaned_text(result: Column) -> Column:
    cleaned = frames.let(
        split("text", "\n"), lambda lines: _remove_lines(lines, result["repeated"])
    )
    return when(result.isNull(), col("text")).otherwise(cleaned)


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    if max_edits not in (0, 1):
        raise ValueError(f"max_edits must be 0 or 1, not {max_edits}")
    return _repeated_lines(frames.keyed_texts(docs), max_edits, min_near_chars)


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 0
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record their line numbers in ``removed_lines``.

    Lines are split on line feeds and ordered by ``doc_id``, then by zero-based line number. A line
    is removed if it is within ``max_edits`` insertions, deletions or substitutions of any earlier
    line, even one that was itself removed. This applies to lines of any length unless
    ``min_near_chars`` is set, in which case shorter lines are deduplicated by exact match only.

    Blank lines and null or empty texts are left unchanged. Lines are always compared in full. Ties
    between equal ids are broken by a hash of the text, and rows with the same id and text are
    treated as one document and get the same result. Empty input produces empty output.
    """

    def output_columns(result: Column) -> Columns:
        return {
            "text": _cleaned_text(result),
            "removed_lines": coalesce(result["repeated"], array()),
        }

    duplicates = _find_lines_to_remove(docs, max_edits, min_near_chars)
    return frames.join_results(
        docs, duplicates, frames.document_key(), output_columns, join=sparse_lookup
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_near_chars: int = 0
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop documents that become blank."""
    changed_col = frames.unused_column_prefix(docs) + "changed"

    def output_columns(result: Column) -> Columns:
        return {"text": _cleaned_text(result), changed_col: result.isNotNull()}

    duplicates = _find_lines_to_remove(docs, max_edits, min_near_chars)
    cleaned = frames.join_results(
        docs, duplicates, frames.document_key(), output_columns, join=sparse_lookup
    )
    # The explode blocks predicate pushdown, which would copy the costly expression into the filter.
    cleaned = cleaned.withColumn("text", explode(array("text")))
    return cleaned.filter(~col(changed_col) | col("text").rlike(r"\S")).drop(
        changed_col
    )
