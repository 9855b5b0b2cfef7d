"""Telling documents apart, joining results back to them, and cleaning up after an operator."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from linkloom import scratch
from linkloom.llm.bloom import Sieve
from linkloom.operators.skew import is_broadcastable, wide_lookup
from linkloom.session import bind_to_effective_session, private_settings

Columns = dict[str, Column]

DOCUMENT_KEY = ("doc", "digest")

# The id under which rows without one are ordered and joined.
MAX_ID = 2**63 - 1

# A table of less than so many times the broadcast threshold is shuffled faster than it is filtered.
_FILTER_FROM = 4

_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def document_key(id_column: str = "doc_id", content: str = "text") -> Columns:
    """Two columns, never null, that are equal for rows with the same id and content."""
    number = coalesce(col(id_column).cast("bigint"), lit(MAX_ID))
    digest = xxhash64(content, isnull(content), isnull(id_column))
    return dict(zip(DOCUMENT_KEY, (number, digest)))


def named(columns: Columns) -> list[Column]:
    """The columns of a mapping, each under its name."""
    return [column.alias(name) for name, column in columns.items()]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Just the key and the ``text`` of each document."""
    return docs.select(*named(document_key()), "text")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often ``use`` mentions it."""
    return transform(array(value), use)[0]


def unused_column_prefix(frame: DataFrame) -> str:
    """A name with which no column of ``frame`` starts."""
    name = "_added"
    while any(column.lower().startswith(name) for column in frame.columns):
        name += "_"
    return name


def with_outputs(
    rows: DataFrame, value: Column, outputs: Callable[[Column], Columns]
) -> DataFrame:
    """Compute ``value`` once for each row, and add the columns that ``outputs`` makes of it."""
    spare = unused_column_prefix(rows)
    return rows.withColumn(spare, value).withColumns(outputs(col(spare))).drop(spare)


def sparse_lookup(
    facts: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """An ``inner`` or ``left`` join of wide facts with a stored table that matches only some.

    A filter of the key's first column lets the others pass by the shuffle.
    """
    if is_broadcastable(facts, times=_FILTER_FROM):
        return facts.join(table.hint("shuffle_hash"), list(key), how)
    likely, others = Sieve.of(table, key[0]).split(facts, key[0])
    joined = wide_lookup(likely, table, key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(others, allowMissingColumns=True)
    )


def join_results(
    rows: DataFrame,
    results: DataFrame,
    key: Columns,
    outputs: Callable[[Column], Columns],
    *,
    keep: Callable[[Column], Column] = lambda found: lit(True),
    join: Callable[..., DataFrame] = wide_lookup,
) -> DataFrame:
    """Add columns to the caller's ``rows``, whatever names these already use.

    Args:
        results: at most one row for each value of the key.
        key: the key columns of ``results``, each with the expression that gives it for ``rows``.
            Hot keys are looked for in the first, so that should be the cheapest.
        outputs: makes the new columns from the matching result, a struct that may be null.
        keep: decides from the matching result whether a row stays.
        join: ``sparse_lookup`` suits results for only some of the rows, and ``lookup`` results
            that are usually small enough to broadcast.
    """
    spare = unused_column_prefix(rows)
    renamed = {f"{spare}_{name}": col(name) for name in key}
    packed = results.select(*named(renamed), struct("*").alias(spare))
    keyed = rows.withColumns(dict(zip(renamed, key.values())))
    joined = join(keyed, packed, list(renamed), "left")
    return (
        joined.filter(keep(col(spare)))
        .withColumns(outputs(col(spare)))
        .drop(spare, *renamed)
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, whose key is not among the stored, distinct ``keys``."""
    return join_results(
        docs, keys, document_key(), lambda _: {}, keep=isnull, join=sparse_lookup
    )


@contextmanager
def frugal(spark: SparkSession) -> Iterator[None]:
    """A block that leaves nothing on disk, and whose texts reach Python in small batches.

    The tables that it materializes are removed when it ends, and the shuffle files behind each of
    them as soon as the table is written. The settings of ``spark`` stay as they are.
    """
    with scratch.scope(spark), private_settings(
        spark, _LOW_RESOURCE_SETTINGS, reuse=True
    ):
        yield


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function of a DataFrame run at once, ``frugal``, and keep only its stored result."""

    @wraps(step)
    def run(frame: DataFrame, *args, **options) -> DataFrame:
        spark = frame.sparkSession
        folder = scratch.new_scratch_path(spark, step.__name__.strip("_"))
        with frugal(spark):
            result = step(frame, *args, **options)
            bind_to_effective_session(result).write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run
