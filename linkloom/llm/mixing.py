"""Mix sources to target weights by upsampling and downsampling their documents.

Only DataFrame functions are used. Sizes are pre-aggregated before the shuffle, and the potentially
large table of sources is never collected to the driver.

Each document gets a hash-based *draw*, uniform in [0, 1), and receives an extra copy if the draw is
below the fractional part of its source's sampling rate. A few large documents can dominate a small
source, in which case independent draws could miss the target by half. Large documents therefore use
systematic sampling (Madow, 1949): their draws are evenly spaced, in size order, from one hashed
offset. This preserves each document's inclusion probability and keeps their combined sampling error
below the size of the largest one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    nanvl,
    sequence,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from linkloom.functions.columns import total
from linkloom.llm import frames
from linkloom.llm.frames import Columns, self_contained
from linkloom.llm.words import word_count
from linkloom.operators.ordering import number_rows, running_sums
from linkloom.operators.skew import is_broadcastable, lookup
from linkloom.scratch import materialize

MAX_REPEATS = 3.0

# Documents larger than this fraction of their source's target are sampled systematically. For the
# rest, independent draws give a relative standard error of at most the square root of this value.
WEIGHTY_SHARE = 1e-4

PLAN_COLUMNS = ("size", "source_size", "target", "copies")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, cycling ``pattern`` over sources in code point order, null last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    pattern_index = (col("place") % len(pattern)).cast("int")
    weight = lit([float(weight) for weight in pattern])[pattern_index]
    return sources.select("source", weight.alias("weight"))


@self_contained
def source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """Compute ``source, source_size, target, rate`` from rows of ``source, size``.

    A budget of ``share`` times the total size is allocated to sources by weight. Each source is
    capped at ``max_repeats`` times its own size, and the excess is redistributed by weight.
    """
    if share < 0 or max_repeats <= 0:
        raise ValueError(
            "share must not be negative, and max_repeats must be positive."
        )
    weight = greatest(F.max(nanvl(col("weight").cast("double"), lit(0.0))), lit(0.0))
    sources = (
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(total("size").alias("source_size"), weight.alias("weight"))
    )
    # Water-filling: sources hit their cap in this order. Capping any prefix and dividing the rest of
    # the budget gives a lower bound on the allocation per unit weight, exact for the correct prefix.
    fill_order = [try_divide("source_size", "weight").asc_nulls_last(), "source"]
    cumulative, totals = running_sums(
        sources, fill_order, sizes="source_size", weights="weight"
    )
    remaining_budget = share * totals["sizes"] - max_repeats * (
        col("sizes") - col("source_size")
    )
    remaining_weight = totals["weights"] - col("weights") + col("weight")
    allocation_df = cumulative.filter("weight > 0").agg(
        F.max(try_divide(remaining_budget, remaining_weight))
    )
    size_per_weight = float(allocation_df.first()[0] or 0)
    target = least(size_per_weight * col("weight"), max_repeats * col("source_size"))
    rate = least(
        coalesce(try_divide(target, "source_size"), lit(0.0)), lit(max_repeats)
    )
    return cumulative.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _source_key() -> Columns:
    name = coalesce(col("source").cast("string"), lit(""))
    return {"name": name, "is_unnamed": isnull("source")}


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


@self_contained
def _spaced_draws(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Return ``identity, draw`` for large documents, spacing draws by the rate's fractional part."""
    join_key = _source_key()
    fraction = col("fraction")
    large_docs = materialize(
        lookup(sizes.withColumns(join_key).drop("source"), targets, list(join_key))
        .withColumn("fraction", col("rate") % 1)
        .filter((fraction > 0) & (col("size") > WEIGHTY_SHARE * col("target")))
        .select(*join_key, "size", "identity", "fraction")
        .distinct()
    )
    offset = _hash_to_uniform(xxhash64(lit(seed), "name"))
    return number_rows(large_docs, [*join_key, "size", "identity"], "place").select(
        "identity", ((offset + col("place") * fraction) % 1).alias("draw")
    )


def _build_sampling_plan(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    size: Column | None = None,
    identified_by: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> tuple[DataFrame, str, Columns]:
    """Return ``docs`` with a temporary plan column, its name, and the ``PLAN_COLUMNS`` expressions."""
    size = word_count() if size is None else coalesce(size, lit(0)).cast("bigint")
    doc_hash = xxhash64(lit(seed), "source", *identified_by)
    sizes = materialize(
        docs.select("source", size.alias("size"), doc_hash.alias("identity"))
    )
    targets = source_targets(sizes.drop("identity"), weights, share, max_repeats)
    targets = targets.withColumns(_source_key())
    draws = _spaced_draws(sizes, targets, seed)
    plan_col = f"{frames.unused_column_prefix(docs)}plan"
    docs_with_draws = frames.join_results(
        docs,
        draws,
        {"identity": doc_hash},
        lambda result: {plan_col: coalesce(result["draw"], _hash_to_uniform(doc_hash))},
        join=lookup if is_broadcastable(draws) else frames.sparse_lookup,
    )

    def with_copies(source: Column) -> Columns:
        copies = floor(source["rate"]) + (col(plan_col) < source["rate"] % 1).cast(
            "bigint"
        )
        return {plan_col: source.withField("copies", copies)}

    plan_df = frames.join_results(
        docs_with_draws, targets, _source_key(), with_copies, join=lookup
    )
    return (
        plan_df,
        plan_col,
        {name: col(plan_col)[name] for name in PLAN_COLUMNS} | {"size": size},
    )


def plan_mix(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` columns to each document.

    A source's sampling rate is its target divided by its size. Each of its documents gets
    ``floor(rate)`` copies, plus one more with probability equal to the rate's fractional part.

    Keyword Args:
        share, max_repeats: see ``source_targets``.
        size: a size expression such as a token count; defaults to the word count of ``text``.
        identified_by: the columns hashed to compute each draw; defaults to ``doc_id`` and ``text``.
        seed: the seed for the sampling hash.

    A null source is treated as its own source. Null or empty text has size 0, and documents of any
    length are counted and sampled whole. A source gets no copies if its size is 0 or it has no
    positive weight in ``weights``, a DataFrame of ``source, weight``. If it has several weights, the
    largest is used. Duplicate rows get the same number of copies, even if their id is null. Empty
    input produces an empty plan.
    """
    plan_df, plan_col, columns = _build_sampling_plan(docs, weights, **options)
    return plan_df.withColumns(columns).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    added: Sequence[str] = (*PLAN_COLUMNS, "copy_no"),
    **options,
) -> DataFrame:
    """Explode the ``plan_mix`` result into one row per copy, with a one-based ``copy_no``.

    Only the new columns listed in ``added`` are included in the output.
    """
    plan_df, plan_col, columns = _build_sampling_plan(docs, weights, **options)
    copy_no_col = f"{plan_col}_no"
    copy_numbers = sequence(lit(1), columns["copies"])
    columns["copy_no"] = col(copy_no_col)
    exploded = plan_df.filter(columns["copies"] > 0).withColumn(
        copy_no_col, explode(copy_numbers)
    )
    return exploded.withColumns({name: columns[name] for name in added}).drop(
        plan_col, copy_no_col
    )
