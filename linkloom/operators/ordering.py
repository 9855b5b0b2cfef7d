"""Row numbering, running sums and top-N queries that avoid a single-partition full sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType

from linkloom.scratch import materialize

SortOrder = Sequence[Column | str]

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def _with_range_offsets(
    df: DataFrame, sum_exprs: dict[str, Column]
) -> tuple[DataFrame, dict[str, float]]:
    """Add each of ``sum_exprs`` over all preceding range partitions; also return the grand totals.

    Only one row per shuffle partition is collected to the driver, regardless of data size.
    """
    subtotals = df.groupBy("_range").agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    rows_by_partition = {row["_range"]: row for row in subtotals.collect()}
    rows = [
        rows_by_partition.get(i) for i in range(max(rows_by_partition, default=0) + 1)
    ]
    offsets, totals = {}, {}
    for name in sum_exprs:
        *starts, totals[name] = accumulate(
            ((row and row[name]) or 0 for row in rows), initial=0
        )
        array = from_json(
            lit(json.dumps(starts)), ArrayType(subtotals.schema[name].dataType)
        )
        offsets[name] = array[col("_range")]
    return df.withColumns(offsets), totals


def number_rows(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively from ``start``; only identical rows may tie in ``order_by``.

    Each task numbers one sorted range partition, which is then offset by the preceding row counts.
    The partitions are materialized first because their sampled bounds could change if recomputed.
    """
    row_in_partition = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    # Salt with the input partition id so that heavily duplicated rows can span several ranges.
    partitioned = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": spark_partition_id(), name: row_in_partition})
    )
    offset_df, _ = _with_range_offsets(partitioned, {"_before": count("*")})
    return offset_df.withColumn(name, col(name) + col("_before") + start).drop(
        "_range", "_before"
    )


def number_edges(edges: DataFrame, order_by: SortOrder) -> tuple[DataFrame, DataFrame]:
    """Assign consecutive ``slot`` numbers to the edges of each ``src``, sorted by ``order_by``.

    Also returns each source's ``first_slot`` and number of ``slots``. This avoids a window
    partitioned by source, which would sort all edges of a hot key in one task.
    """
    numbered = number_rows(edges, ["src", *order_by], "slot")
    slot_ranges = numbered.groupBy("src").agg(
        F.min("slot").alias("first_slot"), count("*").alias("slots")
    )
    return numbered, materialize(slot_ranges)


def running_sums(
    df: DataFrame, order_by: SortOrder, **columns: str
) -> tuple[DataFrame, dict[str, float]]:
    """Add an inclusive running sum for each ``name=column``; also return the grand totals."""
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    sum_exprs = {name: F.sum(column) for name, column in columns.items()}
    offset_df, totals = _with_range_offsets(partitioned, sum_exprs)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: col(name) + expr.over(window) for name, expr in sum_exprs.items()
    }
    return offset_df.withColumns(running_cols).drop("_range"), totals


def top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``, with a 1-based ``position``."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("position", row_number().over(Window.orderBy(*order_by)))


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark applies the window group limit before the shuffle, so each task emits at most ``limit``
    rows of a skewed group. Above the threshold for that optimization, an extra window applies the
    limit within each input partition first.
    """

    def take_top_n(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(
            col("position") <= limit
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df.withColumn("_task", spark_partition_id()), *group_cols, "_task"
        )
    return take_top_n(df.drop("_task"), *group_cols)
