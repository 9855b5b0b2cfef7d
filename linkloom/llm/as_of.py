"""As-of lookups over a sorted DataFrame with arbitrarily skewed keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    last,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from linkloom.operators.ordering import SortOrder
from linkloom.scratch import materialize


def with_previous(
    df: DataFrame, keys: list[str], order: SortOrder, value_col: str
) -> DataFrame:
    """Add ``previous``: the last non-null ``value_col`` among earlier rows with the same key.

    A window partitioned by key would sort a hot key in a single task. Range partitioning instead
    splits hot keys across tasks, and the last value from earlier partitions is carried forward by
    broadcasting one row per partition. ``order`` must uniquely order the rows within each key.
    """
    # Materialize because range boundaries are sampled and would change on recomputation.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    key_value = when(
        isnotnull(value_col), struct(struct(*keys).alias("key"), value_col)
    )
    preceding = (Window.unboundedPreceding, -1)
    carryover_df = (
        partitioned_df.groupBy("_range")
        .agg(max_by(key_value, when(isnotnull(value_col), col("_row"))).alias("_last"))
        .withColumn(
            "_last",
            last("_last", True).over(Window.orderBy("_range").rowsBetween(*preceding)),
        )
    )
    partition_window = (
        Window.partitionBy("_range").orderBy("_row").rowsBetween(*preceding)
    )
    return (
        partitioned_df.join(broadcast(carryover_df), "_range")
        .withColumn(
            "_last", coalesce(last(key_value, True).over(partition_window), "_last")
        )
        .withColumn(
            "previous",
            when(col("_last.key") == struct(*keys), col(f"_last.{value_col}")),
        )
        .drop("_range", "_row", "_last")
    )
