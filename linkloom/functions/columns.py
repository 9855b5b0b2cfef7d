"""General-purpose column expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    floor,
    inline,
    least,
    lit,
    log10,
    pmod,
    rint,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

# Floating-point sums vary in their low-order bits between runs, so sort keys are rounded.
ORDERING_DIGITS = 9


def with_computed_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, ensuring that expensive expressions are evaluated only once.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. Passing the values through a single-row generator prevents that.
    """
    computed_df = frame.withColumns(columns)
    other_cols = (name for name in frame.columns if name not in columns)
    return computed_df.select(*other_cols, inline(array(struct(*columns))))


def explode_rows(*rows: dict[str, Column]) -> Column:
    """Explode each input row into several, each given as a mapping from column name to value."""
    structs = (
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def round_significant(value: Column, digits: int = ORDERING_DIGITS) -> Column:
    """Round a positive double to ``digits`` significant digits."""
    magnitude = floor(log10(value))
    scale = F.pow(10.0, least(digits - 1 - magnitude, lit(308)))
    return when(
        (value > 0) & (value < math.inf), rint(value * scale) / scale
    ).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(3_600_000_000)))


def utc_day_number(timestamp: Column) -> Column:
    """Convert a timestamp to UTC days since the Unix epoch, regardless of the session time zone."""
    return floor(unix_seconds(timestamp) / 86_400).cast("int")
