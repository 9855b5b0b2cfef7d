"""Parse and validate the lines of adjacency and state files."""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    forall,
    get,
    lit,
    size,
    split,
    when,
)

from linkloom.functions.columns import with_computed_once
from linkloom.operators.adjacency import EMPTY_LIST

_ID_PATTERN = r"\A[0-9]++\z"
_ID_LIST_PATTERN = r"\A[0-9 ]*+\z"
_SCORE_PATTERN = r"\A[0-9]++(\.[0-9]++)?([Ee][+-]?[0-9]++)?\z"


class LineLayout(Enum):
    """The field order of a tab-separated line. The score is optional in state lines."""

    ADJACENCY = ("id", "list")
    RANK_STATE = ("id", "score", "list")
    HITS_STATE = ("id", "list", "score")


def _extract_field(layout: LineLayout, name: str) -> Column:
    fields = col("_fields")
    short_line_value, full_line_value = (
        get(fields, names.index(name)) if name in names else lit(None).cast("string")
        for names in (LineLayout.ADJACENCY.value, layout.value)
    )
    return when(size(fields) == 2, short_line_value).otherwise(full_line_value)


def parse_lines(lines: DataFrame, layout: LineLayout) -> DataFrame:
    """Parse ``line_text`` and add the columns ``is_valid, vertex_id, score, neighbors``.

    A line is valid only if every field is: ids must be digit strings that fit in a bigint, and a
    score must be a finite, unsigned decimal. All parsed columns are null for an invalid line.
    """
    id_text, score_text, list_text = (
        _extract_field(layout, name) for name in ("id", "score", "list")
    )
    id_list = when(list_text == EMPTY_LIST, "").when(
        list_text.rlike(_ID_LIST_PATTERN), list_text
    )
    parsed_cols = {
        "vertex_id": when(id_text.rlike(_ID_PATTERN), id_text.try_cast("bigint")),
        "score": when(score_text.rlike(_SCORE_PATTERN), score_text.try_cast("double")),
        "neighbors": array_remove(split(id_list, " "), "").try_cast("array<bigint>"),
    }
    is_valid = (
        size("_fields").isin(2, len(layout.value))
        & col("vertex_id").isNotNull()
        & forall("neighbors", lambda neighbor: neighbor.isNotNull())
        & (score_text.isNull() | (col("score") < float("inf")))
    )
    return (
        lines.withColumn("_fields", split("line_text", "\t"))
        .transform(with_computed_once, **parsed_cols)
        .transform(with_computed_once, is_valid=coalesce(is_valid, lit(False)))
        .withColumns({name: when(col("is_valid"), col(name)) for name in parsed_cols})
        .drop("_fields")
    )


def saved_scores(parsed_lines: DataFrame, output_col: str) -> DataFrame:
    """Return the maximum saved score for each ``vertex_id`` as ``output_col``."""
    scored_lines = parsed_lines.filter(col("score").isNotNull())
    return scored_lines.groupBy("vertex_id").agg(F.max("score").alias(output_col))
