"""Helpers for comparing results, ignoring row order."""

import math

from pyspark.sql import DataFrame


def rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9)
    return left == right


def assert_rows(result, expected):
    """Assert that the rows match in any order, including duplicates.

    Floats are compared with a relative tolerance of 1e-9.
    """
    actual = sorted(rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, connection, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = connection.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_rows(result_df, expected.fetchall())
