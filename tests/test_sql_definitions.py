"""Tests that every query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from linkloom.plans import (
    crawl_sql,
    files_sql,
    links_sql,
    reports_sql,
    scoring_sql,
    streams_sql,
    structure_sql,
    upkeep_sql,
)
from linkloom.plans.catalog import QUERIES
from tests.support.compare import assert_matches_sql

MODULES = (
    crawl_sql,
    files_sql,
    links_sql,
    reports_sql,
    scoring_sql,
    streams_sql,
    structure_sql,
    upkeep_sql,
)
DEFINITIONS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in MODULES
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(spark, tables, duck, name):
    assert_matches_sql(QUERIES[name](spark, tables), duck, DEFINITIONS[name])
