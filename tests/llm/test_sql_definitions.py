"""Tests that reports with a reference SQL definition match its results exactly."""

import duckdb
import pytest

from linkloom.llm import queries, queries_sql
from tests.support.compare import assert_matches_sql

DEFINITIONS = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.minhash_dedup: queries_sql.SIMILAR_DOCUMENT_GROUPS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGE_RECORDS,
}


@pytest.mark.parametrize("query", DEFINITIONS)
def test_report_matches_sql_definition(spark, corpus, query):
    conn = duckdb.connect(config={"threads": 2})
    for name in ("documents", "benchmark", "pages"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{corpus}/{name}.parquet'")
    assert_matches_sql(query(spark, corpus), conn, DEFINITIONS[query])
