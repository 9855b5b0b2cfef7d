"""Contract tests for all operators: empty inputs and conflicting or unusual column names."""

import pytest
from pyspark.sql.functions import lit

from linkloom.llm import (
    chat_template,
    decontamination,
    embedding_dedup,
    html_extraction,
    line_dedup,
    mixing,
    near_dedup,
    substring_dedup,
    toxicity,
    url_filter,
)

# Names that the operators use internally, and some that need quoting.
PASSTHROUGH_COLUMNS = "doc digest key node label rate name hash moment _added _ADDED_doc _salt a.b".split()

ALL_COLUMNS_ROW_SQL = """
SELECT 1L AS doc_id, 1L AS vec_id, 1L AS item_id, 'one two three' AS text, 'web' AS source,
       1 AS weight, 0 AS toxic, '<p>one</p>' AS html, 'one' AS main_text, array(1F) AS embedding,
       'http://a.example' AS url, timestamp_seconds(5) AS fetched_at, 'bad' AS list_name,
       'a.example' AS pattern, 'block' AS action, timestamp_seconds(1) AS effective_at,
       timestamp_seconds(9) AS expires_at, '{"prompt": "a", "completion": "b"}' AS record
"""

# Operator name -> (function of the main and side inputs, output column, expected value).
OPERATORS = {
    "decontamination": (decontamination.mark_contamination, "n_hit", 3),
    "html": (
        lambda df, side_df: html_extraction.extract_main_text(
            df, html_extraction.train_extractor(side_df)
        ),
        "text",
        "one",
    ),
    "toxicity": (
        lambda df, side_df: toxicity.score_toxicity(
            df, toxicity.train_toxicity(df, side_df)
        ),
        "score",
        0,
    ),
    "urls": (url_filter.filter_urls, "blocked", True),
    "substrings": (
        lambda df, _: substring_dedup.dedup_substrings(df),
        "removed_spans",
        [],
    ),
    "chats": (lambda df, _: chat_template.format_chats(df), "layout", "completion"),
    "lines": (lambda df, _: line_dedup.dedup_lines(df), "removed_lines", []),
    "vectors": (lambda df, _: embedding_dedup.mark_similar_vectors(df), "n_links", 0),
    "minhash": (lambda df, _: near_dedup.mark_near_duplicates(df), "component_id", 1),
    "mixing": (mixing.mix_sources, "copies", 1),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_overwrites_stale_output(spark, name):
    operator, output_col, expected = OPERATORS[name]
    side_df = spark.sql(ALL_COLUMNS_ROW_SQL).withColumns(
        {column: lit(column) for column in PASSTHROUGH_COLUMNS}
    )
    result = operator(side_df.withColumn(output_col, lit("stale")), side_df)
    (row,) = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert [row[column] for column in PASSTHROUGH_COLUMNS] == PASSTHROUGH_COLUMNS
    assert row[output_col] == expected


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_output(spark, name):
    operator, output_col, _ = OPERATORS[name]
    side_df = spark.sql(ALL_COLUMNS_ROW_SQL)
    result = operator(side_df.limit(0), side_df)
    assert output_col in result.columns and result.collect() == []
