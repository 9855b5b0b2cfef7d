"""Build and query a site's inverted index, with posting lists ordered by rank score."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    floor,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)

from linkloom import settings
from linkloom.operators.ordering import number_rows, top_rows
from linkloom.operators.skew import lookup
from linkloom.scratch import materialize

# Posting lists are numbered in blocks of documents, sized as this multiple of the rows per task.
_TASKS_PER_BLOCK = 10


def _rank_sort_order() -> list[Column | str]:
    return [desc_nulls_last("rank_score"), "url", "doc_id"]


def strip_html_tags(html: Column) -> Column:
    """Replace each span from '<' through the next '>' with a space, keeping any unclosed '<'."""
    # Skip the text after the last '>', where the regex would scan to the end for every '<'.
    tail = substring_index(html, ">", -1)
    head = left(html, length(html) - length(tail))
    return concat(regexp_replace(head, "<[^>]*+>", " "), tail)


def _explode_terms(documents: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
    """Tokenize into one row per ``term``: a lowercased maximal run of letters and decimal digits."""
    tokens = explode(regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]++"), 0))
    return documents.select(*keep_cols, tokens.alias("term")).withColumn(
        "term", lower("term")
    )


def _rank_documents(
    pages: DataFrame, url_index: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return each document's ``rank_score`` and global row number ``place``, highest score first."""
    url_scores = url_index.join(scores, "vertex_id").select("url", "rank_score")
    scored_docs = lookup(
        pages.select("doc_id", "url"), materialize(url_scores), "url", "left"
    )
    return number_rows(materialize(scored_docs), _rank_sort_order(), "place")


def _with_positions(postings: DataFrame) -> DataFrame:
    """Number each term's postings in one shuffle, which also leaves them sorted by term.

    Common terms appear in nearly every document, so posting lists are split into blocks. Each
    block after the first gets an extra offset row holding the number of preceding postings.
    """
    block_size = _TASKS_PER_BLOCK * settings.get_rows_per_task(postings.sparkSession)
    block_postings = postings.withColumns(
        {"block": floor(col("place") / block_size), "rows": lit(1)}
    )
    offset_window = (
        Window.partitionBy("term")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        block_postings.groupBy("term", "block")
        .agg(F.sum(count("*")).over(offset_window).alias("rows"))
        .dropna(subset="rows")
    )
    position_window = Window.partitionBy("term", "block").orderBy(
        asc_nulls_first("place")
    )
    return (
        block_postings.unionByName(materialize(block_offsets), allowMissingColumns=True)
        .repartitionByRange("term", "block")
        .withColumn("position", F.sum("rows").over(position_window))
        .dropna(subset="place")
    )


def word_index(pages: DataFrame, url_index: DataFrame, scores: DataFrame) -> DataFrame:
    """Build an inverted index of ``term, position, doc_id, url, occurrences, rank_score``.

    ``pages`` is a materialized table of ``doc_id`` (unique), ``url`` and ``html``. ``position``
    numbers a term's pages from 1 by saved rank score (descending, nulls last), then by URL and id.
    HTML entities are not decoded, no terms are dropped and posting lists are not truncated.
    """
    documents = _rank_documents(pages, url_index, scores)
    ranked_pages = pages.select("doc_id", "html").join(
        documents.hint("shuffle_hash"), "doc_id"
    )
    postings = (
        _explode_terms(ranked_pages, strip_html_tags(col("html")), *documents.columns)
        .groupBy(*documents.columns, "term")
        .agg(count("*").alias("occurrences"))
    )
    numbered = _with_positions(materialize(postings))
    return numbered.select(
        "term", "position", "doc_id", "url", "occurrences", "rank_score"
    )


def search(index: DataFrame, query: str, top_n: int | None = None) -> DataFrame:
    """Return documents matching all ``query`` terms by ``position``, limited to ``top_n`` if set.

    ``occurrences`` is summed over the query terms. The term filter is pushed down to the scan, so
    only the matching parts of a stored index are read. A query with no terms returns no rows.
    """
    query_tokens = _explode_terms(index.sparkSession.range(1), lit(query))
    terms = {row.term for row in query_tokens.collect()}
    matches = (
        index.filter(col("term").isin(terms))
        .groupBy("doc_id", "url", "rank_score")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("terms"))
        .filter(col("terms") == len(terms))
    )
    if top_n is None:
        ranked = number_rows(
            materialize(matches), _rank_sort_order(), "position", start=1
        )
    else:
        ranked = top_rows(matches, _rank_sort_order(), top_n)
    position = col("position").cast("bigint")
    return ranked.select(
        position, "doc_id", "url", "occurrences", "rank_score"
    ).orderBy(position)
