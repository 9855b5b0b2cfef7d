"""Readers and writers for the TSV files exchanged between jobs (no headers or quoting).

==============  ================================================================
crawl           ``doc_id TAB payload``; extra fields are ignored
URL table       ``doc_id TAB url``; line order is significant
URL index       ``vertex_id TAB url``
adjacency       ``vertex_id TAB list``; space-separated IDs, or ``HANG``
rank state      ``vertex_id TAB rank TAB out-list``
hub state       ``vertex_id TAB out-list TAB score``; list has a trailing space
authority       ``vertex_id TAB in-list TAB score``; list has a trailing space
top list        ``url``; highest ranked first
==============  ================================================================

Readers accept a file, a directory or a glob. Writers overwrite the output directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    split,
    struct,
    substring_index,
    when,
)

from linkloom.operators.adjacency import EMPTY_LIST
from linkloom.operators.lines import LineLayout, parse_lines
from linkloom.session import bind_to_effective_session


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``line_text``, along with its ``source_file``."""
    source_file = col("_metadata.file_path").alias("source_file")
    return spark.read.text(path).select(source_file, col("value").alias("line_text"))


def _parse_id_and_value(
    line: str, id_name: str, value_name: str
) -> tuple[Column, Column]:
    key = substring_index(line, "\t", 1).try_cast("bigint")
    return key.alias(id_name), get(split(line, "\t", 3), 1).alias(value_name)


def read_crawl(spark: SparkSession, path: str) -> DataFrame:
    """Read ``source_file, doc_id, payload`` rows; invalid IDs and missing payloads become null."""
    fields = _parse_id_and_value("line_text", "doc_id", "payload")
    return read_lines(spark, path).select("source_file", *fields)


def read_url_table(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no, doc_id, url`` rows; ``line_no`` sorts by file path and then by line."""
    line_no = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    fields = _parse_id_and_value("value", "doc_id", "url")
    return spark.read.text(path).select(line_no.alias("line_no"), *fields)


def read_url_index(spark: SparkSession, path: str) -> DataFrame:
    """Read ``vertex_id, url`` rows. Blank lines are skipped; a malformed line fails the job."""
    lines = read_lines(spark, path).filter(col("line_text") != "")
    index = lines.select("*", *_parse_id_and_value("line_text", "vertex_id", "url"))
    is_valid = col("vertex_id").isNotNull() & (col("url") != "")
    message = format_string(
        "Damaged URL index line in %s: %s", "source_file", "line_text"
    )
    # Wrap both columns in one validated struct so that a filter on either cannot hide the error.
    entry = when(is_valid, struct("vertex_id", "url")).otherwise(raise_error(message))
    return index.select(inline(array(entry)))


def read_parsed(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read adjacency or state lines, with the columns added by ``parse_lines``."""
    return parse_lines(read_lines(spark, path), layout)


def read_neighbor_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_adjacency`` output as ``vertex_id``, ``neighbors`` (string) and ``degree``."""
    lists = read_lines(spark, path).select(
        *_parse_id_and_value("line_text", "vertex_id", "neighbors")
    )
    neighbors = col("neighbors")
    num_spaces = octet_length(neighbors) - octet_length(replace(neighbors, lit(" ")))
    degree = when(neighbors == EMPTY_LIST, 0).otherwise(num_spaces + 1)
    return lists.withColumn("degree", degree.cast("bigint"))


def write_fields(df: DataFrame, path: str, *fields: Column | str) -> None:
    """Write one tab-separated line per row; nulls become empty fields."""
    columns = (col(field) if isinstance(field, str) else field for field in fields)
    string_cols = (coalesce(column.cast("string"), lit("")) for column in columns)
    bind_to_effective_session(df).select(concat_ws("\t", *string_cols)).write.mode(
        "overwrite"
    ).text(path)


def _write_sorted_by_id(
    df: DataFrame, path: str, files: int | None, *fields: Column | str
) -> None:
    if files is not None:
        df = df.repartitionByRange(files, "vertex_id")
    write_fields(df.sortWithinPartitions("vertex_id"), path, "vertex_id", *fields)


def write_crawl(crawl: DataFrame, path: str) -> None:
    """Write ``doc_id, payload`` rows as crawl files."""
    write_fields(crawl, path, "doc_id", "payload")


def write_url_table(url_table: DataFrame, path: str) -> None:
    """Write ``doc_id, url`` rows, globally sorted by ``line_no``."""
    write_fields(url_table.orderBy("line_no"), path, "doc_id", "url")


def write_url_index(index: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``vertex_id, url`` rows, optionally as a given number of files."""
    _write_sorted_by_id(index, path, files, "url")


def write_adjacency(lists: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``AdjacencyLists`` rows, optionally as a given number of files."""
    _write_sorted_by_id(lists, path, files, "neighbors")


def write_rank_state(
    ranks: DataFrame, lists: DataFrame, path: str, files: int | None = None
) -> None:
    """Write each vertex's ``rank_score`` with its outgoing adjacency list."""
    state = lists.join(ranks.select("vertex_id", "rank_score"), "vertex_id")
    _write_sorted_by_id(state, path, files, "rank_score", "neighbors")


def write_hits_state(
    scores: DataFrame, score: str, lists: DataFrame, path: str, files: int | None = None
) -> None:
    """Write non-null values of the hub or authority column ``score`` with their adjacency lists."""
    state = lists.join(scores.select("vertex_id", score).dropna(), "vertex_id")
    _write_sorted_by_id(state, path, files, concat("neighbors", lit(" ")), score)


def write_top_list(top_pages: DataFrame, path: str) -> None:
    """Write the top-N URLs in rank order. The list is small, so a single file is used."""
    write_fields(top_pages.coalesce(1).sortWithinPartitions("position"), path, "url")
