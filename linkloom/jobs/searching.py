"""Keyword search over a stored inverted index."""

from pyspark.sql import SparkSession

from linkloom.operators.search import search
from linkloom.sources.snapshots import write_table


def search_site(
    spark: SparkSession,
    search_index: str,
    words: str,
    output: str,
    *,
    length: int | None = None,
) -> None:
    """Write the pages containing all search terms to <output>/matches, highest ranked first."""
    write_table(
        search(spark.read.parquet(search_index), words, length), f"{output}/matches"
    )
