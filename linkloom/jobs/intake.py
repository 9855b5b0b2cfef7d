"""Input validation for jobs. Invalid rows are quarantined with a reason, never silently dropped."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from linkloom.operators import crawl
from linkloom.scratch import materialize
from linkloom.sources import text

log = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised when a job in strict mode encounters invalid input."""


def quarantine(df: DataFrame, output: str, name: str, strict: bool = False) -> None:
    """Write ``df`` to ``<output>/quarantine/<name>``; if ``strict``, raise when it is non-empty."""
    path = f"{output}/quarantine/{name}"
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    if rejected_count := observation.get["rows"]:
        message = f"{rejected_count} input rows cannot be used; see {path}"
        if strict:
            raise RejectedInputError(message)
        log.info(message)


def validate_records(
    records: DataFrame, output: str, name: str = "records", strict: bool = False
) -> DataFrame:
    """Quarantine crawl records missing an id, a payload or a valid URL, and return the rest."""
    quarantine(crawl.filter_rejected_records(records), output, name, strict)
    return crawl.accepted(records)


def validate_lines(
    parsed_df: DataFrame, output: str, name: str = "lines", strict: bool = False
) -> DataFrame:
    """Quarantine invalid lines with their raw text and return the valid ones, parsing only once."""
    is_valid = col("is_valid")
    lines_df = materialize(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    invalid_df = lines_df.filter(~is_valid).drop(
        "is_valid", "vertex_id", "score", "neighbors"
    )
    quarantine(invalid_df, output, name, strict)
    return lines_df.filter(is_valid).drop("is_valid", "line_text")


def scan_crawl_files(
    spark: SparkSession, crawl_path: str, urls_path: str, pattern: str | None
) -> DataFrame:
    """Read a crawl and its URL table, and return the output of ``scan_records``."""
    document_urls = materialize(
        crawl.document_urls(text.read_url_table(spark, urls_path))
    )
    return crawl.scan_records(
        text.read_crawl(spark, crawl_path), document_urls, pattern
    )


def links_of_crawl_files(
    spark: SparkSession,
    crawl_path: str,
    urls_path: str,
    output: str,
    strict: bool,
    pattern: str | None,
) -> DataFrame:
    """Read and validate a crawl and its URL table; return the output of ``explode_page_links``."""
    records = scan_crawl_files(spark, crawl_path, urls_path, pattern)
    return crawl.explode_page_links(validate_records(records, output, strict=strict))
