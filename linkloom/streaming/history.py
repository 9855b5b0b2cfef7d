"""Link history (SCD Type 2) for a crawl, and the streaming job that maintains it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, struct

from linkloom.jobs.intake import validate_records
from linkloom.operators import crawl, history
from linkloom.operators.history import EXTENT_COLUMNS, FETCH_KEY, PERIOD_KEY
from linkloom.overlap import run_concurrently
from linkloom.scratch import materialize
from linkloom.sources.snapshots import write_table
from linkloom.sources.tables import Tables
from linkloom.streaming.inbox import consume, read_inbox
from linkloom.streaming.tables import MergeOnReadTable

# Salt each document's rows to limit skew, since one page may account for most fetches.
_NUM_SALT_BUCKETS = 16

_KEY = ["doc_id", "part"]

# Non-key column types for both tables. The first micro-batch has no stored schema to read.
_COLUMNS = {
    "fetched_at": "timestamp",
    "dst_url": "string",
    "valid_from": "timestamp",
    "delivery": "bigint",
    "src_url": "string",
    "valid_to": "timestamp",
    "last_seen_at": "timestamp",
    "fetch_count": "bigint",
}


def _get_latest_revisions(periods: DataFrame) -> DataFrame:
    latest = F.max(struct("delivery", "src_url", *EXTENT_COLUMNS)).alias("latest")
    return (
        periods.groupBy(*PERIOD_KEY, "part")
        .agg(latest)
        .select(*PERIOD_KEY, "part", "latest.*")
    )


def _add_salt(df: DataFrame, hash_col: str) -> DataFrame:
    return df.withColumn("part", pmod(F.hash(hash_col), lit(_NUM_SALT_BUCKETS)))


class LinkHistory:
    """Validity periods for each link. A micro-batch writes only the periods it changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._periods = MergeOnReadTable(
            spark, f"{folder}/periods", _KEY, _get_latest_revisions
        )
        self._fetches = MergeOnReadTable(
            spark, f"{folder}/fetches", _KEY, lambda df: df.distinct()
        )

    def add(self, pages: DataFrame, batch_id: int) -> None:
        """Idempotently merge scanned, validated crawl records into the history."""
        observations = materialize(history.extract_observations(pages))
        salts = explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
        affected_keys = (
            observations.select("doc_id")
            .distinct()
            .withColumn("part", salts)
            .withColumns(
                {name: lit(None).cast(dtype) for name, dtype in _COLUMNS.items()}
            )
        )
        periods = _get_latest_revisions(self._periods.earlier(affected_keys, batch_id))
        fetches = self._fetches.earlier(affected_keys, batch_id)
        upserts = history.compute_period_upserts(
            periods.filter("fetch_count > 0"), fetches, observations
        )
        upserts = upserts.withColumn("delivery", lit(batch_id).cast("bigint"))
        run_concurrently(
            pages.sparkSession,
            lambda: self._periods.add(
                _add_salt(upserts, "dst_url"), batch_id, is_merged=True
            ),
            lambda: self._fetches.add(
                _add_salt(observations.select(FETCH_KEY), "fetched_at"), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per link and period. ``valid_to`` is exclusive, or null if still open."""
        periods = self._periods.read().filter("fetch_count > 0")
        return periods.select(
            "doc_id", "src_url", "dst_url", "valid_from", *EXTENT_COLUMNS
        )

    def links_at(self, moment: datetime) -> DataFrame:
        """Return the links valid as of ``moment``, based on the fetches processed so far."""
        return history.links_at(self.read(), moment)


def keep_link_history(
    spark: SparkSession,
    inbox: str,
    tables: str,
    output: str,
    *,
    every: str | None = None,
) -> None:
    """Track when each link is added and removed. Late fetches correct earlier validity periods.

    Corrupt records and records without a timestamp neither open nor close a period. Records with
    the same document and timestamp are treated as one fetch with the union of their links.
    """
    doc_urls = materialize(crawl.document_urls(Tables(spark, tables)["doc_urls"]))
    link_history = LinkHistory(spark, output)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        scanned_records = crawl.scan_records(records, doc_urls)
        link_history.add(
            validate_records(scanned_records, output, f"records/delivery={batch_id}"),
            batch_id,
        )

    consume(read_inbox(spark, inbox, "crawl_records"), process_batch, output, every)


def export_links_at(
    spark: SparkSession, link_history: str, moment: datetime, output: str
) -> None:
    """Write the links valid as of a given timestamp to <output>/links."""
    write_table(LinkHistory(spark, link_history).links_at(moment), f"{output}/links")
