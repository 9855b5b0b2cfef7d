"""Streaming jobs that process the edge log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_from_unix_date, lit

from linkloom.functions.columns import explode_rows, utc_day_number
from linkloom.operators.graph import Graph, first_seen
from linkloom.operators.ranking import rank_within_tolerance
from linkloom.scratch import materialize
from linkloom.sources.snapshots import VersionedTable
from linkloom.streaming.inbox import consume, read_inbox
from linkloom.streaming.tables import MergeOnReadTable

# A burst is a day with at least BURST_LINKS new backlinks, and more than in the preceding
# QUIET_DAYS days combined.
BURST_LINKS = 5
QUIET_DAYS = 7

RANK_ERROR = 0.01


def _merge_daily_counts(days: DataFrame) -> DataFrame:
    return days.groupBy("dst", "day").agg(F.sum("new_links").alias("new_links"))


def _daily_links_table(spark: SparkSession, output: str) -> MergeOnReadTable:
    # Keying by dst does not cause skew: even a hot key has only one row per day.
    return MergeOnReadTable(
        spark, f"{output}/daily_links", ["dst"], _merge_daily_counts
    )


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Return the bursts in the daily counts maintained by ``flag_link_bursts``.

    Columns: ``dst, link_day, new_links, previous_links``.
    """
    lookback_window = (
        Window.partitionBy("dst").orderBy("day").rangeBetween(-QUIET_DAYS, -1)
    )
    new_links = col("new_links")
    previous_links = col("previous_links")
    return (
        _daily_links_table(spark, output)
        .read()
        .withColumn(
            "previous_links", coalesce(F.sum(new_links).over(lookback_window), lit(0))
        )
        .filter((new_links >= BURST_LINKS) & (new_links > previous_links))
        .select(
            "dst",
            date_from_unix_date("day").alias("link_day"),
            new_links,
            previous_links,
        )
    )


def flag_link_bursts(
    spark: SparkSession, inbox: str, output: str, *, every: str | None = None
) -> None:
    """Flag pages with a daily spike in new backlinks. Late data may retract a flag."""
    links = MergeOnReadTable(spark, f"{output}/links", ["src", "dst"], first_seen)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_links = materialize(first_seen(batch_df))
        existing_links = first_seen(links.earlier(incoming_links, batch_id)).toDF(
            "src", "dst", "known_since"
        )
        joined_links = incoming_links.join(existing_links, ["src", "dst"], "left")
        upserts = materialize(
            joined_links.filter("coalesce(seen_at < known_since, true)")
        )
        # If late data shows that a link is older, move its count to the earlier day.
        count_deltas = (
            {"day": utc_day_number(col(timestamp_col)), "new_links": lit(delta)}
            for timestamp_col, delta in (("seen_at", 1), ("known_since", -1))
        )
        links.add(upserts, batch_id)
        _daily_links_table(spark, output).add(
            upserts.select("dst", explode_rows(*count_deltas)).dropna(), batch_id
        )

    consume(read_inbox(spark, inbox, "link_edges"), process_batch, output, every)


def rank_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the ``vertex_id, rank_score`` table published by ``keep_ranks_current``."""
    return VersionedTable(spark, f"{output}/ranks")


def keep_ranks_current(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    error: float = RANK_ERROR,
    every: str | None = None,
) -> None:
    """After each micro-batch, publish ranks converged to within a relative error tolerance.

    Each update covers all edges received so far and warm-starts from the last published ranks.
    """
    ranks = rank_table(spark, output)
    links = MergeOnReadTable(
        spark, f"{output}/links", ["src", "dst"], lambda df: Graph(df).merged().links
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        links.add(Graph.from_links(batch_df).links, batch_id)
        previous_ranks = ranks.read() if ranks.exists() else None
        ranks.publish(
            rank_within_tolerance(Graph(links.read()).stored(), error, previous_ranks)
        )

    consume(read_inbox(spark, inbox, "link_edges"), process_batch, output, every)
