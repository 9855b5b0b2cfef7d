"""Incrementally maintain link validity periods, with support for out-of-order fetches.

A *period* is a maximal run of a document's consecutive fetches that all contain a given target.
Only periods and fetch timestamps are stored, not the links of every fetch. To merge a new batch,
all fetches of the document are numbered, and each run is encoded as *steps*: +1 at its first fetch
and -1 after its last. A new fetch inside a period subtracts itself from the run, and its observed
links add it back. The steps that do not cancel are the updated period boundaries. Each carries its
timestamps and any existing period that started there, so one shuffle both computes the periods and
detects which have changed.

To avoid skew, nothing is grouped or sorted by document alone, so the fetches of a hot key such as
the home page are distributed across all tasks.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from linkloom import settings
from linkloom.functions import payloads
from linkloom.functions.columns import explode_rows
from linkloom.operators import crawl
from linkloom.operators.ordering import running_sums
from linkloom.operators.skew import lookup
from linkloom.overlap import run_concurrently
from linkloom.scratch import materialize

FETCH_KEY = ["doc_id", "fetched_at"]
PERIOD_KEY = ["doc_id", "dst_url", "valid_from"]
EXTENT_COLUMNS = ["valid_to", "last_seen_at", "fetch_count"]

_LINK_KEY = ["doc_id", "dst_url"]

# Optional step columns, describing a link between the step's fetch and the previous fetch.
_STEP_COLUMN_TYPES = {
    "is_seen": "int",
    "was_seen": "int",
    "fetched_at": "timestamp",
    "previous_at": "timestamp",
    "src_url": "string",
    "before": "struct<valid_to: timestamp, last_seen_at: timestamp, fetch_count: bigint>",
}


def extract_observations(pages: DataFrame) -> DataFrame:
    """Return the distinct links of each intact, timestamped fetch.

    A row with a null target only records that the fetch occurred.
    """
    is_valid = (col("decode_status") == payloads.OK) & col("fetched_at").isNotNull()
    return crawl.explode_page_links(pages.filter(is_valid), "fetched_at").distinct()


def _build_fetch_timeline(known: DataFrame, seen: DataFrame) -> DataFrame:
    """Return each fetch with its sequence ``number`` and the previous and next fetch timestamps.

    ``delivered`` is the running count of fetches in the incoming batch.
    """
    flagged = known.selectExpr(*FETCH_KEY, "0 AS is_delivered").union(
        seen.selectExpr(*FETCH_KEY, "1")
    )
    fetches = flagged.groupBy(FETCH_KEY).agg(
        (F.min("is_delivered") == 0).alias("is_known"),
        F.max("is_delivered").alias("is_delivered"),
        lit(1).alias("one"),
    )
    numbered, _ = running_sums(
        fetches, FETCH_KEY, number="one", delivered="is_delivered"
    )
    fetch_columns = ("fetched_at", "is_known", "is_delivered", "delivered")
    return materialize(
        numbered.withColumn("shift", explode(lit([-1, 0, 1])))
        .groupBy("doc_id", expr("number + shift").alias("number"))
        .agg(
            *(
                expr(f"max(if(shift = 0, {name}, NULL)) AS {name}")
                for name in fetch_columns
            ),
            expr("max(if(shift = 1, fetched_at, NULL)) AS previous_at"),
            expr("max(if(shift = -1, fetched_at, NULL)) AS next_at"),
        )
        .dropna(subset="fetched_at")
    )


def _filter_affected_periods(periods: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the periods that had not ended before their document's earliest incoming fetch."""
    documents = seen.groupBy("doc_id").agg(F.max("src_url"), F.min("fetched_at"))
    documents = materialize(documents.toDF("doc_id", "src_url", "since"))
    return materialize(
        lookup(
            materialize(periods.select(*PERIOD_KEY, *EXTENT_COLUMNS)),
            documents,
            "doc_id",
        )
        .filter("valid_to IS NULL OR valid_to >= since")
        .drop("since")
    )


def _periods_to_runs(periods: DataFrame, timeline: DataFrame) -> DataFrame:
    """Join each period to its ``first`` and ``last`` fetch in the timeline."""
    runs = periods
    position = struct("number", "delivered", "is_delivered", "next_at")
    for time_col, name in (("valid_from", "first"), ("last_seen_at", "last")):
        fetches = timeline.select(
            "doc_id", col("fetched_at").alias(time_col), position.alias(name)
        )
        runs = lookup(runs, fetches, ["doc_id", time_col], keys_from=periods)
    return materialize(runs)


def _steps(links: DataFrame, *steps: dict[str, str]) -> DataFrame:
    """Explode each row into steps defined as ``{column: SQL}``; omitted columns are null."""
    types = {"number": "bigint", "step": "int", **_STEP_COLUMN_TYPES}
    rows = (
        {name: expr(s.get(name, "NULL")).cast(types[name]) for name in types}
        for s in steps
    )
    return links.select(*_LINK_KEY, explode_rows(*rows))


def _build_steps(
    runs: DataFrame, observations: DataFrame, batch_fetches: DataFrame
) -> DataFrame:
    """Build the steps for existing periods, incoming fetches within them, and link observations."""
    earliest = expr("first.delivered - first.is_delivered + 1")
    latest = col("last.delivered")
    overlaps = runs.filter(earliest <= latest).select(
        *_LINK_KEY, "src_url", explode(sequence(earliest, latest)).alias("delivered")
    )
    period_start = {
        "number": "first.number",
        "fetched_at": "valid_from",
        "src_url": "src_url",
    }
    period_end = {"number": "last.number + 1", "fetched_at": "last.next_at"}
    period_steps = _steps(
        runs,
        period_start | {"step": "1", "before": f"struct({', '.join(EXTENT_COLUMNS)})"},
        period_end | {"step": "-1", "previous_at": "last_seen_at"},
    )
    at_fetch = {
        name: name for name in ("number", "fetched_at", "previous_at", "src_url")
    }
    after_fetch = {
        "number": "number + 1",
        "fetched_at": "next_at",
        "previous_at": "fetched_at",
    }
    # A previously ingested fetch retains its existing links.
    split_steps = _steps(
        lookup(overlaps, batch_fetches.drop("doc_id"), "delivered"),
        at_fetch | {"step": "-1", "is_seen": "is_known"},
        after_fetch | {"step": "1", "was_seen": "is_known", "src_url": "src_url"},
    )
    observation_steps = _steps(
        observations, at_fetch | {"is_seen": "1"}, after_fetch | {"was_seen": "1"}
    )
    return period_steps.union(split_steps).union(observation_steps)


def _bounds(steps: DataFrame) -> DataFrame:
    """Return the fetches where a period starts (``step`` 1), ends (-1) or previously started.

    Each link's steps are partitioned by fetch number bucket (``stretch``) to limit rows per task.
    """
    bucket = expr(f"number DIV {settings.get_rows_per_task(steps.sparkSession)}")
    net_step = (
        "nvl(sum(step), 0) + nvl(max(is_seen), 0) - nvl(max(was_seen), 0) AS step"
    )
    passthrough_columns = ("fetched_at", "previous_at", "src_url", "before")
    return (
        steps.withColumn("stretch", bucket)
        .repartition(*_LINK_KEY, "stretch")
        .groupBy(*_LINK_KEY, "stretch", "number")
        .agg(expr(net_step), *(F.max(name).alias(name) for name in passthrough_columns))
        .filter("step != 0 OR before IS NOT NULL")
    )


def _pair_bounds(bounds: DataFrame, *partition_cols: str) -> DataFrame:
    """Pair each period start with the next boundary as its ``end``, keeping unpaired end rows."""
    window = Window.partitionBy(*_LINK_KEY, *partition_cols, col("step") == 0).orderBy(
        "number"
    )
    end = lead(struct("number", "fetched_at", "previous_at")).over(window)
    is_unpaired = when(col("step") > 0, end.isNull()).otherwise(
        (col("step") < 0) & lag("step").over(window).isNull()
    )
    paired = bounds.withColumns({"end": end, "is_unpaired": is_unpaired})
    return paired.filter("step > 0 OR is_unpaired OR before IS NOT NULL")


def _single_fetch_periods(observations: DataFrame) -> DataFrame:
    """Build paired boundaries directly for single-fetch documents, which need no steps."""
    end = "struct(number + 1 AS number, next_at AS fetched_at, fetched_at AS previous_at) AS end"
    columns = ("number", "fetched_at", "src_url")
    return observations.selectExpr(
        *_LINK_KEY, *columns, end, "1 AS step", "false AS is_unpaired"
    )


def _changed_periods(paired: DataFrame) -> DataFrame:
    """Pair the remaining boundaries (at most two per link and bucket); return changed periods."""
    extent = struct(
        col("end.fetched_at").alias("valid_to"),
        col("end.previous_at").alias("last_seen_at"),
        (col("end.number") - col("number")).alias("fetch_count"),
    )
    return (
        paired.filter("NOT is_unpaired")
        .unionByName(_pair_bounds(paired.filter("is_unpaired")))
        .withColumn("extent", when(col("step") > 0, extent))
        .filter("NOT extent <=> before")
        .select(
            *_LINK_KEY, col("fetched_at").alias("valid_from"), "src_url", "extent.*"
        )
        .fillna(0, "fetch_count")
    )


def compute_period_upserts(
    periods: DataFrame, fetches: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return the periods to insert or update for a batch of observations, with their ``src_url``.

    ``seen`` is the materialized output of ``extract_observations``. ``periods`` and ``fetches``
    hold the existing state of its documents. A period that was merged into an earlier one is
    returned with a ``fetch_count`` of 0. Reprocessing observations is idempotent.
    """
    affected, timeline = run_concurrently(
        seen.sparkSession,
        partial(_filter_affected_periods, periods, seen),
        partial(_build_fetch_timeline, fetches, seen),
    )
    batch_fetches = timeline.filter("is_delivered = 1")
    observations = lookup(seen.dropna(subset="dst_url"), batch_fetches, FETCH_KEY)
    is_single_fetch = expr("NOT is_known AND previous_at IS NULL AND next_at IS NULL")
    steps = _build_steps(
        _periods_to_runs(affected, timeline),
        observations.filter(~is_single_fetch),
        batch_fetches,
    )
    paired = _pair_bounds(_bounds(steps), "stretch")
    single_fetch_bounds = _single_fetch_periods(observations.filter(is_single_fetch))
    return _changed_periods(
        materialize(paired.unionByName(single_fetch_bounds, allowMissingColumns=True))
    )


def links_at(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return ``doc_id, src_url, dst_url`` for the links that were valid at ``as_of``."""
    has_ended = (col("valid_to") <= as_of).eqNullSafe(True)
    active_periods = periods.filter((col("valid_from") <= as_of) & ~has_ended)
    return active_periods.select("doc_id", "src_url", "dst_url")
