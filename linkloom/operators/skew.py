"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Skew is normal in crawl data: every page links to the home page, which is also fetched more often
than any other. Adaptive query execution splits a skewed join only when both sides come directly
from a shuffle, so this module detects and salts hot keys explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructType, TimestampType

from linkloom import settings
from linkloom.scratch import estimate_size_bytes, materialize_with_totals
from linkloom.session import get_effective_session, bind_to_effective_session

_TILE_COLUMNS = ("_tile_row", "_tile_column")

# A key is hot if its row count exceeds a task's rows divided by this value.
_HOT_KEYS_PER_TASK = 2

# Keys are counted on a sample in which the smallest hot key has about this many rows.
_SAMPLED_ROWS_PER_HOT_KEY = 1000

# Salt buckets are hashed to arbitrary tasks, so many small buckets balance best.
_PIECES_PER_SHARE = 8


def _deterministic_columns(frame: DataFrame) -> list[str]:
    """Return the columns that are safe to salt by, so a retried task partitions rows identically.

    Floating-point sums and collected arrays can differ between retries.
    """
    deterministic_types = IntegralType | StringType | TimestampType
    return [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, deterministic_types)
    ]


@dataclass(frozen=True)
class KeyProfile:
    """The distribution of a table's rows over a join key."""

    key: StructType
    rows: int
    hot_hashes: tuple[int, ...]
    ways: int
    salt_column: str = "_salt"

    @property
    def is_skewed(self) -> bool:
        """Whether any key is hot."""
        return bool(self.hot_hashes)

    @property
    def join_columns(self) -> list[str]:
        """The join keys between a salted table and a replicated table."""
        return (
            [*self.key.names, self.salt_column]
            if self.is_skewed
            else self.key.fieldNames()
        )

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        # Equal values of different types hash differently, hence the casts.
        key_cols = (
            col(field.name).try_cast(field.dataType) for field in self.key.toNullable()
        )
        return xxhash64(*key_cols).isin(*self.hot_hashes)

    def salt(self, frame: DataFrame, *hash_cols: Column | str) -> DataFrame:
        """Distribute the rows of each hot key across ``ways`` salt values."""
        if not self.is_skewed:
            return frame
        salt_value = pmod(xxhash64(*hash_cols), lit(self.ways)).cast("int")
        return frame.withColumn(
            self.salt_column, when(self.is_hot(), salt_value).otherwise(0)
        )

    def replicate(self, frame: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key once per salt value."""
        if not self.is_skewed:
            return frame
        max_salt = when(self.is_hot(), self.ways - 1).otherwise(0)
        return frame.withColumn(self.salt_column, explode(sequence(lit(0), max_salt)))

    def join(self, facts: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Salt ``facts`` matching this profile and join them to a table with few rows per key."""
        if self.salt_column in map(str.lower, facts.columns):
            return replace(self, salt_column=f"_{self.salt_column}").join(
                facts, table, how
            )
        # Hashing the partition id lets duplicate rows get different salt values.
        salted = self.salt(facts, spark_partition_id(), *_deterministic_columns(facts))
        return salted.join(self.replicate(table), self.join_columns, how).drop(
            self.salt_column
        )


def profile_keys(frame: DataFrame, *key: str) -> KeyProfile:
    """Estimate the row count of ``frame`` and detect all hot keys that would overload a task.

    The estimates affect only partitioning, never the result of a join.
    """
    spark = frame.sparkSession
    rows_per_task = settings.get_rows_per_task(spark)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / rows_per_task)
    is_total = col("hash").isNull()
    key_counts = (
        bind_to_effective_session(frame)
        .sample(sample_fraction, seed=0)
        .select(xxhash64(*key).alias("hash"))
        .rollup("hash")
        .agg(ceil(count("*") / sample_fraction).alias("rows"))
        .filter(is_total | (col("rows") > rows_per_task))
        .orderBy(is_total.desc(), desc("rows"))
    )
    default_key_limit = _HOT_KEYS_PER_TASK * settings.get_shuffle_partitions(spark)
    top_counts = key_counts.take(1 + default_key_limit)
    total_rows = top_counts[0].rows if top_counts else 0
    key_limit = _HOT_KEYS_PER_TASK * settings.choose_num_partitions(spark, total_rows)
    if min(key_limit, len(top_counts)) > default_key_limit:
        top_counts = key_counts.take(1 + key_limit)
    skew_threshold = max(rows_per_task, total_rows / key_limit)
    hot_keys = [row for row in top_counts[1:] if row.rows > skew_threshold]
    num_salts = (
        _PIECES_PER_SHARE * math.ceil(hot_keys[0].rows / skew_threshold)
        if hot_keys
        else 1
    )
    hot_hashes = tuple(row.hash for row in hot_keys)
    return KeyProfile(frame.select(*key).schema, total_rows, hot_hashes, num_salts)


def is_broadcastable(frame: DataFrame, times: int = 1) -> bool:
    """Check if Spark's size estimate of ``frame`` is within ``times`` the broadcast threshold."""
    threshold = get_effective_session(
        frame.sparkSession
    )._jconf.autoBroadcastJoinThreshold()
    return threshold > 0 and estimate_size_bytes(frame) <= times * threshold


def lookup(
    facts: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup ``table`` that has few rows per key.

    The table is broadcast if it fits the broadcast threshold. Otherwise, one pass over the join
    key finds the hot keys to salt; ``keys_from`` is a cheaper table to scan with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops facts; it cannot be a {how!r} join.")
    join_keys = [key] if isinstance(key, str) else list(key)
    if is_broadcastable(table):
        return facts.join(broadcast(table), join_keys, how)
    key_source = facts if keys_from is None else keys_from
    if (
        is_broadcastable(key_source)
        or settings.get_shuffle_partitions(facts.sparkSession)
        <= settings.MIN_PARTITIONS
    ):
        return facts.join(table, join_keys, how)
    return profile_keys(key_source, *join_keys).join(facts, table, how)


def wide_lookup(
    facts: DataFrame, table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide facts to a lookup table that scales with them and so is never broadcast.

    A shuffle hash join avoids sorting the facts. Skew detection reads only the first key column,
    unless that column has a hot value.
    """
    hinted_table = table.hint("shuffle_hash")
    if not profile_keys(facts, key[0]).is_skewed:
        return facts.join(hinted_table, list(key), how)
    return profile_keys(facts, *key).join(facts, hinted_table, how)


def lookup_endpoints(
    pairs: DataFrame,
    table: DataFrame,
    how: str = "inner",
    *,
    key: str = "vertex_id",
    ends: tuple[str, str] = ("src", "dst"),
) -> DataFrame:
    """Join ``table`` to both endpoints of each pair, renaming column ``x`` to ``<endpoint>_x``."""
    joined = pairs
    for endpoint in ends:
        renamed = table.toDF(
            *(
                endpoint if name == key else f"{endpoint}_{name}"
                for name in table.columns
            )
        )
        joined = lookup(joined, renamed, endpoint, how, keys_from=pairs)
    return joined


def _plan_tile_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the keys that are frequent on either side, with the number of buckets for each side.

    An extra row with a null key holds the total ``matches`` of all other keys.
    """
    rows_per_bucket = math.isqrt(settings.get_rows_per_task(left.sparkSession))
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    row_counts = (
        greatest(count_if(side), lit(1.0))
        for side in (tagged_keys.is_left, ~tagged_keys.is_left)
    )
    match_count = col(_TILE_COLUMNS[0]) * col(_TILE_COLUMNS[1])
    bucket_counts = (
        ceil(F.max(axis) / rows_per_bucket).alias(axis) for axis in _TILE_COLUMNS
    )
    return (
        tagged_keys.groupBy(key)
        .agg(*row_counts)
        .toDF(key, *_TILE_COLUMNS)
        .groupBy(when(greatest(*_TILE_COLUMNS) > rows_per_bucket, col(key)).alias(key))
        .agg(F.sum(match_count).alias("matches"), *bucket_counts)
    )


def _replicate_to_tiles(
    frame: DataFrame, grids: DataFrame, key: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Hash each row to one bucket on ``hash_axis`` and replicate it along ``replica_axis``."""
    bucket = pmod(xxhash64(*_deterministic_columns(frame)), col(hash_axis)) + 1
    bucketed = (
        lookup(frame, grids, key, "left")
        .fillna(1, [hash_axis, replica_axis])
        .withColumn(hash_axis, bucket)
    )
    return bucketed.withColumn(replica_axis, explode(sequence(lit(1), replica_axis)))


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    The cross product for a frequent key is split into a grid of tiles, each sized for about one
    task. Both inputs are read twice, so they should be materialized.
    """
    grids, totals = materialize_with_totals(
        _plan_tile_grids(left, right, key), keys=count(key), matches=F.sum("matches")
    )
    join_keys = [key]
    if totals["keys"]:
        left = _replicate_to_tiles(left, grids.drop("matches"), key, *_TILE_COLUMNS)
        right = _replicate_to_tiles(
            right, grids.drop("matches"), key, *reversed(_TILE_COLUMNS)
        )
        join_keys += _TILE_COLUMNS
    # Size partitions by output rows; Spark would size them by the much smaller input.
    num_partitions = settings.choose_num_partitions(
        left.sparkSession, int(totals["matches"] or 0)
    )
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop(*_TILE_COLUMNS)
    )
