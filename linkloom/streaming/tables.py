"""A merge-on-read table that ingests each micro-batch exactly once without shuffling stored data."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkloom import settings
from linkloom.sources import folders
from linkloom.sources.snapshots import Snapshots, overwrite_writer, write_table

Transform = Callable[[DataFrame], DataFrame]

COMPACT_EVERY = 16
_LEVELS = 6


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so its files are kept.
    """
    table_name = f"linkloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class MergeOnReadTable:
    """A table that stores each micro-batch in its own folder, bucketed by ``key``.

    All folders share the same bucketing, so merging them needs no shuffle and a join on the key
    shuffles only the other side. ``merge`` must group by at least the key columns and preserve the
    schema. It must give the same result however the rows were pre-aggregated, as min, sum and set
    union do. Compaction is tiered: every ``compact_every`` folders at one level are merged into one
    folder at the next, which keeps write amplification low.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        merge: Transform = lambda df: df,
        compact_every: int = COMPACT_EVERY,
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._merge = merge
        self._compact_every = compact_every
        existing_layouts = (
            name
            for name in folders.list_child_names(spark, folder)
            if name.endswith("-buckets")
        )
        layout = next(existing_layouts, f"{settings.buckets(spark)}-buckets")
        self._buckets = int(layout.partition("-")[0])
        # An empty bucketed write produces no files, so store the schema in a separate empty table.
        self._columns = f"{folder}/{layout}/columns"
        self._levels = [
            Snapshots(spark, f"{folder}/{layout}/level-{level}", "delivery")
            for level in range(_LEVELS)
        ]

    def _live_folders(self, before: int | None) -> list[str]:
        """Return the fewest folders that cover each micro-batch exactly once.

        Each folder is named after the last batch ID it contains.
        """
        paths, last_covered_id = [], -1
        for level in reversed(self._levels):
            for batch_id in level.numbers(after=last_covered_id):
                if before is None or batch_id < before:
                    paths.append(level.path(batch_id))
                    last_covered_id = batch_id
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        """Read folders as one table. A union of bucketed scans would lose their partitioning."""
        if not paths:
            raise FileNotFoundError(f"Nothing has been delivered to {self._folder}")
        schema_ddl = self._spark.read.parquet(self._columns).schema.toDDL()
        relative_paths = ",".join(
            path.removeprefix(f"{self._folder}/") for path in paths
        )
        location = f"{self._folder}/{{{relative_paths}}}".replace("'", "\\'")
        with _temporary_table_name(self._spark) as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY "
                f"({', '.join(self._key)}) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def _write_folder(self, df: DataFrame, path: str) -> None:
        with _temporary_table_name(self._spark) as table_name:
            writer = overwrite_writer(df).bucketBy(self._buckets, *self._key)
            writer.saveAsTable(table_name, "parquet", path=path)

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._buckets, *self._key)

    def add(self, df: DataFrame, batch_id: int, *, is_merged: bool = False) -> None:
        """Merge a micro-batch into the table idempotently. Batch IDs start at 0.

        Set ``is_merged`` if ``merge`` would not combine any rows of ``df``, to skip a shuffle.
        """
        if not folders.is_complete(self._spark, self._columns):
            write_table(self._merge(df).limit(0), self._columns)
        if not self._levels[0].has(batch_id):
            merged_df = df if is_merged else self._merge(df)
            self._write_folder(
                self._in_buckets(merged_df), self._levels[0].path(batch_id)
            )
        for depth, level in enumerate(self._levels[1:], 1):
            if (batch_id + 1) % self._compact_every**depth == 0 and not level.has(
                batch_id
            ):
                self._write_folder(self._latest(batch_id, depth), level.path(batch_id))

    def _latest(self, batch_id: int, depth: int) -> DataFrame:
        """Read and merge the folders to be compacted into one folder at level ``depth``."""
        level = self._levels[depth - 1]
        source_ids = level.numbers(after=batch_id - self._compact_every**depth)
        return self._merge(
            self._scan([level.path(source_id) for source_id in source_ids])
        )

    def read(self) -> DataFrame:
        """Return the merged contents of the table."""
        return self._merge(self._scan(self._live_folders(None)))

    def earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the unmerged rows stored before ``batch_id`` whose key appears in ``df``."""
        paths = self._live_folders(before=batch_id)
        if not paths:
            return df.limit(0)
        keys_df = self._in_buckets(df.select(self._key).distinct()).hint("shuffle_hash")
        return self._scan(paths).join(keys_df, self._key, "left_semi")

    def add_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert and return rows with new keys. ``df`` must be materialized and unique by key."""
        existing_df = self.earlier(df, batch_id)
        self.add(
            self._in_buckets(df).join(existing_df, self._key, "left_anti"), batch_id
        )
        return self._scan([self._levels[0].path(batch_id)])
