"""Numbered Parquet snapshots that are valid only once committed.

A snapshot is committed once Spark has written its ``_SUCCESS`` marker. Nothing is renamed, so this
also works on object stores. Each set of snapshots assumes a single writer at a time.
"""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from linkloom.session import bind_to_effective_session
from linkloom.sources import folders


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that creates ``_SUCCESS`` regardless of cluster config."""
    writer = bind_to_effective_session(df).write.mode("overwrite")
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame backed by it."""
    overwrite_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Snapshots:
    """Tables stored as ``<folder>/<label>=0``, ``<folder>/<label>=1`` and so on."""

    spark: SparkSession
    folder: str
    label: str = "iteration"

    def path(self, snapshot_id: int) -> str:
        """Return the path of the given snapshot."""
        return f"{self.folder}/{self.label}={snapshot_id}"

    def has(self, snapshot_id: int) -> bool:
        """Return whether the given snapshot is committed."""
        return folders.is_complete(self.spark, self.path(snapshot_id))

    def _present(self) -> list[int]:
        names = folders.list_child_names(self.spark, self.folder)
        matches = (re.fullmatch(rf"{self.label}=(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def numbers(self, after: int = -1) -> list[int]:
        """Return the committed snapshot IDs greater than ``after``, in ascending order."""
        return [
            snapshot_id
            for snapshot_id in self._present()
            if snapshot_id > after and self.has(snapshot_id)
        ]

    def latest(self) -> int | None:
        """Return the highest committed snapshot ID, or None if there is none."""
        return next(filter(self.has, reversed(self._present())), None)

    def first_missing(self) -> int:
        """Return the first ID without a committed snapshot, where an interrupted run resumes."""
        return next(snapshot_id for snapshot_id in count() if not self.has(snapshot_id))

    def first_unused(self) -> int:
        """Return the next ID after all existing snapshots, including uncommitted ones."""
        return max(self._present(), default=-1) + 1

    def write(self, snapshot_id: int, df: DataFrame) -> DataFrame:
        """Create or overwrite the given snapshot and return a DataFrame backed by it."""
        return write_table(df, self.path(snapshot_id))

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read a committed snapshot, defaulting to the latest."""
        snapshot_id = self.latest() if snapshot_id is None else snapshot_id
        if snapshot_id is None or not self.has(snapshot_id):
            path = self.folder if snapshot_id is None else self.path(snapshot_id)
            raise FileNotFoundError(f"No complete snapshot at {path}")
        return self.spark.read.parquet(self.path(snapshot_id))

    def read_many(self, snapshot_ids: Iterable[int]) -> DataFrame:
        """Read several snapshots as one DataFrame, with IDs in the column named by ``label``."""
        return self.spark.read.option("basePath", self.folder).parquet(
            *map(self.path, snapshot_ids)
        )


class VersionedTable:
    """A table that is replaced atomically: an interruption leaves the old or the new version.

    Previous versions are retained for in-flight readers and rollback.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Snapshots(spark, folder, "version")

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._versions.read()

    def read_or(self, initial_df: DataFrame) -> DataFrame:
        """Read the current version, first publishing ``initial_df`` if none exists."""
        return self.read() if self.exists() else self.publish(initial_df)

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the current version and return a DataFrame backed by its files."""
        latest_version = self._versions.latest()
        return self._versions.write(
            0 if latest_version is None else latest_version + 1, df
        )


class VersionedFileSets:
    """Versioned sets of related files, each stored in a numbered, write-once directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = Snapshots(spark, folder, "version")

    def current(self) -> str | None:
        """Return the directory of the latest committed version, or None if there is none."""
        latest_version = self._versions.latest()
        return None if latest_version is None else self._versions.path(latest_version)

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield a new directory and commit it as the current version if the block succeeds."""
        folder = self._versions.path(self._versions.first_unused())
        yield folder
        folders.touch(self._versions.spark, f"{folder}/{folders.SUCCESS_MARKER}")
