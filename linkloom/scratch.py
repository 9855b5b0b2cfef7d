"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Both ways of cutting lineage outlive any executor. ``materialize`` writes Parquet, so later steps
read only the columns they need and the optimizer knows the true size. ``checkpoint`` keeps the
partitioning, which saves a loop one shuffle in every iteration.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.session import bind_to_effective_session, bind_to_session
from linkloom.sources import folders

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ABSURD_BYTES = 10**300

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="linkloom-"))
    return (spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()).rstrip("/")


def _register_folder(path: str) -> str:
    if (scoped_paths := _folders_in_scope.get()) is not None:
        scoped_paths.append(path)
    return path


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return _register_folder(
        f"{_ensure_checkpoint_dir(spark)}/{app_id}/{label}-{uuid.uuid4().hex}"
    )


def _remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this module during the current run."""
    fs, hadoop_path = folders.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block.

    DataFrames built inside the block may depend on those directories, so consume them before exit.
    """
    scoped_paths: list[str] = []
    token = _folders_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in scoped_paths:
            _remove_owned_folder(spark, path)


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for ``frame`` in bytes."""
    return frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and the global aggregates observed while writing it."""

    frame: DataFrame
    totals: dict[str, Any]
    _folder: str

    def discard(self) -> None:
        """Delete the table's files."""
        _remove_owned_folder(self.frame.sparkSession, self._folder)


def _observed(
    frame: DataFrame, totals: dict[str, Column]
) -> tuple[DataFrame, Observation | None]:
    # Observe the aggregates in the write stage, where Spark counts a retried task only once.
    frame = bind_to_effective_session(frame)
    if not totals:
        return frame, None
    observation = Observation()
    return (
        frame.observe(observation, *(totals[name].alias(name) for name in totals)),
        observation,
    )


def _as_parquet(frame: DataFrame, totals: dict[str, Column]) -> MaterializedTable:
    spark = frame.sparkSession
    path = new_scratch_path(spark, "table")
    observed_df, observation = _observed(frame, totals)
    observed_df.write.parquet(path)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return MaterializedTable(
        materialized_df, observation.get if observation else {}, path
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to scratch Parquet files and return a DataFrame backed by them."""
    return _as_parquet(frame, {}).frame


def materialize_with_totals(
    frame: DataFrame, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and evaluate the named global aggregates in the same pass."""
    table = _as_parquet(frame, totals)
    return table.frame, table.totals


def checkpoint(frame: DataFrame, **totals: Column) -> MaterializedTable:
    """Checkpoint ``frame`` reliably and evaluate the named aggregates in the same pass."""
    observed_df, observation = _observed(frame, totals)
    # A checkpoint inherits its plan's size estimate, which every join multiplies. The estimate
    # eventually has so many digits that planning stalls; an occasional Parquet write resets it.
    if estimate_size_bytes(observed_df) > _ABSURD_BYTES:
        return _as_parquet(frame, totals)
    _ensure_checkpoint_dir(frame.sparkSession)
    checkpointed_df = observed_df.checkpoint()
    path = _register_folder(
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    totals = observation.get if observation else {}
    return MaterializedTable(
        bind_to_session(checkpointed_df, frame.sparkSession), totals, path
    )
