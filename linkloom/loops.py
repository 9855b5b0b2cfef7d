"""Fixed partitioning and checkpointed state for iterative algorithms."""

from collections import deque
from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from linkloom import settings
from linkloom.scratch import MaterializedTable, checkpoint
from linkloom.session import private_settings

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 5


def loop_settings(num_partitions: int) -> dict[str, str]:
    """Return Spark settings for shuffles that have a fixed partition count and are read once."""
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # Lets identical stages in chained steps reuse the same compiled code.
        "spark.sql.codegen.useIdInClassName": "false",
        # Otherwise shuffle files from every iteration remain until the driver runs GC.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }


def fixed_partitions(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Return a context manager that pins the shuffle partition count, sized for ``rows``.

    Co-partitioned tables can then be joined without a shuffle in every iteration. Adaptive query
    execution and automatic broadcast joins are disabled because they would break co-partitioning.
    """
    return private_settings(
        spark, loop_settings(settings.choose_num_partitions(spark, rows))
    )


class LoopState:
    """The DataFrame passed between iterations. Only the last two checkpoints are kept on disk."""

    def __init__(self, df: DataFrame):
        self.frame = df
        self.totals: dict[str, Any] = {}
        self._versions: deque[MaterializedTable] = deque()

    def advance(self, df: DataFrame, **totals: Column) -> None:
        """Checkpoint ``df`` as the next state and store its named aggregates in ``totals``."""
        checkpointed = checkpoint(df, **totals)
        self.frame, self.totals = checkpointed.frame, checkpointed.totals
        self._versions.append(checkpointed)
        if len(self._versions) > 2:
            self._versions.popleft().discard()


def iteration_numbers(iterations: int) -> range:
    """Return zero-based iteration indices, requiring at least one iteration."""
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    return range(iterations)


def chain_steps(df: DataFrame, step: Step, times: int) -> DataFrame:
    """Chain steps into one query plan. Each must read its input only once, or the plan doubles."""
    for _ in range(times):
        df = step(df)
    return df


def iterate_with_checkpoints(
    start: DataFrame, step: Step, times: int, store_every: int = STEPS_PER_CHECKPOINT
) -> DataFrame:
    """Apply ``step`` a fixed number of times, checkpointing periodically and at the end."""
    state = LoopState(start)
    for completed in range(0, times, store_every):
        state.advance(
            chain_steps(state.frame, step, min(store_every, times - completed))
        )
    return state.frame
