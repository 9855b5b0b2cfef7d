"""Scoring algorithm defaults and tuning parameters read from the Spark session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from linkloom.session import get_effective_session

# PageRank damping factor (probability of following a link), iteration count and top-N size.
DAMPING = 0.85
ITERATIONS = 10
TOP_PAGES = 30

# Vertex count used to scale published ranks, and the number of files per published state.
HISTORIC_VERTEX_COUNT = 3286223
STATE_FILES = 5

ROWS_PER_TASK_KEY = "spark.linkloom.rowsPerTask"
BUCKETS = "spark.linkloom.buckets"

# With a single partition, Spark would fuse all chained iterations into one task that has to hold
# all of their buffers at once.
MIN_PARTITIONS = 2

# Maximum rows per task, as a multiple of ``get_rows_per_task``.
_MAX_TASK_LOAD = 200


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count below which a table or key is not worth splitting across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the effective session's shuffle partition count."""
    return int(get_effective_session(spark).conf.get("spark.sql.shuffle.partitions"))


def buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new streaming table.

    Defaults to the shuffle partition count if set, otherwise to the default parallelism.
    """
    num_buckets = spark.conf.get(BUCKETS, None) or spark.conf.get(
        "spark.sql.shuffle.partitions", None
    )
    return int(num_buckets or spark.sparkContext.defaultParallelism)


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the shuffle partition count, lowered for small tables and raised for huge ones."""
    target_partitions = math.ceil(num_rows / get_rows_per_task(spark))
    required_partitions = math.ceil(target_partitions / _MAX_TASK_LOAD)
    return max(
        MIN_PARTITIONS,
        required_partitions,
        min(target_partitions, get_shuffle_partitions(spark)),
    )


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
