"""SparkSession helpers for the CLI, local mode and steps that need isolated configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# These defaults do not affect results, so values set by the deployment take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}

_private_session: ContextVar[SparkSession | None] = ContextVar(
    "private_session", default=None
)

_session_cache: WeakKeyDictionary[SparkSession, dict[frozenset, SparkSession]] = (
    WeakKeyDictionary()
)
_session_cache_lock = Lock()


def _clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in values.items():
        clone.conf.set(key, value)
    return clone


def _get_or_clone_session(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Return a cached clone with ``values`` applied and its other settings synced from ``spark``.

    If ``spark`` already has these values, return it directly.
    """
    if all(spark.conf.get(key, None) == value for key, value in values.items()):
        return spark
    with _session_cache_lock:
        clones = _session_cache.setdefault(spark, {})
        cache_key = frozenset(values.items())
        clone = clones[cache_key] = clones.get(cache_key) or _clone_session(
            spark, values
        )
        target_conf = {**spark.conf.getAll, **values}
        current_conf = clone.conf.getAll
        for key in current_conf.keys() - target_conf.keys():
            clone.conf.unset(key)
        for key, value in target_conf.items() - current_conf.items():
            clone.conf.set(key, value)
    return clone


@contextmanager
def private_settings(
    spark: SparkSession, values: Mapping[str, str], *, reuse: bool = False
) -> Iterator[None]:
    """Apply config overrides to the library's writes and checkpoints inside the block.

    These run in a cloned session, so the overrides do not affect other jobs in ``spark`` or
    DataFrames returned from the block. Spark starts Python workers per session, so blocks that run
    Python code should set ``reuse`` to share a cached clone.
    """
    session = (_get_or_clone_session if reuse else _clone_session)(
        get_effective_session(spark), values
    )
    token = _private_session.set(session)
    try:
        yield
    finally:
        _private_session.reset(token)


def get_effective_session(spark: SparkSession) -> SparkSession:
    """Return the active ``private_settings`` session, or ``spark`` if there is none."""
    return _private_session.get() or spark


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan of ``df`` to another session in the same application."""
    if df.sparkSession is spark:
        return df
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = df._jdf.queryExecution().analyzed()
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)


def bind_to_effective_session(df: DataFrame) -> DataFrame:
    """Bind ``df`` to the effective session so that any active config overrides apply."""
    return bind_to_session(df, get_effective_session(df.sparkSession))


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the session configured by ``spark-submit``, with any extra ``settings`` applied."""
    spark = SparkSession.builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with ``cores`` threads and error-only logging."""
    spark = get_session(
        {
            "spark.app.name": "linkloom",
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": str(
                os.cpu_count() if cores == "*" else cores
            ),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # The settings below cut overhead for the many short jobs in loops and streams.
            "spark.buffer.pageSize": "4m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
