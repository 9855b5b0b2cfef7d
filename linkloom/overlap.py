"""Run independent Spark actions concurrently to make use of idle executor cores."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]


def _submit(pool: ThreadPoolExecutor, spark: SparkSession, action: Action) -> Future:
    """Submit an action to a thread that inherits the caller's job group and scratch scope."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [_submit(pool, spark, action) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that submits actions asynchronously.

    Each call first waits for the previous call's actions and propagates any exception, as does
    exiting the context. A loop can therefore write one iteration while computing the next, but
    never runs more than one iteration ahead.
    """
    pending: list[Future] = []

    def submit_actions(*actions: Action) -> None:
        while pending:
            pending.pop().result()
        pending.extend(_submit(pool, spark, action) for action in actions)

    with ThreadPoolExecutor() as pool:
        yield submit_actions
        submit_actions()
