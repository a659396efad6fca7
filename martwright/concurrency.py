"""Run independent Spark actions concurrently, so that a small write does not leave the cluster idle."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions in a thread pool and return their results in order.

    The actions inherit the caller's job group, tags and scratch scope. An exception is raised only after all of them
    have finished, so no write is still in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action) for action in actions]
    return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession, actions: Iterable[Callable[[], T]], depth: int
) -> Iterator[Future[T]]:
    """Yield a future for each action in order, while up to ``depth`` later actions are already running."""
    with ThreadPoolExecutor(depth + 1) as pool:
        pending: deque[Future[T]] = deque()
        for action in actions:
            pending.append(_submit(pool, spark, action))
            if len(pending) > depth:
                yield pending.popleft()
        yield from pending


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable[[], T]
) -> Future[T]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
