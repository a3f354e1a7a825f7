"""Submit independent Spark jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

MAX_THREADS = 16


def submit(
    spark: SparkSession, pool: ThreadPoolExecutor, work: Callable, *args
) -> Future:
    """Run ``work`` in the thread pool, inheriting the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(work), *args)


def parallel_map(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to the items concurrently, preserving their order. A failure is raised after all calls finish."""
    items = list(items)
    if len(items) < 2:
        return [work(item) for item in items]
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [submit(spark, pool, work, item) for item in items]
    return [future.result() for future in futures]


def once_per_key(work: Callable[[Key], Result]) -> Callable[[Key], Result]:
    """Like ``functools.cache``, but concurrent calls for a key wait for the first result instead of recomputing it."""
    cache: dict[Key, Result] = {}
    locks: dict[Key, threading.Lock] = {}

    def get_or_compute(key: Key) -> Result:
        with locks.setdefault(key, threading.Lock()):
            if key not in cache:
                cache[key] = work(key)
            return cache[key]

    return get_or_compute
