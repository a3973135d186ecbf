"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from riskloom.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")

# In a worker thread, ``slots`` is the semaphore from which the running action holds one permit.
_thread_state = threading.local()


@contextmanager
def _shared_semaphore(limit: int) -> Iterator[threading.Semaphore]:
    """Yield a new semaphore for a top-level call. Nested calls reuse it and release their permit while waiting."""
    slots = getattr(_thread_state, "slots", None)
    if slots is None:
        yield threading.Semaphore(limit)
        return
    slots.release()
    try:
        yield slots
    finally:
        slots.acquire()


def _run_with_semaphore(
    slots: threading.Semaphore, action: Callable[[], Result]
) -> Result:
    _thread_state.slots = slots
    with slots:
        return action()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run ``actions`` concurrently and return their results in order. They inherit the caller's job group and tags.

    At most ``CONCURRENT_JOBS`` actions run at once, regardless of how deeply calls are nested.
    """
    limit = CONCURRENT_JOBS.of(spark)
    with _shared_semaphore(limit) as slots:
        pool = ThreadPoolExecutor(limit)
        try:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(_run_with_semaphore), slots, action
                )
                for action in actions
            ]
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each distinct item concurrently and return the results keyed by item."""
    unique_items = list(dict.fromkeys(items))
    return dict(
        zip(
            unique_items,
            run_concurrently(spark, *(partial(action, item) for item in unique_items)),
        )
    )
