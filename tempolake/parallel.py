"""Submit independent Spark jobs concurrently, so that small jobs don't wait for large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `job` on every item in a thread pool and return the results in input order.

    A failure doesn't stop the other jobs. All failures are raised in one `ExceptionGroup` at the end.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    failures = [future.exception() for future in futures if future.exception()]
    if failures:
        summary = f"{len(failures)} of {len(futures)} jobs failed, the first with: {failures[0]}"
        raise ExceptionGroup(summary, failures)
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using `parallel_map`."""
    return parallel_map(spark, lambda job: job(), jobs)
