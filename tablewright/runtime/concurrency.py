"""Helpers for submitting independent Spark jobs concurrently to improve cluster utilisation."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to every item concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each call separately so that threads do not share one set of Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def map_with_dependencies(
    spark: SparkSession, func: Callable, items: Iterable[Hashable]
) -> list:
    """Like `map_concurrently`, but also pass `func` a callback to await an earlier item's result."""
    futures = {}

    def await_result(dependency: Hashable) -> object:
        return futures[dependency].result()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(func), item, await_result
            )
        return list(map(await_result, futures))


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run the functions concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
