"""Concurrent submission of independent Spark jobs, so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def map_in_threads(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The Spark jobs inherit the caller's job group and scheduler pool, and are cancelled with the group.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item: each wrapper holds a single copy of the local properties, which running jobs mutate.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
