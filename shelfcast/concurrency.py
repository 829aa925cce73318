"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 12


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on every item, preserving input order and the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each thread its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
