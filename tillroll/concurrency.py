"""Run independent Spark actions concurrently to improve cluster utilization on small tables."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Subject = TypeVar("Subject")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Subject], Result], items: Collection[Subject]
) -> list[Result]:
    """Call ``action`` on each item concurrently and return the results in input order.

    Each call inherits the caller's job group and tags. If one raises, the others still finish.
    """
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
