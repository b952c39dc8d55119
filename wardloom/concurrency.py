"""Run independent Spark jobs concurrently, so that small jobs can use the capacity that large jobs leave idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_concurrent: int,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_concurrent) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
