"""Concurrent execution of independent Spark actions to improve core utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENCY = 4


def side_by_side(
    spark: SparkSession, *actions: Callable[[], Result], at_once: int = _MAX_CONCURRENCY
) -> list[Result]:
    """Run the actions concurrently in the caller's job group and return their results. All finish before any error is raised."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
