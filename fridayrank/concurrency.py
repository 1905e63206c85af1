"""Run independent steps of a job concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps in parallel threads and return their results in order.

    Intended for steps that each run a sequence of short Spark jobs. All steps finish before the
    first failure is raised. They inherit the caller's job group, and their intermediate tables
    are released together with the caller's.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
