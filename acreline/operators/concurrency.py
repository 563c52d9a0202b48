"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run ``[job(item) for item in items]`` concurrently, so that straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group, tags and scratch context. If one fails, the others finish before the
    error is raised.
    """
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
