"""Run independent Spark jobs concurrently to keep the cluster busy during each job's final stages."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession,
    names: Iterable[str],
    job: Callable[[str], T],
    max_workers: int = 4,
) -> dict[str, T]:
    """Run ``job`` for each name. A failure does not cancel the other jobs and is raised after all have finished."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
