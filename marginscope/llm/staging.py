"""Shuffle cleanup and partitioning helpers for multi-step corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a step's shuffle files as soon as its result is staged.

    By default they remain until the next garbage collection, so a multi-step job would need disk space for all of its
    shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def repartition_work_items(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy rows to a fixed partition count so Spark cannot coalesce them into one task."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
