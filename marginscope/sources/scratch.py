"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table survives the loss of any executor and cuts the lineage of an iterative job. Unlike a checkpoint, it is
columnar and tells the planner its true size, which then decides whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from marginscope.sources.files import OwnedFolder, SharedPath

_run_folders: dict[tuple[str, str], OwnedFolder] = {}
_run_folders_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def can_stage(spark: SparkSession) -> bool:
    return (
        bool(get_checkpoint_dir(spark))
        or spark.sparkContext.master.partition("[")[0] == "local"
    )


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory in local mode only."""
    if not can_stage(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return get_checkpoint_dir(spark) or f"file:{tempfile.gettempdir()}"


def get_run_folder(spark: SparkSession) -> SharedPath:
    """Return this application's scratch directory, which is deleted when the application exits."""
    with _run_folders_lock:
        root = get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _run_folders:
            _run_folders[key] = OwnedFolder(SharedPath(spark, root), "marginscope-")
            _run_folders[key].remove_on_exit()
    return _run_folders[key].path


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a unique path under the directory from ``get_run_folder``."""
    return OwnedFolder(get_run_folder(spark), f"{purpose}-")


def stage(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialise the DataFrame to shared storage and read it back."""
    return _write_and_read(frame, scratch_folder(frame.sparkSession, purpose), {})[0]


def stage_with_metrics(
    frame: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the DataFrame and collect aggregate metrics over all rows during the write."""
    return _write_and_read(frame, scratch_folder(frame.sparkSession, purpose), metrics)


@contextmanager
def staged_briefly(
    frame: DataFrame, purpose: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Stage the DataFrame for the duration of a ``with`` block, reading it back through ``spark`` if provided."""
    spark = spark or frame.sparkSession
    folder = scratch_folder(spark, purpose)
    try:
        yield _write_and_read(frame, folder, {}, spark)[0]
    finally:
        folder.remove()


class IterationState:
    """The staged state of an iterative job. Saving a new state deletes the previous one."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: OwnedFolder | None = None

    def save(
        self, frame: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        previous_folder, self._folder = self._folder, scratch_folder(
            frame.sparkSession, self._purpose
        )
        result = _write_and_read(frame, self._folder, metrics)
        if previous_folder:
            previous_folder.remove()
        return result


def _write_and_read(
    frame: DataFrame,
    folder: OwnedFolder,
    metrics: dict[str, Column],
    reader: SparkSession | None = None,
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if metrics:
        frame = frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    frame.write.parquet(str(folder))
    staged_df = (
        (reader or frame.sparkSession).read.schema(frame.schema).parquet(str(folder))
    )
    return staged_df, observation.get if metrics else {}
