"""Persistent cache of per-file metadata, shared across queries and applications.

Entries are stored under ``spark.marginscope.checkedFiles.dir``, falling back to ``spark.checkpoint.dir``.
The cache is only an optimisation and can be cleared whenever no job is running.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marginscope.sources.files import SharedPath
from marginscope.sources.schemas import create_empty_df
from marginscope.sources.scratch import can_stage, get_checkpoint_dir, get_run_folder

RECORD_SETTING = "spark.marginscope.checkedFiles.dir"


class FileMetadataCache:
    """A file metadata cache keyed by ``location`` and ``subject``. Supports concurrent appends from multiple jobs."""

    def __init__(
        self, spark: SparkSession, location: str, subject: str, schema: StructType
    ):
        self._spark, self._schema = spark, schema
        cache_key = hashlib.sha256(
            f"{SharedPath(spark, location).qualified()} {subject}".encode()
        ).hexdigest()[:32]
        root = _get_cache_root(spark)
        self._folder = SharedPath(spark, root) / cache_key if root else None

    @property
    def is_kept(self) -> bool:
        return self._folder is not None

    def exists(self) -> bool:
        return self.is_kept and self._folder.exists()

    def read(self) -> DataFrame:
        """Return all cached entries. Concurrent jobs may have written duplicates."""
        if not self.exists():
            return create_empty_df(self._spark, self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(str(self._folder))
        )

    def add(self, entries_df: DataFrame) -> DataFrame:
        """Append the entries atomically and read them back from storage to avoid recomputation."""
        if not self.is_kept:
            return entries_df
        # Spark ignores names with a leading underscore, so a batch only becomes visible once fully written.
        batch_id = uuid.uuid4().hex
        entries_df.write.parquet(str(staging_dir := self._folder / f"_{batch_id}"))
        staging_dir.publish_as(self._folder / batch_id)
        return self._spark.read.schema(self._schema).parquet(
            str(self._folder / batch_id)
        )


def _get_cache_root(spark: SparkSession) -> str | None:
    """Return the cache root. If none is configured, local sessions use a per-run cache and clusters disable caching."""
    if configured_dir := spark.conf.get(RECORD_SETTING, None):
        return configured_dir
    if checkpoint_dir := get_checkpoint_dir(spark):
        return f"{checkpoint_dir}/marginscope-checked-files"
    return f"{get_run_folder(spark)}/checked-files" if can_stage(spark) else None
