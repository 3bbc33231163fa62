"""Utilities for small files and directories on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A path on cluster-wide shared storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{child}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves identically on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def fingerprint(self) -> tuple[str, int, int]:
        """Return the file's qualified path, size and modification time, for change detection."""
        status = self._fs.getFileStatus(self._path)
        return (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write. Never overwrites an existing file."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content, sort_keys=True).encode())
        finally:
            stream.close()
        temp_path.publish_as(self)

    def publish_as(self, target: SharedPath) -> None:
        """Rename a fully written file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(
                f"cannot publish {target}: another run got there first"
            )


class OwnedFolder:
    """A uniquely named directory created by this run. These are the only paths the library deletes."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = parent / self.name

    def __str__(self) -> str:
        return str(self.path)

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)

    def remove_on_exit(self) -> None:
        self.path._fs.mkdirs(self.path._path)
        self.path._fs.deleteOnExit(self.path._path)
