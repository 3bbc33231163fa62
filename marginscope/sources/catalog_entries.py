"""Register a stored table in the Spark catalog under a name that tracks the latest committed version.

The name is a static view over two external tables. ``<name>__folders`` has one partition per data folder.
``<name>__version`` has a single partition containing a small manifest of the active folders. A commit adds its folders
and then points that partition at a new manifest, which is one atomic catalog operation. Every session that shares the
catalog, and any dependent view, therefore sees each commit atomically and without a refresh.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from marginscope.sources.files import SharedPath


class CatalogEntry:
    """A catalog entry for the stored table at ``path``. Data folders are named ``write=<id>/part=<partition>``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"{name!r} is not a table name")
        self._spark = spark
        self._root = SharedPath(spark, path)
        self.name = (
            name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        ).lower()
        self._folders, self._version = f"{self.name}__folders", f"{self.name}__version"

    def is_ours(self) -> bool:
        """Return whether the name is registered to this table in the session's catalog."""
        if not self._spark.catalog.tableExists(self._folders):
            return False
        owner = self._spark.sql(
            f"SHOW TBLPROPERTIES {self._folders} ('stored_table')"
        ).first()
        return owner.value == self._root.qualified()

    def create(self, schema: StructType, selections: Iterable[tuple[str, str]]) -> None:
        """Create the view as a union of ``selections``, each a select list and a predicate on ``part``."""
        if not self.is_ours():
            if any(
                map(
                    self._spark.catalog.tableExists,
                    (self.name, self._folders, self._version),
                )
            ):
                raise ValueError(f"the catalog already uses the name {self.name}")
            self._spark.sql(
                f"""
                CREATE TABLE {self._folders} ({schema.toDDL()}, write STRING, part STRING) USING parquet
                PARTITIONED BY (write, part) LOCATION {self._location("data")}
                TBLPROPERTIES (stored_table = {_quote_literal(self._root.qualified())})"""
            )
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self._version} (folders ARRAY<STRING>, slot STRING) USING json
            PARTITIONED BY (slot) LOCATION {self._location("catalog/listings")}""")
        active_folders = f"(SELECT folders FROM {self._version} WHERE slot = 'current')"
        is_active = (
            f"array_contains({active_folders}, concat('write=', write, '/part=', part))"
        )
        selects = (
            f"SELECT {cols} FROM {self._folders} WHERE {predicate} AND {is_active}"
            for cols, predicate in selections
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {' UNION ALL '.join(selects)}"
        )

    def point_to(self, version: int, folders: Collection[str]) -> None:
        """Set the active folders. Previously active folders stay registered for queries that are still being planned."""
        sql = self._spark.sql
        manifest_dir = f"catalog/listings/{version:010d}"
        previous = {
            row[0]
            for row in sql(f"SELECT explode(folders) FROM {self._version}").collect()
        }
        registered = {
            row[0] for row in sql(f"SHOW PARTITIONS {self._folders}").collect()
        }
        if added := sorted(set(folders) - registered):
            clauses = (
                f"{_partition_spec_sql(folder)} LOCATION {self._location(f'data/{folder}')}"
                for folder in added
            )
            sql(f"ALTER TABLE {self._folders} ADD IF NOT EXISTS {' '.join(clauses)}")

        if not (manifest := self._root / manifest_dir / "folders.json").exists():
            manifest.create_json({"folders": sorted(folders)})
        partition_spec = "PARTITION (slot = 'current')"
        sql(
            f"ALTER TABLE {self._version} ADD IF NOT EXISTS {partition_spec} LOCATION {self._location(manifest_dir)}"
        )
        sql(
            f"ALTER TABLE {self._version} {partition_spec} SET LOCATION {self._location(manifest_dir)}"
        )

        # The table is external, so dropping partitions removes only metadata and deletes no files.
        if stale := sorted(registered - previous - set(folders)):
            sql(
                f"ALTER TABLE {self._folders} DROP IF EXISTS {', '.join(map(_partition_spec_sql, stale))}"
            )

    def _location(self, relative_path: str) -> str:
        return _quote_literal((self._root / relative_path).qualified())


def _partition_spec_sql(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in pairs)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
