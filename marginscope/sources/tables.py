"""Read input tables from a folder, catalog database or SQL warehouse and validate each against its declared schema."""

from __future__ import annotations

import copy
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from marginscope.sources.contents import INDEXED_COLUMNS, MonthIndex
from marginscope.sources.files import SharedPath
from marginscope.sources.jdbc import WarehouseSettings, open_warehouse_table
from marginscope.sources.layouts import (
    ValidatedFiles,
    get_table_location,
    read_validated_file,
)
from marginscope.sources.schemas import SCHEMAS, enforce_schema
from marginscope.sources.stored import MonthlyTable, StoredTable, unpartitioned

CATALOG_PREFIX = "table:"
WAREHOUSE_PREFIX = "warehouse:"


class Tables:
    """A job's input tables, each opened lazily on first use.

    ``source`` is a folder containing ``<name>.parquet`` files or folders, ``table:<database>`` for the catalog, or
    ``warehouse:<schema>`` for the SQL warehouse. The warehouse schema is optional, and its settings are read from the
    environment unless provided. Keyword arguments override individual tables with a DataFrame, Parquet files, a
    stored table, ``table:<name>`` or ``warehouse:<name>``. ``absent`` lists columns known to be missing from the
    inputs; they are filled with nulls instead of raising an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None = None,
        absent: Collection[str] = (),
        warehouse: WarehouseSettings | None = None,
        **overrides: str | DataFrame,
    ):
        if unknown := sorted(overrides.keys() - SCHEMAS.keys()):
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self._source = source and str(source)
        self._absent = frozenset(absent)
        self._warehouse = warehouse
        dataframes = {
            name: override
            for name, override in overrides.items()
            if isinstance(override, DataFrame)
        }
        self._opened = {
            name: enforce_schema(df, SCHEMAS[name], name)
            for name, df in dataframes.items()
        }
        self._locations = {
            name: str(override)
            for name, override in overrides.items()
            if name not in dataframes
        }
        self._snapshots: dict[str, StoredTable] = {}
        self._streamed: set[str] = set()
        self._month_index: MonthIndex | None = None

    def location(self, name: str) -> str:
        if name in self._locations:
            return self._locations[name]
        if not self._source:
            raise ValueError(f"no location is given for {name}")
        if self._source == WAREHOUSE_PREFIX:
            return f"{WAREHOUSE_PREFIX}{name}"
        if self._source.startswith((CATALOG_PREFIX, WAREHOUSE_PREFIX)):
            return f"{self._source}.{name}"
        return f"{self._source.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table. A stored table is pinned to the version first read until ``refresh`` is called."""
        if name not in self._opened:
            df = self._open(name)
            absent_fields = [
                field for field in SCHEMAS[name] if field.name in self._absent
            ]
            if absent_fields:
                df = df.withColumns(
                    {
                        field.name: lit(None).cast(field.dataType)
                        for field in absent_fields
                    }
                )
            self._opened[name] = enforce_schema(df, SCHEMAS[name], name)
        return self._opened[name]

    def audit_files(self, name: str) -> DataFrame:
        """List each of the table's Parquet files with its validation error, if any.

        Unlike opening the table, this does not stop at the first invalid file.
        """
        location = self.location(name)
        if location.startswith(CATALOG_PREFIX):
            location = get_table_location(
                self.spark, location.removeprefix(CATALOG_PREFIX)
            )
        if (
            not location
            or location.startswith(WAREHOUSE_PREFIX)
            or StoredTable.exists_at(self.spark, location)
        ):
            raise ValueError(f"{name} is not a table of plain Parquet files")
        return ValidatedFiles(self.spark, location, self._required(name)).audit()

    def index_months(self, in_parts: bool = False) -> DataFrame:
        """Update the margin folder's index and return the files, rows and selling days per month.

        Set ``in_parts`` for data delivered as Spark-style part files, so that each subfolder counts as one file.
        """
        fact = self.fact
        if not self._month_index:
            raise ValueError(
                "margin_fact is not a folder of plain Parquet files with months and sale dates"
            )
        return self._month_index.update(fact, in_parts)

    def fact_of(self, month_predicate: Column) -> DataFrame:
        """Filter the fact table by a ``period_month`` predicate, skipping unrelated files if the folder is indexed."""
        df = self.fact.filter(month_predicate)
        return (
            df.filter(self._month_index.may_hold(month_predicate))
            if self._month_index
            else df
        )

    def selling_days(self) -> dict[str, int]:
        """Return selling days per month from stored table statistics or the folder index; empty if unavailable."""
        self.read("margin_fact")
        return (
            metadata.selling_days()
            if (metadata := self._snapshots.get("margin_fact", self._month_index))
            else {}
        )

    def spellings(self) -> dict[str, set[str]]:
        """Return the distinct region and channel values recorded by a stored margin table; empty if unavailable."""
        self.read("margin_fact")
        return (
            snapshot.spellings()
            if (snapshot := self._snapshots.get("margin_fact"))
            else {}
        )

    def refresh(self) -> bool:
        """Invalidate snapshots of stored tables that changed after being opened, and return whether there were any."""
        stale = [
            name
            for name, snapshot in self._snapshots.items()
            if self._stored(name).version != snapshot.version
        ]
        for name in stale:
            del self._opened[name], self._snapshots[name]
        return bool(stale)

    def copy(self) -> Tables:
        """Return a copy with the same open tables that can be refreshed independently."""
        clone = copy.copy(self)
        clone._opened, clone._snapshots = dict(self._opened), dict(self._snapshots)
        return clone

    def _open(self, name: str) -> DataFrame:
        location = self.location(name)
        if location.startswith(CATALOG_PREFIX):
            table = location.removeprefix(CATALOG_PREFIX)
            if folder := get_table_location(self.spark, table):
                ValidatedFiles(self.spark, folder, self._required(name)).check()
            return self.spark.table(table)
        if location.startswith(WAREHOUSE_PREFIX):
            return open_warehouse_table(
                self.spark, location.removeprefix(WAREHOUSE_PREFIX), self._warehouse
            )
        if StoredTable.exists_at(self.spark, location):
            snapshot = self._stored(name)
            if not snapshot.version:
                raise ValueError(f"the first write of {location} has not finished")
            self._snapshots[name] = snapshot
            return snapshot.read()
        if SharedPath(self.spark, location).is_file():
            return read_validated_file(self.spark, location, self._required(name))
        files = ValidatedFiles(self.spark, location, self._required(name))
        if name == "margin_fact" and not self._absent & INDEXED_COLUMNS:
            self._month_index = MonthIndex(location, files.listing)
        return files.read()

    def _required(self, name: str) -> StructType:
        return StructType(
            [field for field in SCHEMAS[name] if field.name not in self._absent]
        )

    def _stored(self, name: str) -> StoredTable:
        if name == "margin_fact":
            return MonthlyTable(self.spark, self.location(name))
        return StoredTable(
            self.spark, self.location(name), SCHEMAS[name], unpartitioned()
        )

    def stream(self, name: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of its existing Parquet files and any later added to its folder."""
        location = self.location(name)
        self._streamed.add(name)
        # With the default maxFileAge, Spark would skip files more than a week older than the newest one.
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_batch
        ).option("maxFileAge", "36500d")
        if location.startswith(CATALOG_PREFIX):
            self.read(name)
            return enforce_schema(
                reader.table(location.removeprefix(CATALOG_PREFIX)), SCHEMAS[name], name
            )
        if location.startswith(WAREHOUSE_PREFIX) or StoredTable.exists_at(
            self.spark, location
        ):
            raise ValueError(
                f"{location} is a stored table, whose rows are rewritten, and cannot be streamed"
            )

        self.check_arrivals()
        if SharedPath(self.spark, location).is_file():
            # The file source only accepts folders and globs, so pass a single file as a glob.
            folder, _, file_name = location.rpartition("/")
            location = f"{folder or '.'}/{{{file_name}}}"
        return reader.schema(SCHEMAS[name]).parquet(location)

    def check_arrivals(self) -> None:
        """Raise ``SchemaMismatch`` if an invalid file has arrived in a table that is being streamed."""
        for name in self._streamed:
            try:
                self.copy()._open(name)
            except AnalysisException as exc:
                # A folder with no files yet has nothing to validate.
                if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise

    @property
    def fact(self) -> DataFrame:
        """One row per loaded sales line."""
        return self.read("margin_fact")

    @property
    def control(self) -> DataFrame:
        """The report settings."""
        return self.read("report_control")

    @property
    def requests(self) -> DataFrame:
        """Report requests with their raw arguments."""
        return self.read("report_requests")

    @property
    def changes(self) -> DataFrame:
        """The ledger's change feed."""
        return self.read("ledger_changes")

    @property
    def extract(self) -> DataFrame:
        """Lines of JSON extract files."""
        return self.read("fact_extract")

    @property
    def accounts(self) -> DataFrame:
        """Customer companies and their sites."""
        return self.read("customer_accounts")

    @property
    def products(self) -> DataFrame:
        """Products with their groups and categories."""
        return self.read("product_catalog")

    @property
    def prices(self) -> DataFrame:
        """Suggested price history."""
        return self.read("price_list")

    @property
    def agreements(self) -> DataFrame:
        """Tool placement agreements."""
        return self.read("tool_agreements")

    @property
    def branches(self) -> DataFrame:
        """Pricing branches and their regions."""
        return self.read("branches")
