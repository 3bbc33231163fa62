"""Partitioned Parquet tables with atomic commits, so readers and restarted jobs never see a partial write.

Spark's built-in overwrite deletes before it renames, one partition at a time, and cannot truncate a partition. Here
each write goes to a new folder instead, and a small manifest then lists the folders that make up each partition::

    <table>/data/write=<id>/part=2026-02/*.parquet
    <table>/versions/0000000007.json

A job that stops before writing the manifest leaves the table unchanged and is safe to rerun. The manifest also stores
per-folder statistics (the distinct values of selected columns), so they always match the data of their version.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, shiftright, when, xxhash64
from pyspark.sql.types import StructType

from marginscope.functions.columns import ColumnOrName, as_column
from marginscope.functions.months import is_valid_month, month_of
from marginscope.sources.catalog_entries import CatalogEntry
from marginscope.sources.files import OwnedFolder, SharedPath
from marginscope.sources.locality import IN_PLACE, mark_in_place
from marginscope.sources.schemas import (
    MARGIN_FACT,
    TEXT,
    enforce_schema,
    create_empty_df,
    build_schema,
)

# Null and malformed months make poor folder names, so they are hashed into a fixed number of partitions.
IRREGULAR_PREFIX = "irregular-"
IRREGULAR_PARTITIONS = 256

# A replaced folder is retained for this many more versions so that in-flight queries can finish.
GRACE_VERSIONS = 20

# Columns of the margin table that reports match case-insensitively.
SPELLED_COLUMNS = ("price_branch_region", "customer_type")

# Statistics are skipped for a column over the per-folder count or length limit, and for a write over the total limit.
_MAX_RECORDED_VALUES = 512
_MAX_RECORDED_LENGTH = 100
_MAX_RECORDED_PER_WRITE = 100_000


def partition_by_month(month: ColumnOrName = "period_month") -> Column:
    """Return a partition expression with one partition per calendar month, named after the month."""
    irregular = concat(
        lit(IRREGULAR_PREFIX), pmod(xxhash64(month), lit(IRREGULAR_PARTITIONS))
    )
    return when(is_valid_month(month), as_column(month)).otherwise(irregular)


def partition_by_month_of_date(day: ColumnOrName) -> Column:
    return partition_by_month(month_of(day))


def unpartitioned() -> Column:
    return lit("all")


def partition_by_id_range(
    column: str, num_partitions: int = 1024, range_bits: int = 20
) -> Column:
    """Map contiguous id ranges to a fixed number of partitions, so that recent ids touch only a few of them."""
    return pmod(shiftright(column, range_bits), lit(num_partitions)).cast("string")


class StoredTable:
    """A snapshot of a table taken when it was opened, plus the changes committed through this instance.

    ``partition_by`` must have bounded cardinality, like the expressions above. Commits use optimistic concurrency: if
    another job has committed in the meantime, the commit fails instead of overwriting that job's changes. Files are
    sorted by ``cluster_by`` and have a Bloom filter for each ``searched_by`` column. The distinct values of
    ``recorded`` columns are collected at write time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Column,
        cluster_by: Sequence[str] = (),
        searched_by: Sequence[str] = (),
        recorded: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = build_schema(**{field.name: field.dataType for field in schema})
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._searched_by = searched_by
        self._recorded = recorded
        self._names = SharedPath(spark, path) / "catalog/names"
        self._data = SharedPath(spark, path) / "data"
        self._versions = SharedPath(spark, path) / "versions"
        self._own_writes: dict[OwnedFolder, int] = {}
        self._state = self._latest_state()

    @staticmethod
    def exists_at(spark: SparkSession, path: str) -> bool:
        return SharedPath(spark, f"{path}/versions").exists()

    @property
    def version(self) -> int:
        """The number of commits, or 0 if the table has never been written."""
        return self._state["version"]

    @property
    def partitions(self) -> list[str]:
        return sorted(self._state["writes"])

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows belong to."""
        return {row[0] for row in rows.select(self._partition_by).distinct().collect()}

    def belongs_in(self, partitions: Collection[str]) -> Column:
        return self._partition_by.isin(sorted(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default)."""
        return self.read_folders(self.folders(partitions)).drop("_folder")

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List the folders of the given partitions (all by default). Each write to a partition creates one."""
        return _get_partition_paths(
            self._state["writes"], self.partitions if partitions is None else partitions
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, adding a ``_folder`` column with each row's source folder."""
        return self._scan(folders).drop("part")

    def recorded_values(
        self, column: str, partitions: Iterable[str]
    ) -> set[str] | None:
        """Return the column's distinct non-null values in the given partitions, as strings.

        Returns ``None`` if any folder lacks statistics for the column.
        """
        stats = self._state.get("values", {})
        values = [
            stats.get(folder, {}).get(column) for folder in self.folders(partitions)
        ]
        return None if None in values else set().union(*values)

    def register(self, name: str) -> None:
        """Register the table in the Spark catalog so that plain SQL always reads the latest version.

        Any later job that commits with the same catalog updates the entry. If a job stops between its commit and that
        update, the entry stays one version behind until the next commit or until it is registered again.
        """
        entry = CatalogEntry(self.spark, name, self.path)
        entry.create(self.schema, self._selections())
        if not (marker_file := self._names / f"{entry.name}.json").exists():
            marker_file.create_json(entry.name)
        latest = self._latest_state()
        entry.point_to(
            latest["version"], _get_partition_paths(latest["writes"], latest["writes"])
        )

    def overwrite(self, rows: DataFrame) -> None:
        self.replace(self.partitions, rows)

    def append(self, rows: DataFrame) -> None:
        self.replace((), rows)

    def append_once(self, rows: DataFrame, step: int) -> None:
        """Append idempotently, skipping the write if this step or a later one has already been committed."""
        if step > self._state.get("step", -1):
            self._commit((), rows, step=step)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        folders: Collection[str] = (),
    ) -> None:
        """Atomically clear the given partitions and folders and append ``rows``, which may be read from this table."""
        self._commit({*self.folders(partitions), *folders}, rows)

    def _commit(
        self, replaced: Collection[str], rows: DataFrame, **progress: int
    ) -> None:
        folder = OwnedFolder(self._data, "write=")
        sorted_df = self._dealt(rows).sortWithinPartitions("part", *self._cluster_by)
        writer = sorted_df.write.options(
            **_bloom_filter_options(self._searched_by)
        ).partitionBy("part")
        writer.parquet(str(folder), compression="zstd")

        writes = {}
        for write, _, name in (
            path.partition("/part=") for path in self.folders() if path not in replaced
        ):
            writes.setdefault(name, []).append(write)
        for name in folder.path.names():
            if name.startswith("part="):
                writes.setdefault(name.removeprefix("part="), []).append(folder.name)
        state = {
            **self._state,
            **progress,
            "version": self.version + 1,
            "writes": writes,
        }
        if self._recorded:
            stats = self._state.get("values", {}) | self._values_in(folder)
            live_folders = _get_partition_paths(writes, writes)
            state["values"] = {
                name: stats[name] for name in live_folders if name in stats
            }
        (self._versions / f"{state['version']:010d}.json").create_json(state)
        self._state = state
        self._own_writes[folder] = self.version
        for name in (
            name.removesuffix(".json")
            for name in self._names.names()
            if name.endswith(".json")
        ):
            if (entry := CatalogEntry(self.spark, name, self.path)).is_ours():
                entry.point_to(self.version, _get_partition_paths(writes, writes))
        self._retire_own_writes()

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Add the ``part`` column and distribute the rows across write tasks."""
        # Rebalancing produces well-sized files and spreads a large partition over many tasks.
        return (
            self._conformed(rows)
            .withColumn("part", self._partition_by)
            .hint("rebalance", "part")
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return enforce_schema(rows, self.schema, f"the data for {self.path}")

    def _values_in(self, write: OwnedFolder) -> dict[str, dict[str, list[str]]]:
        """Collect the recorded columns' distinct values per folder of a completed write, subject to the size limits."""
        written_df = self.spark.read.schema(
            StructType([*self.schema, *build_schema(part=TEXT)])
        ).parquet(str(write))
        string_cols = (
            col(name).cast("string").substr(1, _MAX_RECORDED_LENGTH + 1).alias(name)
            for name in self._recorded
        )
        distinct_df = (
            written_df.select("part", *string_cols)
            .unpivot("part", None, "column", "value")
            .distinct()
        )
        collected = distinct_df.take(_MAX_RECORDED_PER_WRITE + 1)
        stats = defaultdict(lambda: {name: [] for name in self._recorded})
        for part, column, value in (
            collected if len(collected) <= _MAX_RECORDED_PER_WRITE else ()
        ):
            stats[f"{write.name}/part={part}"][column] += (
                [] if value is None else [value]
            )
        return {
            folder: {
                column: sorted(values)
                for column, values in columns.items()
                if _is_recordable(values)
            }
            for folder, columns in stats.items()
        }

    def compact(
        self,
        max_writes: int = 32,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Rewrite partitions that span more than ``max_writes`` folders, applying ``condense`` to their rows."""
        fragmented = [
            name
            for name, folders in self._state["writes"].items()
            if len(folders) > max_writes
        ]
        if fragmented:
            self.replace(fragmented, condense(self.read(fragmented)))

    def unused_folders(self) -> list[str]:
        """List orphaned folders from earlier or interrupted runs.

        Deleting them is left to the table's owner and is only safe while no job is running.
        """
        live_writes = self._live_writes()
        live_folders = set(self._paths(self.folders()))
        unused = []
        for write in self._data.names():
            if write in live_writes:
                parts = (
                    name
                    for name in (self._data / write).names()
                    if name.startswith("part=")
                )
                unused += [
                    path
                    for name in parts
                    if (path := f"{self._data}/{write}/{name}") not in live_folders
                ]
            else:
                unused.append(f"{self._data}/{write}")
        return unused

    def _latest_state(self) -> dict:
        manifests = [name for name in self._versions.names() if name.endswith(".json")]
        return (
            (self._versions / manifests[-1]).read_json()
            if manifests
            else {"version": 0, "writes": {}}
        )

    def _selections(self) -> list[tuple[str, str]]:
        """Return the SQL equivalent of ``read`` as (select list, partition predicate) pairs."""
        return [(", ".join(f"`{name}`" for name in self.schema.names), "true")]

    def _live_writes(self) -> set[str]:
        return {
            write for folders in self._state["writes"].values() for write in folders
        }

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self._data}/{folder}" for folder in folders]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        read_schema = StructType([*self.schema, *build_schema(write=TEXT, part=TEXT)])
        reader = self.spark.read.schema(read_schema).option("basePath", str(self._data))
        df = (
            reader.parquet(*self._paths(folders))
            if folders
            else create_empty_df(self.spark, read_schema)
        )
        return df.selectExpr(
            "* EXCEPT (write)", "concat('write=', write, '/part=', part) AS _folder"
        )

    def _retire_own_writes(self) -> None:
        """Delete this instance's replaced writes after the grace period, so long-running streams don't fill the disk."""
        live_writes = self._live_writes()
        for folder, last_live_version in list(self._own_writes.items()):
            if folder.name in live_writes:
                self._own_writes[folder] = self.version
            elif self.version - last_live_version > GRACE_VERSIONS:
                folder.remove()
                del self._own_writes[folder]


class MonthlyTable(StoredTable):
    """A table partitioned by ``period_month``, with the margin table's schema by default.

    A filter on ``period_month`` prunes partitions, and null, empty and malformed months round-trip unchanged.
    Rows flagged ``IN_PLACE`` are written without a shuffle.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = MARGIN_FACT
    ):
        def get_existing_columns(*columns: str) -> list[str]:
            return [column for column in columns if column in schema.names]

        # Cluster each file by TFA flag, region and channel so that filters can skip pages.
        cluster_by = get_existing_columns("is_tfa", *SPELLED_COLUMNS, "line_id")
        recorded = ("txn_date", *SPELLED_COLUMNS) if schema == MARGIN_FACT else ()
        super().__init__(
            spark,
            path,
            schema,
            partition_by_month(),
            cluster_by,
            get_existing_columns("line_id"),
            recorded,
        )

    def selling_days(self) -> dict[str, int]:
        """Return the number of distinct sale dates for each valid month that has date statistics."""
        months = set(self.partitions) - self.shared_partitions(self.partitions)
        dates_by_month = {
            month: self.recorded_values("txn_date", [month]) for month in months
        }
        return {
            month: len(dates)
            for month, dates in dates_by_month.items()
            if dates is not None
        }

    def spellings(self) -> dict[str, set[str]]:
        """Return the distinct region and channel values, where their statistics cover the whole table."""
        stats = {
            column: self.recorded_values(column, self.partitions)
            for column in SPELLED_COLUMNS
        }
        return {
            column: values
            for column, values in stats.items()
            if values is not None and _is_recordable(values)
        }

    @staticmethod
    def shared_partitions(partitions: Collection[str]) -> set[str]:
        """Return the partitions that hold null or malformed months. Each may contain several month values."""
        return {name for name in partitions if name.startswith(IRREGULAR_PREFIX)}

    def belongs_in(self, partitions: Collection[str]) -> Column:
        if self.shared_partitions(partitions):
            return super().belongs_in(partitions)
        return col("period_month").isin(sorted(partitions))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        regular_df, irregular_df = self._scans(folders)
        return regular_df.unionByName(irregular_df)

    def read_to_rewrite(self, folders: Collection[str]) -> DataFrame:
        """Read the given folders, flagging rows that can be rewritten without a shuffle as ``IN_PLACE``."""
        regular_df, irregular_df = self._scans(folders)
        return (
            mark_in_place(regular_df)
            .unionByName(irregular_df, allowMissingColumns=True)
            .drop("_folder")
        )

    def overwrite(self, rows: DataFrame) -> None:
        super().overwrite(
            rows if IN_PLACE in rows.columns else mark_in_place(self._conformed(rows))
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        if IN_PLACE not in rows.columns:
            return super()._dealt(rows)
        is_in_place = col(IN_PLACE).eqNullSafe(True)
        in_place_df = self._conformed(rows.filter(is_in_place)).withColumn(
            "part", self._partition_by
        )
        return in_place_df.unionByName(super()._dealt(rows.filter(~is_in_place)))

    def _scans(self, folders: Collection[str]) -> tuple[DataFrame, DataFrame]:
        """Return separate scans for valid months and for null or malformed months."""
        irregular_folders = {
            folder for folder in folders if f"/part={IRREGULAR_PREFIX}" in folder
        }
        # Deriving the month from the folder name turns every filter on it into a partition filter.
        regular_df = self._scan(sorted(set(folders) - irregular_folders)).withColumn(
            "period_month", col("part")
        )
        return regular_df.drop("part"), self._scan(sorted(irregular_folders)).drop(
            "part"
        )

    def _selections(self) -> list[tuple[str, str]]:
        [(columns, _)] = super()._selections()
        is_irregular = f"startswith(part, '{IRREGULAR_PREFIX}')"
        regular_columns = columns.replace("`period_month`", "part AS period_month")
        return [(regular_columns, f"NOT {is_irregular}"), (columns, is_irregular)]


def _get_partition_paths(
    writes: Mapping[str, Sequence[str]], partitions: Iterable[str]
) -> list[str]:
    return [
        f"{write}/part={name}"
        for name in sorted(partitions)
        for write in writes.get(name, ())
    ]


def _is_recordable(values: Collection[str]) -> bool:
    return len(values) <= _MAX_RECORDED_VALUES and all(
        len(value) <= _MAX_RECORDED_LENGTH for value in values
    )


def _bloom_filter_options(columns: Sequence[str]) -> dict[str, object]:
    """Return writer options that enable adaptive Bloom filters on the given columns.

    Parquet builds candidate filters from 4 KiB to 8 MiB and keeps the smallest that suits the row group.
    """
    options = {
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 2**23,
    }
    for column in columns:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.candidates.number#{column}"] = 12
    return options
