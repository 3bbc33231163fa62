"""Synchronise a stored margin table with a source that has no change feed.

Deletes and in-place updates do not advance ``loaded_at``, so an incremental refresh misses them. This module computes
a digest per month on each side and copies only the months whose digests differ. For a warehouse, aggregation is pushed
down, so rows of unchanged months are never transferred. Null and malformed months are grouped under a single null key.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when, xxhash64

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.months import is_valid_month, parse_month
from marginscope.operators.shaping import union_all
from marginscope.sources import MonthlyTable
from marginscope.sources.control_totals import compute_control_totals
from marginscope.sources.jdbc import (
    WarehouseSettings,
    read_warehouse_fact,
    read_warehouse_totals,
)
from marginscope.sources.schemas import MARGIN_FACT, enforce_schema
from marginscope.sources.scratch import stage

UNCHANGED = "UNCHANGED"
CHANGED = "CHANGED"
ADDED = "ADDED"
REMOVED = "REMOVED"


class FrameSource:
    """A margin DataFrame that is cheap to scan. Full rows are compared, so a change to any column is detected."""

    def __init__(self, fact: DataFrame):
        self._fact = enforce_schema(fact, MARGIN_FACT, "margin_fact")

    def cells(self, since: str | None) -> DataFrame:
        return self.cells_of(_filter_since_month(self._fact, since))

    @staticmethod
    def cells_of(rows: DataFrame) -> DataFrame:
        return rows.withColumn("row_count", lit(1))

    def rows_of(self, months: Collection[str]) -> DataFrame:
        return self._fact.filter(col("period_month").isin(*months))

    def rows_besides(self, months: Collection[str]) -> DataFrame:
        return self._fact.filter(
            isnull("period_month") | ~col("period_month").isin(*months)
        )


class WarehouseSource:
    """A margin table in an SQL warehouse, compared using ``compute_control_totals`` and read in balanced partitions."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        settings: WarehouseSettings | None = None,
        **partition_options,
    ):
        self._address = (spark, table, settings)
        self._slicing = partition_options

    def cells(self, since: str | None) -> DataFrame:
        return read_warehouse_totals(*self._address, since)

    @staticmethod
    def cells_of(rows: DataFrame) -> DataFrame:
        return compute_control_totals(rows)

    def rows_of(self, months: Collection[str]) -> DataFrame:
        return read_warehouse_fact(*self._address, months=months, **self._slicing)

    def rows_besides(self, months: Collection[str]) -> DataFrame:
        return read_warehouse_fact(*self._address, besides=months, **self._slicing)


Source = FrameSource | WarehouseSource


def compare_months(
    source: Source, table: MonthlyTable, since: str | None = None
) -> DataFrame:
    """Return each month's change ``status``, ``stored_rows`` and ``source_rows`` without modifying the table.

    If ``since`` is given, only valid months from that month onwards are read and compared.
    """
    return _compare_months(source, table, since).drop("source")


def sync_months(
    source: Source,
    table: MonthlyTable,
    since: str | None = None,
    months_per_commit: int = 12,
) -> DataFrame:
    """Copy the months that differ according to ``compare_months``, latest first, and return the comparison.

    Committed months survive an interruption, so a rerun copies only the remainder. Copied months are read back for
    verification; ``agrees`` is true unless the month changed again in the source during the run.
    """
    comparison = stage(_compare_months(source, table, since), "compared-months")
    statuses = dict(comparison.select("period_month", "status").collect())
    valid_months = sorted(filter(None, statuses), reverse=True)
    stale = [month for month in valid_months if statuses[month] != UNCHANGED]
    for months in batched(stale, months_per_commit):
        table.replace(months, source.rows_of(months))
    if statuses.get(None, UNCHANGED) != UNCHANGED:
        invalid_month_rows = source.rows_besides(valid_months).filter(
            isnull("period_month") | ~is_valid_month()
        )
        table.replace(table.shared_partitions(table.partitions), invalid_month_rows)
        stale += table.shared_partitions(table.partitions)

    combined = union_all(
        [
            comparison,
            _compute_monthly_digests(source.cells_of(table.read(stale)), "copy"),
        ]
    )
    merged = combined.groupBy("period_month").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    is_in_sync = (col("status") == UNCHANGED) | col("copy").eqNullSafe(col("source"))
    return merged.withColumn("agrees", is_in_sync).drop("source", "copy")


def _compare_months(
    source: Source, table: MonthlyTable, since: str | None
) -> DataFrame:
    sides = {
        "stored": source.cells_of(_filter_since_month(table.read(), since)),
        "source": source.cells(since),
    }
    digests = union_all(
        _compute_monthly_digests(df, side) for side, df in sides.items()
    )
    months = (
        _filter_since_month(digests, since)
        .groupBy("period_month")
        .agg(*(F.max(side).alias(side) for side in sides))
    )
    status = (
        when(isnull("stored"), ADDED)
        .when(isnull("source"), REMOVED)
        .when(col("stored") == col("source"), UNCHANGED)
        .otherwise(CHANGED)
    )
    row_counts = (or_zero(f"{side}.row_count").alias(f"{side}_rows") for side in sides)
    return months.select("period_month", status.alias("status"), *row_counts, "source")


def _compute_monthly_digests(df: DataFrame, digest_col: str) -> DataFrame:
    """Compute an order-independent digest per month: the total ``row_count`` and the sum of the row hashes."""
    # xxhash64 skips nulls, so also hash null flags to distinguish which columns are null.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    monthly = df.groupBy("period_month").agg(
        F.sum("row_count").alias("row_count"), F.sum(row_hash).alias("hashes")
    )
    digest = struct(
        F.sum("row_count").alias("row_count"), F.sum("hashes").alias("hashes")
    )
    month = when(is_valid_month(), col("period_month"))
    return monthly.groupBy(month.alias("period_month")).agg(digest.alias(digest_col))


def _filter_since_month(rows: DataFrame, since: str | None) -> DataFrame:
    if since is None:
        return rows
    parse_month(since)
    return rows.filter(col("period_month") >= since)
