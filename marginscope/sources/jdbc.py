"""Parallel reads from an external SQL warehouse.

All access goes through Spark's JDBC source, where each task opens its own connection and closes it on success or
failure. This module holds no connections itself.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, rtrim, when
from pyspark.sql.types import IntegralType

from marginscope.functions.columns import evaluate_once
from marginscope.functions.months import is_valid_month, parse_month
from marginscope.sources.control_totals import (
    normalize_warehouse_totals,
    build_totals_sql,
)
from marginscope.sources.schemas import MARGIN_FACT, enforce_schema
from marginscope.sources.slices import DayCounts, Slice, SliceOptions

ENVIRONMENT_PREFIX = "MARGINSCOPE_JDBC_"

_IDENTIFIER_PATTERN = r'(?:[A-Za-z_][\w$]*|"[^"]+")'


@dataclass(frozen=True)
class WarehouseSettings:
    """Warehouse connection settings. The URL and password are excluded from ``repr`` to keep them out of logs.

    A scan uses at most ``max_connections`` concurrent connections, regardless of cluster size.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    fetch_size: int = 10_000
    max_connections: int = 128

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> WarehouseSettings:
        """Read ``MARGINSCOPE_JDBC_URL`` and, if set, ``_USER``, ``_PASSWORD``, ``_CLASS`` and ``_CONNECTIONS``."""
        url, user, password, jdbc_class = (
            environment.get(ENVIRONMENT_PREFIX + name)
            for name in ("URL", "USER", "PASSWORD", "CLASS")
        )
        if not url:
            raise ValueError(f"set {ENVIRONMENT_PREFIX}URL to the warehouse's JDBC URL")
        max_connections = int(
            environment.get(f"{ENVIRONMENT_PREFIX}CONNECTIONS", cls.max_connections)
        )
        return cls(url, user, password, jdbc_class, max_connections=max_connections)

    def properties(self) -> dict[str, str]:
        optional_properties = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        base_properties = {
            "fetchsize": str(self.fetch_size),
            "preferTimestampNTZ": "true",
        }
        return base_properties | {
            name: value for name, value in optional_properties.items() if value
        }


def plan_slices(
    spark: SparkSession,
    table: str,
    settings: WarehouseSettings | None = None,
    *,
    months: Iterable[str] | None = None,
    **slice_options,
) -> list[Slice]:
    """Partition a table, or the given months, into slices of roughly equal size. See ``SliceOptions`` for options.

    Uses warehouse row counts by month and day, so slices stay balanced even if a month is skewed to one week or day.
    """
    settings, options = settings or WarehouseSettings.from_environment(), SliceOptions(
        **slice_options
    )
    _check_identifiers(
        *filter(
            None, [table, options.month_column, options.date_column, options.id_column]
        )
    )
    schema = spark.read.jdbc(
        settings.url, table, properties=settings.properties()
    ).schema
    integer_columns = {
        column.name.lower()
        for column in schema
        if isinstance(column.dataType, IntegralType)
    }
    if (options.id_column or "").strip('"').lower() not in integer_columns:
        options = replace(options, id_column=None)

    if months is None:
        return options.of_table(
            _fetch_row_counts(spark, settings, table, options, "1 = 1")
        )
    months = sorted(set(months), key=parse_month)
    month_filter = (
        " OR ".join(f"{options.month_column} = '{month}'" for month in months)
        or "1 = 0"
    )
    counts = _fetch_row_counts(spark, settings, table, options, month_filter)
    return options.of_months({month: counts.get(month, {}) for month in months})


def read_warehouse_table(
    spark: SparkSession,
    table: str,
    settings: WarehouseSettings | None = None,
    *,
    months: Iterable[str] | None = None,
    besides: Iterable[str] = (),
    **slice_options,
) -> DataFrame:
    """Read a table, or the given months, in parallel using ``plan_slices``. Column names are lowercased.

    A full table read returns every row exactly once, even if its month or date is null or malformed. Months listed in
    ``besides`` are filtered out in the warehouse.
    """
    settings = settings or WarehouseSettings.from_environment()
    slices = plan_slices(spark, table, settings, months=months, **slice_options)
    num_tasks = settings.max_connections
    # Each task reads consecutive slices, so assign them round-robin to spread each month across many tasks.
    predicates = [
        partition.condition
        for task in range(num_tasks)
        for partition in slices[task::num_tasks]
    ]
    if excluded_months := sorted(besides, key=parse_month):
        predicates = [
            f"{condition} AND {SliceOptions(**slice_options).besides(excluded_months)}"
            for condition in predicates
        ]
    df = spark.read.jdbc(
        settings.url,
        table,
        predicates=predicates or ["1 = 0"],
        properties=settings.properties(),
    )
    df = df.toDF(*(name.lower() for name in df.columns)).coalesce(num_tasks)
    # Some databases ignore trailing spaces in comparisons, so a padded month would also match.
    is_exact_match = length(
        SliceOptions(**slice_options).month_column.strip('"')
    ) == len("yyyy-MM")
    return df if months is None else df.filter(is_exact_match)


def read_warehouse_fact(
    spark: SparkSession,
    table: str,
    settings: WarehouseSettings | None = None,
    **slice_options,
) -> DataFrame:
    """Read a table with ``read_warehouse_table`` and enforce the ``MARGIN_FACT`` schema."""
    return enforce_schema(
        read_warehouse_table(spark, table, settings, **slice_options),
        MARGIN_FACT,
        table,
    )


def read_warehouse_totals(
    spark: SparkSession,
    table: str,
    settings: WarehouseSettings | None = None,
    since: str | None = None,
) -> DataFrame:
    """Compute a margin table's control totals in the warehouse, optionally from month ``since`` onwards."""
    settings = settings or WarehouseSettings.from_environment()
    condition = "1 = 1"
    _check_identifiers(table)
    if since is not None:
        parse_month(since)
        condition = f"period_month >= '{since}'"
    query = build_totals_sql(table, condition)
    return normalize_warehouse_totals(
        spark.read.jdbc(settings.url, query, properties=settings.properties())
    )


def open_warehouse_table(
    spark: SparkSession, table: str, settings: WarehouseSettings | None = None
) -> DataFrame:
    """Open any warehouse table for live queries, which read its current contents each time they run.

    Tables with ``period_month`` and ``txn_date`` are read in slices, with month filters pushed down so only matching
    months are fetched. Databases may ignore case or trailing spaces, so Spark always evaluates string comparisons.
    """
    settings = settings or WarehouseSettings.from_environment()
    _check_identifiers(table)
    df = spark.read.jdbc(settings.url, table, properties=settings.properties())
    df = df.toDF(*(name.lower() for name in df.columns))
    # Spark pushes down filters on plain columns without rechecking them. A no-op expression prevents pushdown.
    no_pushdown_columns = {
        name: concat(name, lit(""))
        for name, data_type in df.dtypes
        if data_type == "string"
    }
    if not {"period_month", "txn_date"} <= set(df.columns):
        return df.withColumns(no_pushdown_columns)

    # Filters on the _month copy run in Spark; the equality lets the optimiser infer the same filter for pushdown.
    sliced_df = read_warehouse_table(spark, table, settings).withColumn(
        "_month", evaluate_once(col("period_month"))
    )
    with_month_df = sliced_df.filter("_month = period_month").withColumns(
        {**no_pushdown_columns, "period_month": col("_month")}
    )
    null_month_df = df.filter("period_month IS NULL").withColumns(
        {**no_pushdown_columns, "period_month": lit(None)}
    )
    return with_month_df.drop("_month").unionByName(null_month_df)


def _check_identifiers(*names: str) -> None:
    for name in names:
        if not re.fullmatch(
            rf"{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*", name
        ):
            raise ValueError(f"{name!r} is not an SQL identifier")


def _fetch_row_counts(
    spark: SparkSession,
    settings: WarehouseSettings,
    table: str,
    options: SliceOptions,
    condition: str,
) -> dict[str | None, DayCounts]:
    """Fetch row counts by month and day. Malformed values are grouped under ``None`` to bound the result size."""
    group_keys = f"{options.month_column}, {options.date_column}"
    query = f"(SELECT {group_keys}, COUNT(*) AS row_total FROM {table} WHERE {condition} GROUP BY {group_keys}) counted"
    counts_df = spark.read.jdbc(
        settings.url, query, properties=settings.properties()
    ).toDF("month", "day", "rows")
    month = rtrim("month")
    day = col("day").cast("string").substr(1, len("yyyy-MM-dd"))
    is_valid_day = day.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    totals_df = counts_df.groupBy(
        when(is_valid_month(month), month), when(is_valid_day, day)
    ).agg(F.sum("rows"))
    counts = defaultdict(dict)
    for valid_month, valid_day, row_count in totals_df.collect():
        counts[valid_month][valid_day] = int(row_count)
    return dict(counts)
