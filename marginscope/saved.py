"""Support for saved queries.

Each package defines its saved queries in a ``queries`` module. A saved query takes a session and an input folder, has
its other arguments preset, and returns plain numeric types for a dashboard or notebook. The package's ``sql`` module
holds the equivalent DuckDB SQL, and the tests compare the results of the two.
"""

from __future__ import annotations

import functools
import importlib
import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginscope.operators.shaping import cast_numeric_columns
from marginscope.reports.periods import ReportPeriods
from marginscope.sources import Tables
from marginscope.sources.scratch import scratch_folder

# Saved queries are pinned to this date so that their results are reproducible.
AS_OF_DATE = date(2026, 3, 10)

QUERY_PACKAGES = ("reports", "drilldown", "analytics", "models", "plans", "streaming")


def saved_query(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query to cast its decimal columns to doubles."""

    @functools.wraps(query)
    def wrapper(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
        return cast_numeric_columns(query(spark, folder, **kwargs))

    return wrapper


def get_saved_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all saved queries, keyed by name."""
    modules = (
        importlib.import_module(f"marginscope.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def read_fact(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).fact


def read_fact_and_periods(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, ReportPeriods]:
    tables = Tables(spark, folder)
    return tables.fact, ReportPeriods.of(tables)


def resolve_output_path(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if given, otherwise a new scratch folder that lasts for the lifetime of the application."""
    return output or str(scratch_folder(spark, purpose))
