"""Operators for renaming columns, casting types and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import DecimalType, FloatType, IntegerType

# Maps report column names to stored column names.
STORED_COLUMN_NAMES = {
    "customer": "parentname",
    "channel": "customer_type",
    "region": "price_branch_region",
}

_NUMERIC_CASTS = {DecimalType: "double", FloatType: "double", IntegerType: "bigint"}


def with_report_names(df: DataFrame, *names: str) -> DataFrame:
    """Rename stored columns to the given report names: any of ``customer``, ``channel`` and ``region``."""
    return df.withColumnsRenamed({STORED_COLUMN_NAMES[name]: name for name in names})


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add an increasing ``position`` to a globally sorted DataFrame so its order can be restored after a join."""
    return sorted_df.withColumn("position", monotonically_increasing_id())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_empty_cell(df: DataFrame) -> DataFrame:
    """Append a placeholder row with ``row_count`` 0, because Spark's rollup omits the grand total for empty input."""
    return union_all([df, df.sparkSession.sql("SELECT 0L AS row_count")])


def union_record_types(dfs_by_type: Mapping[str, DataFrame]) -> DataFrame:
    """Union results of different grain, adding a ``record_type`` discriminator column."""
    return union_all(
        df.select(lit(name).alias("record_type"), "*")
        for name, df in dfs_by_type.items()
    )


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast decimals and floats to double and ints to bigint for charts and notebooks. Lossy, so apply it last."""
    target_types = {
        field.name: _NUMERIC_CASTS.get(type(field.dataType)) for field in df.schema
    }
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`" if dtype else f"`{name}`"
            for name, dtype in target_types.items()
        )
    )
