"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from marginscope.sources.schemas import SCHEMAS

_PARSERS = {
    DecimalType: Decimal,
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def stop(*_arguments: Any) -> None:
    raise SimulatedCrash


def make_sale(day: str | None = "2026-02-02", **overrides: Any) -> dict[str, Any]:
    """Build a default core sales row for ``margin_fact``, booked in the month of ``day``, with column overrides."""
    return {
        "line_id": 1,
        "txn_id": 1,
        "period_month": day and day[:7],
        "txn_date": day,
        "parentname": "Alder",
        "customer_type": "INDUSTRIAL",
        "customer_subtype": "Pallets",
        "customer_tier": "A",
        "price_branch_region": "East",
        "item_sn2": "N1",
        "item_name": "nail",
        "master2": "NAILS",
        "gl_code": "GOODS",
        "sales_amt": 100,
        "cogs_amt": 60,
        "sales_qty": 1,
        "suggested_amt": 110,
        "is_tfa": False,
        "is_service": False,
        "is_period_crossover": False,
        "loaded_at": "2026-03-01T02:00:00",
        **overrides,
    }


def tool(day: str | None, cost: float, **overrides: Any) -> dict[str, Any]:
    """Build a ``margin_fact`` row for a free-of-charge tool placement."""
    defaults = {
        "is_tfa": True,
        "gl_code": "FASTENER TOOLS",
        "item_sn2": "T1",
        "sales_amt": 0,
        "suggested_amt": None,
    }
    return make_sale(day, **{**defaults, "cogs_amt": cost, **overrides})


def change(
    change_id: int, line_id: int, change_type: str = "I", **overrides: Any
) -> dict[str, Any]:
    """Build a ledger change feed record. Deletes contain only the key and change metadata."""
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "line_id": line_id,
        "changed_at": "2026-03-10T08:00",
    }
    payload = {
        "txn_id": 1,
        "period_month": "2026-02",
        "txn_date": "2026-02-10",
        "account_id": 1,
        "product_id": 1,
        "branch_id": 1,
        "sales_amt": 100,
        "cogs_amt": 60,
        "sales_qty": 1,
    }
    return metadata if change_type == "D" else {**metadata, **payload, **overrides}


def control(
    current: str = "2026-02", comparison: str = "2026-01", **overrides: Any
) -> dict[str, Any]:
    return {
        "current_period": current,
        "comparison_period": comparison,
        "is_active": True,
        **overrides,
    }


def create_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow input table. Missing columns are null; decimals, dates and timestamps may be given as strings."""
    schema = SCHEMAS[table_name]
    parsers = {field.name: _PARSERS.get(type(field.dataType)) for field in schema}

    def parse_value(column: str, value: Any) -> Any:
        return (
            parsers[column](str(value))
            if parsers[column] and value is not None
            else value
        )

    records = [
        {column: parse_value(column, value) for column, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def fact_of(spark: SparkSession, rows: Iterable[Mapping[str, Any]]) -> DataFrame:
    return create_input_df(spark, "margin_fact", rows)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_input_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables as Parquet and return the folder path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in result order, converting decimals to floats so expected values can be numeric literals."""
    return [
        _decimals_to_floats(row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def count_rows_on_disk(folder: Path) -> int:
    """Count the rows in all Parquet part files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> list:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return [
            non_float_keys,
            [round(value, 4) for value in row if isinstance(value, float)],
        ]

    return sorted(map(tuple, rows), key=sort_key)


def query_duckdb(folder: str | Path, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{folder}/{table_name}.parquet')"
            )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], [
            _decimals_to_floats(row) for row in cursor.fetchall()
        ]


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    actual, expected = (
        list(rows) if ordered else sort_rows(rows) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(
    df: DataFrame, folder: str | Path, query: str, ordered: bool = False
) -> None:
    columns, expected = query_duckdb(folder, query)
    assert df.columns == columns
    assert_same_rows(rows_of(df), expected, ordered)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows scanned after Parquet data skipping. The query must not contain a shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows written across all shuffles in a query."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_exploded_rows(df: DataFrame) -> int:
    """Count the rows a query generates by exploding arrays."""
    return _sum_plan_metric(df, "Generate", "numOutputRows")


def _sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == node_name:
            rows += node.metrics().apply(metric).value()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return rows


def count_spark_jobs(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Count the Spark jobs triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def _decimals_to_floats(row: Sequence) -> tuple:
    return tuple(float(value) if isinstance(value, Decimal) else value for value in row)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-8)
    return left == right
