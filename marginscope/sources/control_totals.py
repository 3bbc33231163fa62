"""Control totals for the margin table, computed identically in Spark and in an SQL database.

Lines are counted and summed by month, day and combination of flags. The totals change when a line is inserted, deleted,
moved between groups, reloaded or given a new amount, unless another change in the same group offsets it exactly. Text
is excluded because collation varies between databases, so a rename is detected only if it updates ``loaded_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length

from marginscope.sources.schemas import MARGIN_FACT
from marginscope.sources.slices import END_MARKER, append_end_marker

_GROUP_KEYS = ("txn_date", "is_tfa", "is_service", "is_period_crossover")
_SUM_COLUMNS = (
    "line_id",
    "txn_id",
    "sales_amt",
    "cogs_amt",
    "sales_qty",
    "suggested_amt",
)
# The widest decimal type supported by all common databases.
_WIDE_DECIMAL = "DECIMAL(31, 2)"

# Maps each total to its SQL expression (run by both Spark and the database) and result type.
_AGGREGATES = {
    "row_count": ("COUNT(*)", "bigint"),
    "last_load": ("MAX(loaded_at)", "timestamp_ntz"),
    **{f"count_{name}": (f"COUNT({name})", "bigint") for name in _SUM_COLUMNS},
    **{
        f"sum_{name}": (f"SUM(CAST({name} AS {_WIDE_DECIMAL}))", _WIDE_DECIMAL)
        for name in _SUM_COLUMNS
    },
}


def compute_control_totals(fact: DataFrame) -> DataFrame:
    return _cast_totals(
        fact.groupBy("period_month", *_GROUP_KEYS).agg(
            *(F.expr(expr) for expr, _ in _AGGREGATES.values())
        )
    )


def build_totals_sql(table: str, condition: str) -> str:
    """Build the subquery that computes control totals in the database for rows matching ``condition``."""
    keys = ", ".join(_GROUP_KEYS)
    aggregates = ", ".join(
        f"{expr} AS all_{name}" for name, (expr, _) in _AGGREGATES.items()
    )
    columns = f"{append_end_marker('period_month')} AS marked_month, {keys}, {', '.join(_SUM_COLUMNS)}, loaded_at"
    subquery = f"(SELECT {columns} FROM {table} WHERE {condition}) marked"
    return f"(SELECT marked_month, {keys}, {aggregates} FROM {subquery} GROUP BY marked_month, {keys}) totals"


def normalize_warehouse_totals(totals: DataFrame) -> DataFrame:
    """Convert the result of the ``build_totals_sql`` query to the format returned by ``compute_control_totals``."""
    return _cast_totals(totals).withColumn(
        "period_month", left("period_month", length("period_month") - len(END_MARKER))
    )


def _cast_totals(totals: DataFrame) -> DataFrame:
    types = {
        name: MARGIN_FACT[name].dataType for name in ("period_month", *_GROUP_KEYS)
    }
    types |= {name: data_type for name, (_, data_type) in _AGGREGATES.items()}
    return totals.toDF(*types).select(
        *(col(name).cast(data_type) for name, data_type in types.items())
    )
