"""Aggregate expressions over the margin table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, shiftright, when

from marginscope.functions.arithmetic import or_zero, pct
from marginscope.functions.columns import ColumnOrName, as_column
from marginscope.functions.scopes import is_core

# SQL expressions for line-level amounts. Gross profit (GP) is null when the line's cost is missing.
SALES = "sales_amt"
COST = "cogs_amt"
QUANTITY = "sales_qty"
GP = "sales_amt - cogs_amt"
NET_COST = "cogs_amt - sales_amt"

_LOW_BITS = 16


def amount_sum(amount: str, condition: Column | None = None) -> Column:
    """Sum a two-decimal amount exactly, with an optional filter. Returns null if there are no values."""
    return _sum_of_cents(
        _to_cents(amount) if condition is None else when(condition, _to_cents(amount))
    )


def amount_or_zero(amount: str, condition: Column | None = None) -> Column:
    return or_zero(amount_sum(amount, condition))


def scoped_amount(amount: str, scope: Column) -> Column:
    """Sum an amount, counting out-of-scope rows as 0. Returns null only if every row is in scope and null."""
    return _sum_of_cents(when(scope, _to_cents(amount)).otherwise(0))


def row_count(name: str = "row_count") -> Column:
    return count("*").alias(name)


def revenue(name: str = "revenue") -> Column:
    return amount_sum(SALES).alias(name)


def cogs(name: str = "cogs") -> Column:
    return amount_sum(COST).alias(name)


def gross_profit(name: str = "gp") -> Column:
    """Sum line-level GP. Lines with a null cost add only to revenue, so GP may differ from revenue minus COGS."""
    return amount_sum(GP).alias(name)


def quantity_sum(name: str = "total_qty") -> Column:
    return amount_sum(QUANTITY).alias(name)


def distinct_products() -> Column:
    return count_distinct("item_sn2").alias("distinct_products")


def customer_count() -> Column:
    return count_distinct("parentname").alias("customer_count")


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll measures up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def sum_where(value: ColumnOrName, condition: Column) -> Column:
    """Sum a numeric column over the matching rows. Returns null if there are no values."""
    return F.sum(when(condition, as_column(value)))


def sum_or_zero(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum a numeric column, with an optional filter. Returns 0 if there are no values."""
    return or_zero(F.sum(value) if condition is None else sum_where(value, condition))


def blended_and_core_sums() -> list[Column]:
    """Return the additive measures needed to compute blended margin, core margin and TFA drag in a single pass."""
    return [
        revenue(),
        gross_profit(),
        scoped_amount(SALES, is_core()).alias("core_revenue"),
        scoped_amount(GP, is_core()).alias("core_gp"),
        scoped_amount(GP, col("is_tfa")).alias("tfa_gp"),
    ]


def margin_pct(name: str = "margin_pct") -> Column:
    """Compute margin from the aggregated ``gp`` and ``revenue`` columns rather than averaging line margins."""
    return pct("gp", "revenue").alias(name)


def core_margin_pct() -> Column:
    return pct("core_gp", "core_revenue").alias("core_margin_pct")


def tfa_drag_pp() -> Column:
    """Compute the impact of tool agreements on blended margin, in percentage points: TFA GP over total revenue."""
    return pct("tfa_gp", "revenue").alias("tfa_drag_pp")


def _to_cents(amount: str) -> Column:
    return expr(f"bigint(({amount}) * 100)")


def _sum_of_cents(cents: Column) -> Column:
    """Sum integer cents into a decimal amount. Spark's wide-decimal sum allocates several objects per row and takes
    up to twice as long. High and low bits are summed separately to support 21-digit totals without overflow.
    """
    high = F.sum(shiftright(cents, _LOW_BITS)).cast("decimal(19,0)")
    low = F.sum(cents.bitwiseAND(2**_LOW_BITS - 1))
    return (high * 2**_LOW_BITS + low) * Decimal("0.01")
