"""Row filters for the margin table. A row with a null flag is excluded by every filter that tests that flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

# These values must match the ledger's spelling exactly.
TOOL_CATEGORY = "FASTENER TOOLS"
CORPORATE_REGION = "Corporate"
CHANNELS = ("CONSTRUCTION", "INDUSTRIAL", "DEALER", "OTHER")


def is_core() -> Column:
    """Match lines booked in the month of sale, excluding tool agreements (TFA) and services."""
    return expr("NOT is_tfa AND NOT is_service AND NOT is_period_crossover")


def is_goods() -> Column:
    """Match sales and returns of goods regardless of booking month: core lines plus period crossovers."""
    return expr("NOT is_tfa AND NOT is_service")


def is_sale() -> Column:
    """Match lines with a positive sales amount, which excludes returns and free-of-charge lines."""
    return expr("sales_amt > 0")


def is_order() -> Column:
    """Match core lines with a positive sales amount."""
    return is_core() & is_sale()


def has_unit_price() -> Column:
    """Match orders with a non-null item and a positive quantity, so that a unit price can be computed."""
    return is_order() & expr("item_sn2 IS NOT NULL AND sales_qty > 0")


def has_suggested_price() -> Column:
    """Match orders with a positive suggested amount, which can be compared with the price list."""
    return is_order() & expr("suggested_amt > 0")


def is_placement(tool_category: str = TOOL_CATEGORY) -> Column:
    """Match tools supplied or credited under an agreement, excluding parts and repairs."""
    return col("is_tfa") & (col("gl_code") == tool_category)


def is_tool_delivery() -> Column:
    """Match placement lines with a positive quantity, which excludes returns."""
    return is_placement() & expr("sales_qty > 0")


def is_sales_region(
    column: str = "price_branch_region", excluded: str = CORPORATE_REGION
) -> Column:
    """Match non-null regions other than ``excluded`` (head office by default), using an exact comparison."""
    return col(column) != excluded


def all_not_null(*columns: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
