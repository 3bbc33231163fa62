"""Top products by monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marginscope.functions import measures
from marginscope.functions.scopes import is_order
from marginscope.operators.filters import apply_filters
from marginscope.operators.ranking import filter_to_top_groups, top_by_revenue
from marginscope.reports.limits import PRODUCT_ROWS
from marginscope.reports.periods import ReportPeriods, filter_to_month

# Pack sizes share an item code, so the code alone does not identify a product.
PRODUCT_KEYS = ("item_sn2", "item_name", "master2", "gl_code")

PRODUCT_COLUMNS = (
    *PRODUCT_KEYS,
    "revenue",
    "cogs",
    "gp",
    "margin_pct",
    "total_qty",
    "customer_count",
)


def aggregate_product_months(orders: DataFrame) -> DataFrame:
    """Aggregate sales, margin and customer count by month and product."""
    totals = orders.groupBy("period_month", *PRODUCT_KEYS).agg(
        measures.revenue(),
        measures.cogs(),
        measures.gross_profit(),
        measures.quantity_sum(),
        measures.customer_count(),
    )
    return totals.select("*", measures.margin_pct())


def product_performance(
    fact: DataFrame,
    periods: ReportPeriods | None = None,
    product_search: str | None = None,
    period_month: str | None = None,
    limit: int | None = PRODUCT_ROWS.default,
) -> DataFrame:
    """Return the top 1 to 50 products by core revenue for a month (default: current).

    Returns are excluded rather than netted. ``product_search`` matches the item's code, name or group.
    """
    orders = apply_filters(
        filter_to_month(fact, period_month, periods).filter(is_order()),
        product_search=product_search,
    )
    limit = PRODUCT_ROWS.settle(limit)
    totals = aggregate_product_months(filter_to_top_groups(orders, PRODUCT_KEYS, limit))
    return top_by_revenue(totals, PRODUCT_KEYS, limit).select(*PRODUCT_COLUMNS)
