"""Product analytics: profitability, market basket analysis and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    expr,
    isnull,
    last,
    lit,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, safe_divide, snap_to_zero
from marginscope.functions.columns import with_hash_prefix, ranking_order
from marginscope.functions.measures import COST, QUANTITY, SALES, amount_sum
from marginscope.functions.scopes import (
    has_unit_price,
    all_not_null,
    is_goods,
    is_order,
    is_sale,
)
from marginscope.operators.cooccurrence import frequent_pairs
from marginscope.operators.ranking import top_per_group
from marginscope.reports.periods import ReportPeriods


def best_and_worst_margins(
    fact: DataFrame, periods: ReportPeriods, min_revenue: int = 1000, limit: int = 20
) -> DataFrame:
    """Return each ledger category's BEST and WORST items by current-month margin, subject to ``min_revenue``."""
    eligible_items = (
        fact.filter(periods.in_current() & is_order())
        .groupBy("gl_code", "item_sn2")
        .agg(measures.revenue(), measures.gross_profit())
        .filter((col("revenue") >= min_revenue) & all_not_null("gp"))
        .select("*", measures.margin_pct())
        .withColumn("side", explode(lit(["BEST", "WORST"])))
    )
    sort_order = [
        expr("if(side = 'BEST', -margin_pct, margin_pct)"),
        *ranking_order("revenue", ["item_sn2"]),
    ]
    ranked = top_per_group(eligible_items, ["gl_code", "side"], sort_order, limit)
    return ranked.select(
        "gl_code", "side", "place", "item_sn2", "revenue", "gp", "margin_pct"
    )


def price_volume_bridge(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Decompose each item's GP change between the report months into additive volume, price and cost effects.

    Volume is valued at the comparison month's unit profit. For NEW or LOST items, the entire change counts as volume.
    """
    items = (
        fact.filter(periods.in_either() & has_unit_price() & all_not_null("cogs_amt"))
        .groupBy("item_sn2")
        .agg(
            *(
                amount_sum(column, in_month).alias(name + suffix)
                for suffix, in_month in (
                    ("0", periods.in_comparison()),
                    ("1", periods.in_current()),
                )
                for name, column in (
                    ("sales", SALES),
                    ("cost", COST),
                    ("qty", QUANTITY),
                )
            )
        )
        .withColumns(
            {
                "prior_gp": or_zero(expr("sales0 - cost0")),
                "current_gp": or_zero(expr("sales1 - cost1")),
            }
        )
    )
    # Each effect is an exact decimal divided by qty0, so rounding occurs only in that division.
    volume_effect, price_effect, cost_effect = (
        safe_divide(expr(numerator), "qty0")
        for numerator in (
            "(qty1 - qty0) * prior_gp",
            "sales1 * qty0 - sales0 * qty1",
            "cost0 * qty1 - cost1 * qty0",
        )
    )
    return items.select(
        "item_sn2",
        when(isnull("qty0"), "NEW")
        .when(isnull("qty1"), "LOST")
        .otherwise("CONTINUING")
        .alias("status"),
        "prior_gp",
        "current_gp",
        snap_to_zero(coalesce(volume_effect, expr("current_gp - prior_gp"))).alias(
            "volume_effect"
        ),
        snap_to_zero(or_zero(price_effect)).alias("price_effect"),
        snap_to_zero(or_zero(cost_effect)).alias("cost_effect"),
    )


def affinity_pairs(fact: DataFrame, min_invoices: int = 3) -> DataFrame:
    """Find item pairs that co-occur on at least ``min_invoices`` invoices. Lift > 1 means more often than chance."""
    lines = fact.filter(is_order() & all_not_null("item_sn2")).selectExpr(
        "txn_id AS basket", "item_sn2 AS item"
    )
    return frequent_pairs(lines, min_invoices).selectExpr(
        "item_a",
        "item_b",
        "shared AS invoices_both",
        "baskets_a AS invoices_a",
        "baskets_b AS invoices_b",
        "double(shared) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def match_returns(fact: DataFrame) -> DataFrame:
    """Match daily returns to the latest sale for the same account and item on or before the return date."""
    daily_totals = (
        fact.filter(
            is_goods()
            & all_not_null("parentname", "item_sn2", "txn_date")
            & (col("sales_amt") != 0)
        )
        .groupBy("parentname", "item_sn2", "txn_date")
        .agg(
            (-amount_sum(SALES, ~is_sale())).alias("returned_amt"),
            amount_sum(SALES, is_sale()).alias("sold"),
        )
    )
    account_item_window = Window.partitionBy(
        *with_hash_prefix("parentname", "item_sn2")
    ).orderBy("txn_date")
    running_window = account_item_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    matched = daily_totals.select(
        "parentname",
        "item_sn2",
        col("txn_date").alias("returned_on"),
        "returned_amt",
        F.max(when(all_not_null("sold"), col("txn_date")))
        .over(running_window)
        .alias("sold_on"),
        last("sold", ignorenulls=True).over(running_window).alias("sold_amt"),
    )
    return matched.filter(all_not_null("returned_amt")).withColumns(
        {
            "days_held": datediff("returned_on", "sold_on"),
            "exceeds_sale": col("returned_amt") > or_zero("sold_amt"),
        }
    )
