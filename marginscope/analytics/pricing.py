"""Pricing analytics: discounts, price dispersion, cost pass-through and inflation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, product

from marginscope.functions import measures
from marginscope.functions.arithmetic import pct, safe_divide, ratio, raw_pct
from marginscope.functions.columns import with_hash_prefix, ranking_order
from marginscope.functions.measures import COST, amount_sum
from marginscope.functions.months import month_number, format_month
from marginscope.functions.scopes import (
    has_suggested_price,
    has_unit_price,
    all_not_null,
)
from marginscope.operators.filters import calendar_months
from marginscope.operators.joins import lookup_join
from marginscope.operators.quantiles import LOWER_MEDIAN, Quantile, group_quantiles
from marginscope.operators.ranking import rank_all, top_per_group
from marginscope.operators.shaping import with_report_names
from marginscope.reports.periods import ReportPeriods
from marginscope.reports.realization import RANK, opportunity_sums, realization_pct

_OPPORTUNITY_COLUMNS = ("actual_revenue", "suggested_revenue", "gp_opportunity")


def customer_opportunity_ranking(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Rank all customers in each report month by discount amount, with a running total."""
    keys = ["customer", "customer_type", "customer_tier", "region"]
    priced_lines = with_report_names(
        fact.filter(periods.in_either() & has_suggested_price()), "customer", "region"
    )
    customers = priced_lines.groupBy("period_month", *keys).agg(*opportunity_sums())
    ranked = rank_all(
        customers,
        ["period_month"],
        ranking_order("gp_opportunity", keys),
        RANK,
        ["gp_opportunity"],
    )
    return periods.label(ranked).select(
        "period_label",
        RANK,
        *keys,
        *_OPPORTUNITY_COLUMNS,
        realization_pct(),
        col("running_gp_opportunity").alias("running_opportunity"),
    )


def product_opportunity_by_month(fact: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` products by discount amount for each month and region."""
    partition_cols = ["period_month", "region"]
    keys = ["item_sn2", "master2"]
    priced_lines = with_report_names(fact.filter(has_suggested_price()), "region")
    products = priced_lines.groupBy(*partition_cols, *keys).agg(*opportunity_sums())
    top_products = top_per_group(
        products, partition_cols, ranking_order("gp_opportunity", keys), top_n, RANK
    )
    return top_products.select(
        *partition_cols, RANK, *keys, *_OPPORTUNITY_COLUMNS, realization_pct()
    )


def price_dispersion(fact: DataFrame) -> DataFrame:
    """Compute the average and exact 10th, 50th and 90th percentile unit prices per item and customer tier."""
    keys = ["item_sn2", "customer_tier"]
    quantiles = {f"p{percent}": Quantile(percent / 100) for percent in (10, 50, 90)}
    lines = fact.filter(has_unit_price()).withColumn(
        "price", safe_divide("sales_amt", "sales_qty")
    )
    stats = group_quantiles(
        lines, keys, "price", quantiles, totals=["sales_amt", "sales_qty"]
    )
    return stats.select(
        *keys,
        "row_count",
        safe_divide("sales_amt", "sales_qty").alias("average_price"),
        *quantiles,
    )


def underpriced_lines(fact: DataFrame, peer_floor_pct: int = 80) -> DataFrame:
    """Return lines sold below cost or below ``peer_floor_pct`` percent of the item's median price for that month."""
    keys = ["item_sn2", "period_month"]
    lines = fact.filter(has_unit_price() & all_not_null("period_month")).select(
        "line_id",
        "period_month",
        "parentname",
        "item_sn2",
        _line_unit_price().alias("unit_price"),
        expr("coalesce(sales_amt < cogs_amt, false)").alias("below_cost"),
    )
    medians = group_quantiles(lines, keys, "unit_price", {"peer_price": LOWER_MEDIAN})
    return (
        lookup_join(lines, medians, keys)
        .withColumn(
            "below_peers", col("unit_price") * 100 < col("peer_price") * peer_floor_pct
        )
        .filter("below_peers OR below_cost")
        .select(*lines.columns[:-1], "peer_price", "below_peers", "below_cost")
    )


def cost_pass_through(fact: DataFrame) -> DataFrame:
    """Find repeat purchases where the unit cost rose but the price did not, and compute the absorbed cost."""
    purchases = (
        fact.filter(
            has_unit_price() & all_not_null("parentname", "txn_date", "cogs_amt")
        )
        .groupBy("parentname", "item_sn2", "txn_date")
        .agg(measures.revenue(), measures.cogs(), measures.quantity_sum())
        .withColumns(
            {
                "unit_price": ratio("revenue", "total_qty"),
                "unit_cost": ratio("cogs", "total_qty"),
            }
        )
    )
    account_item_window = Window.partitionBy(
        *with_hash_prefix("parentname", "item_sn2")
    ).orderBy("txn_date")
    with_previous = purchases.select(
        "parentname",
        "item_sn2",
        "txn_date",
        lag("txn_date").over(account_item_window).alias("previous_date"),
        "unit_price",
        lag("unit_price").over(account_item_window).alias("previous_price"),
        "unit_cost",
        lag("unit_cost").over(account_item_window).alias("previous_cost"),
        "total_qty",
    )
    return (
        with_previous.filter(
            "unit_cost > previous_cost AND unit_price <= previous_price"
        )
        .withColumn("absorbed_cost", expr("(unit_cost - previous_cost) * total_qty"))
        .drop("total_qty")
    )


def list_margin_erosion(
    fact: DataFrame, periods: ReportPeriods, months_back: int = 12
) -> DataFrame:
    """Find items whose margin at the suggested price is lower in the current month than ``months_back`` months earlier.

    These items lose margin even without discounts. ``increase_needed_pct`` is the suggested price increase needed to
    restore the earlier margin, and ``gp_at_stake`` is the GP that increase would have added in the current month.
    """
    erosion_periods = ReportPeriods(
        periods.current, format_month(month_number(periods.current) - months_back)
    )
    items = (
        fact.filter(
            erosion_periods.in_either()
            & has_suggested_price()
            & all_not_null("item_sn2")
            & (col("cogs_amt") > 0)
        )
        .groupBy("item_sn2")
        .agg(
            amount_sum("suggested_amt", erosion_periods.in_comparison()).alias("list0"),
            amount_sum(COST, erosion_periods.in_comparison()).alias("cost0"),
            amount_sum("suggested_amt", erosion_periods.in_current()).alias("list1"),
            amount_sum(COST, erosion_periods.in_current()).alias("cost1"),
        )
        .withColumn(
            "gp_at_stake", safe_divide(expr("cost1 * list0 - list1 * cost0"), "cost0")
        )
    )
    return items.filter("gp_at_stake > 0").select(
        "item_sn2",
        pct("list0 - cost0", "list0").alias("earlier_list_margin_pct"),
        pct("list1 - cost1", "list1").alias("list_margin_pct"),
        raw_pct("gp_at_stake", "list1").alias("increase_needed_pct"),
        "gp_at_stake",
    )


def price_index(fact: DataFrame) -> DataFrame:
    """Compute chained Laspeyres price and cost indices per ledger category, with a base of 100.

    Each monthly link values the previous month's quantities at both months' unit prices, using only items sold in
    both, so that product mix changes are not mistaken for price changes.
    """
    item_window = Window.partitionBy(*with_hash_prefix("gl_code", "item_sn2")).orderBy(
        "month"
    )
    items = (
        fact.filter(has_unit_price() & (col("cogs_amt") > 0))
        .groupBy("gl_code", "item_sn2", "period_month")
        .agg(measures.revenue(), measures.cogs(), measures.quantity_sum())
        .transform(calendar_months)
        .withColumns(
            {
                f"prior_{name}": lag(name).over(item_window)
                for name in ("month", "revenue", "cogs", "total_qty")
            }
        )
    )

    def link_ratio(amount_col: str) -> Column:
        return F.sum(
            safe_divide(amount_col, "total_qty") * col("prior_total_qty")
        ) / F.sum(f"prior_{amount_col}")

    monthly_links = (
        items.filter("prior_month = month - 1")
        .groupBy("gl_code", "period_month")
        .agg(
            measures.row_count("matched_items"),
            link_ratio("revenue").alias("price_link"),
            link_ratio("cogs").alias("cost_link"),
        )
    )
    running_window = Window.partitionBy("gl_code").orderBy("period_month")
    return monthly_links.withColumns(
        {
            "price_index": 100 * product("price_link").over(running_window),
            "cost_index": 100 * product("cost_link").over(running_window),
        }
    )


def _line_unit_price() -> Column:
    """Return the unit price rounded to cents. The decimal division has scale 20, which is enough to round exactly."""
    return F.round(expr("sales_amt / sales_qty"), 2)
