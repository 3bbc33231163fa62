"""Impute missing costs. A line with no cost counts toward revenue but is excluded from gross profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    isnull,
    lit,
    log,
    nullifzero,
    sign,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, safe_divide, raw_pct
from marginscope.functions.columns import with_hash_prefix
from marginscope.functions.measures import COST, SALES, amount_sum, sum_or_zero
from marginscope.functions.months import month_number
from marginscope.functions.scopes import all_not_null
from marginscope.operators.joins import lookup_join
from marginscope.operators.shaping import union_all
from marginscope.reports.periods import ReportPeriods
from marginscope.sources.scratch import stage_with_metrics

_PRODUCT_MONTH_KEYS = ("item_sn2", "item_name", "period_month")


def estimate_costs(fact: DataFrame, holdout: ReportPeriods | None = None) -> DataFrame:
    """Compute ``estimated_cogs`` for every line with an item and a quantity but no cost (kind MISSING).

    With ``holdout``, the costs in its current month are withheld from the model and also estimated (kind HOLDOUT) to
    measure accuracy. The unit cost is the first available of: the product's average within one month of the line, its
    nearest earlier or later cost, and the item's average across pack sizes. Geometric means reduce the impact of
    factor-of-ten data entry errors. Items with no cost history fall back to the overall cost-to-price ratio.
    """
    estimated = _lines_with_estimates(fact.filter(_has_item_quantity()), holdout)
    return estimated.select(
        "line_id", "kind", "item_sn2", "sales_qty", "cogs_amt", "estimated_cogs"
    )


def margin_with_estimated_costs(fact: DataFrame) -> DataFrame:
    """Return each month's blended margin, both as reported and restated with estimated GP for uncosted lines.

    The reported margin treats uncosted lines as sold at cost, so it is usually understated. Every uncosted line with
    revenue is estimated; those without an item or a quantity use the overall cost-to-price ratio.
    """
    reported = fact.groupBy("period_month").agg(
        measures.revenue(), measures.gross_profit()
    )
    estimated = (
        _lines_with_estimates(fact, holdout=None)
        .groupBy("period_month")
        .agg(
            count("sales_amt").alias("estimated_rows"),
            F.sum(expr("sales_amt - estimated_cogs")).alias("more_gp"),
        )
    )
    monthly_totals = (
        union_all([reported, estimated])
        .groupBy("period_month")
        .agg(
            *measures.sum_columns("revenue", "gp"),
            sum_or_zero("estimated_rows").alias("estimated_rows"),
            sum_or_zero("more_gp").alias("estimated_gp"),
        )
    )
    return monthly_totals.withColumns(
        {
            "reported_margin_pct": raw_pct("gp", "revenue"),
            "restated_margin_pct": raw_pct(
                or_zero("gp") + col("estimated_gp"), "revenue"
            ),
        }
    )


def _has_item_quantity() -> Column:
    return all_not_null("item_sn2", "sales_qty") & (col("sales_qty") != 0)


def _lines_with_estimates(fact: DataFrame, holdout: ReportPeriods | None) -> DataFrame:
    is_holdout = coalesce(holdout.in_current(), lit(False)) if holdout else lit(False)
    lines = fact.filter(_has_item_quantity() | isnull("cogs_amt")).withColumn(
        "kind", when(isnull("cogs_amt"), "MISSING").when(is_holdout, "HOLDOUT")
    )
    has_known_cost = isnull("kind")
    has_price_and_cost = has_known_cost & expr("sales_amt > 0 AND cogs_amt > 0")
    log_cost = when(has_known_cost, log(safe_divide("cogs_amt", "sales_qty")))
    mean_log_cost = safe_divide(F.sum("log_sum"), F.sum("costed"))
    monthly_costs, metrics = stage_with_metrics(
        lines.groupBy(*_PRODUCT_MONTH_KEYS).agg(
            F.sum(log_cost).alias("log_sum"),
            count(log_cost).alias("costed"),
            count("kind").alias("wanted"),
            amount_sum(COST, has_price_and_cost).alias("cogs"),
            amount_sum(SALES, has_price_and_cost).alias("revenue"),
        ),
        "unit-costs",
        unit_cost=or_zero(exp(mean_log_cost)),
        cost_ratio=or_zero(safe_divide(F.sum("cogs"), F.sum("revenue"))),
    )

    product_window = Window.partitionBy(
        *with_hash_prefix("item_sn2", "item_name")
    ).orderBy("month")
    centered_window = product_window.rangeBetween(-1, 1)
    product_log_cost = coalesce(
        safe_divide(
            F.sum("log_sum").over(centered_window),
            F.sum("costed").over(centered_window),
        ),
        expr("lag(own_log) IGNORE NULLS").over(product_window),
        expr("lead(own_log) IGNORE NULLS").over(product_window),
    )
    product_costs = (
        monthly_costs.withColumns(
            {"month": month_number(), "own_log": safe_divide("log_sum", "costed")}
        )
        .withColumn("product_cost", exp(product_log_cost))
        .filter("wanted > 0")
        .select(*_PRODUCT_MONTH_KEYS, "product_cost")
    )
    item_costs = monthly_costs.groupBy("item_sn2").agg(
        exp(mean_log_cost).alias("item_cost")
    )

    to_estimate = lookup_join(
        lookup_join(lines.filter(~has_known_cost), product_costs, _PRODUCT_MONTH_KEYS),
        item_costs,
        ["item_sn2"],
    )
    abs_cost = coalesce(
        coalesce("product_cost", "item_cost") * F.abs("sales_qty"),
        nullifzero(F.abs("sales_amt") * metrics["cost_ratio"]),
        F.abs("sales_qty") * metrics["unit_cost"],
    )
    estimate = when(_has_item_quantity(), sign("sales_qty") * abs_cost).otherwise(
        col("sales_amt") * metrics["cost_ratio"]
    )
    return to_estimate.withColumn("estimated_cogs", F.round(estimate, 2))
