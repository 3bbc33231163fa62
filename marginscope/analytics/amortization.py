"""Amortize tool placement costs over their expected payback period.

The reports expense a placement in the month it occurs, which understates the results of regions that win agreements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from marginscope.functions import measures
from marginscope.functions.arithmetic import raw_pct, snap_to_zero
from marginscope.functions.measures import NET_COST, amount_or_zero, sum_or_zero
from marginscope.functions.months import format_month
from marginscope.functions.scopes import all_not_null, is_placement
from marginscope.operators.filters import calendar_months
from marginscope.operators.joins import asof_join, lookup_join
from marginscope.operators.shaping import with_report_names


def amortize_tool_costs(
    fact: DataFrame, agreements: DataFrame, default_months: int = 12
) -> DataFrame:
    """Return the booked tool cost, amortized cost and remaining balance per month and region.

    A tool line's net cost is amortized straight-line from its own month through the last month of the latest-ending
    agreement that covers its transaction date. If no such agreement has an end date, ``default_months`` is used.
    Malformed months are excluded. ``amortized_drag_pp`` is the charge in percentage points of the region's total
    revenue for that month.
    """
    lines = with_report_names(fact, "region")
    placements = lines.filter(is_placement()).groupBy(
        "period_month", "region", "parentname", "txn_date"
    )
    placements = calendar_months(placements.agg(amount_or_zero(NET_COST).alias("cost")))
    months_left = expr(
        "greatest(12 * year(covered_until) + month(covered_until) - month, 1)"
    )
    term_months = (
        when(expr("covered_until >= txn_date"), months_left)
        .otherwise(default_months)
        .alias("shares")
    )
    # Aggregate costs with the same schedule first, so the exploded row count is bounded by the date range.
    schedules = (
        asof_join(
            placements,
            _agreement_coverage(agreements),
            ["parentname"],
            day="txn_date",
            since="start_date",
        )
        .groupBy("region", "month", term_months)
        .agg(F.sum("cost").cast("double").alias("cost"))
        .withColumn("age", expr("explode(sequence(0, shares - 1))"))
    )
    charges = schedules.groupBy(
        format_month(expr("month + age")).alias("period_month"), "region"
    ).agg(
        snap_to_zero(sum_or_zero("cost", col("age") == 0)).alias("booked_cost"),
        snap_to_zero(expr("sum(cost / shares)")).alias("amortized_cost"),
        snap_to_zero(expr("sum(cost * (shares - age - 1) / shares)")).alias(
            "carried_cost"
        ),
    )
    revenue = lines.groupBy("period_month", "region").agg(measures.revenue())
    margin_drag = snap_to_zero(raw_pct(-col("amortized_cost"), "revenue")).alias(
        "amortized_drag_pp"
    )
    return lookup_join(charges, revenue, ["period_month", "region"]).select(
        *charges.columns, margin_drag
    )


def _agreement_coverage(agreements: DataFrame) -> DataFrame:
    """Return the running maximum agreement end date for each account and start date."""
    grouped = agreements.filter(
        all_not_null("parentname", "start_date", "end_date")
    ).groupBy("parentname", "start_date")
    running_window = Window.partitionBy("parentname").orderBy("start_date")
    return grouped.agg(
        F.max(F.max("end_date")).over(running_window).alias("covered_until")
    )
