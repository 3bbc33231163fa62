"""Price realization: gross profit lost to discounts against suggested prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from marginscope.functions import measures
from marginscope.functions.arithmetic import pct
from marginscope.functions.columns import ascending, ranking_order
from marginscope.functions.measures import amount_sum
from marginscope.functions.scopes import has_suggested_price
from marginscope.operators.ranking import top_per_group
from marginscope.operators.shaping import with_report_names
from marginscope.reports.periods import ReportPeriods

# Grouping keys for each record type, in addition to the month.
GRAINS = {
    "SUMMARY": (),
    "PRODUCT": ("item_sn2", "master2"),
    "CUSTOMER": ("parentname", "customer_type", "customer_tier", "price_branch_region"),
}

RANK = "rank_by_opportunity"


def opportunity_sums() -> list[Column]:
    """Sum actual revenue, suggested revenue and discounts. Sales above the suggested price do not offset discounts."""
    return [
        measures.revenue("actual_revenue"),
        amount_sum("suggested_amt").alias("suggested_revenue"),
        amount_sum("greatest(suggested_amt - sales_amt, 0)").alias("gp_opportunity"),
    ]


def realization_pct() -> Column:
    return pct("actual_revenue", "suggested_revenue").alias("realization_pct")


def price_realization_view(
    fact: DataFrame,
    periods: ReportPeriods,
    top_n: int = 20,
    record_types: Sequence[str] = tuple(GRAINS),
) -> DataFrame:
    """Compute price realization per period, overall and for the products and customers with the largest discounts.

    Uses grouping sets to compute all record types in a single scan.
    """
    keys = [key for record_type in record_types for key in GRAINS[record_type]]
    record_type = coalesce(
        *(
            when(grouping(GRAINS[name][0]) == 0, name)
            for name in record_types
            if GRAINS[name]
        ),
        lit("SUMMARY"),
    )
    totals = (
        fact.filter(periods.in_either() & has_suggested_price())
        .groupingSets(
            [["period_month", *GRAINS[name]] for name in record_types],
            "period_month",
            *keys,
        )
        .agg(
            record_type.alias("record_type"),
            *opportunity_sums(),
            measures.cogs(),
            measures.gross_profit("actual_gp"),
        )
    )
    ranked_df = top_per_group(
        totals,
        ["record_type", "period_month"],
        ranking_order("gp_opportunity", keys),
        top_n,
        RANK,
    )
    return periods.label(ranked_df).select(
        "record_type",
        "period_label",
        "period_month",
        *keys,
        "actual_revenue",
        "suggested_revenue",
        "actual_gp",
        "gp_opportunity",
        realization_pct(),
        pct("actual_gp", "actual_revenue").alias("actual_margin_pct"),
        pct("suggested_revenue - cogs", "suggested_revenue").alias(
            "suggested_margin_pct"
        ),
        pct("gp_opportunity", "suggested_revenue").alias("pct_revenue_left_on_table"),
        when(col("record_type") != "SUMMARY", col(RANK)).alias(RANK),
    )


def price_realization(
    fact: DataFrame, periods: ReportPeriods, top_n: int = 20
) -> DataFrame:
    """Return price realization for both report months: overall, and for the top products and customers by discount."""
    sorted_df = price_realization_view(fact, periods, top_n).orderBy(
        *ascending(["record_type", "period_label", RANK])
    )
    return with_report_names(sorted_df, "customer", "region")
