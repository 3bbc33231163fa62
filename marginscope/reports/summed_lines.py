"""Pre-aggregate the margin table in a single scan shared by reports with additive measures."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, when

from marginscope.functions import measures
from marginscope.functions.measures import COST, SALES
from marginscope.functions.months import month_cutoff
from marginscope.functions.scopes import is_placement
from marginscope.reports.limits import HISTORY_MONTHS
from marginscope.reports.periods import ReportPeriods
from marginscope.reports.tfa import in_analysed_months
from marginscope.sources.schemas import AMOUNT
from marginscope.sources.scratch import stage_with_metrics

# These reports use only dimensions that ``summed_lines`` preserves and never filter on line-level amounts.
PREAGGREGATED_REPORTS = frozenset(
    {
        "margin_summary",
        "margin_history",
        "margin_bridge",
        "channel_performance",
        "subgroup_performance",
        "regional_performance",
        "tfa_analysis",
    }
)

_LINE_COUNT = "_line_count"

# Dimensions the reports need for the two report months and for TFA lines, respectively.
_PERIOD_DIMENSIONS = (
    "txn_date",
    "customer_type",
    "customer_subtype",
    "price_branch_region",
)
_TFA_DIMENSIONS = ("parentname", "gl_code")


def summed_lines(
    fact: DataFrame,
    reports: Collection[str],
    periods: ReportPeriods,
    today: date | None,
) -> DataFrame:
    """Return a staged aggregate of the margin table that gives the same results for the given ``PREAGGREGATED_REPORTS``.

    Lines are aggregated to the grain those reports need. Lines with a null amount are grouped separately because they
    have no gross profit.
    """
    is_needed = periods.in_either()
    if "margin_history" in reports:
        is_needed |= col("period_month") >= month_cutoff(HISTORY_MONTHS.maximum, today)
    if "tfa_analysis" in reports:
        is_needed |= is_placement() & in_analysed_months(periods)
    grouped = fact.filter(is_needed).groupBy(
        "period_month",
        "is_tfa",
        "is_service",
        "is_period_crossover",
        *(
            when(periods.in_either(), col(name)).alias(name)
            for name in _PERIOD_DIMENSIONS
        ),
        *(when(col("is_tfa"), col(name)).alias(name) for name in _TFA_DIMENSIONS),
        *(isnull(name).alias(f"lacks_{name}") for name in (SALES, COST)),
    )
    is_out_of_range = greatest(F.abs(SALES), F.abs(COST)) >= 10 ** (
        AMOUNT.precision - AMOUNT.scale
    )
    aggregated = grouped.agg(
        measures.row_count(_LINE_COUNT), measures.revenue(SALES), measures.cogs(COST)
    )
    aggregated, metrics = stage_with_metrics(
        aggregated, "summed-lines", too_large=count_if(is_out_of_range)
    )
    # Reports hold amounts as 64-bit cents. A sum outside the AMOUNT range could overflow, so fall back to the fact table.
    return fact if metrics["too_large"] else aggregated


def line_count(lines: DataFrame) -> Column:
    """Return a ``row_count`` aggregate of the original margin rows, whether or not they were pre-aggregated."""
    return (
        F.sum(_LINE_COUNT).alias("row_count")
        if _LINE_COUNT in lines.columns
        else measures.row_count()
    )
