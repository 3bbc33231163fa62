"""Company-wide margin reports: period comparison and monthly trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from marginscope.functions import measures
from marginscope.functions.arithmetic import per_selling_day
from marginscope.operators.filters import filter_trailing_months
from marginscope.reports.limits import HISTORY_MONTHS
from marginscope.reports.periods import ReportPeriods, selling_days
from marginscope.reports.summed_lines import line_count


def margin_summary_view(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Compute blended and core margin, TFA drag and daily rates for each period in a single scan."""
    grouped = fact.filter(periods.in_either()).groupBy("period_month")
    return periods.label(
        grouped.agg(selling_days(), *measures.blended_and_core_sums())
    ).select(
        "period_label",
        "period_month",
        "period_days_calc",
        col("revenue").alias("blended_revenue"),
        col("gp").alias("blended_gp"),
        measures.margin_pct("blended_margin_pct"),
        "core_revenue",
        "core_gp",
        measures.core_margin_pct(),
        "tfa_gp",
        measures.tfa_drag_pp(),
        per_selling_day("revenue").alias("revenue_per_day"),
        per_selling_day("gp").alias("gp_per_day"),
        per_selling_day("core_gp").alias("core_gp_per_day"),
    )


def margin_summary(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return the margin summary for the current and comparison months, earlier month first."""
    return margin_summary_view(fact, periods).orderBy("period_month", "period_label")


def monthly_margin(fact: DataFrame) -> DataFrame:
    """Compute totals, blended margin, core margin and TFA drag by month. Supports streaming DataFrames."""
    totals = fact.groupBy("period_month").agg(
        line_count(fact), measures.cogs(), *measures.blended_and_core_sums()
    )
    return totals.select(
        "period_month",
        "row_count",
        "revenue",
        "cogs",
        "gp",
        measures.margin_pct("blended_margin_pct"),
        measures.core_margin_pct(),
        measures.tfa_drag_pp(),
    )


def margin_history(
    fact: DataFrame,
    months: int | None = HISTORY_MONTHS.default,
    today: date | None = None,
) -> DataFrame:
    """Return the margin trend from ``months`` (1 to 24) before today's month, latest first, omitting empty months."""
    recent_df = filter_trailing_months(fact, HISTORY_MONTHS.settle(months), today)
    return monthly_margin(recent_df).orderBy(desc("period_month"))
