"""Core margin by channel, subgroup and region in both report months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginscope.functions import measures
from marginscope.functions.arithmetic import pct, per_selling_day, round_to_whole
from marginscope.functions.columns import ascending, ranking_order
from marginscope.functions.scopes import CORPORATE_REGION, is_core, is_sales_region
from marginscope.operators.filters import apply_filters
from marginscope.operators.ranking import percent_of_group
from marginscope.operators.shaping import with_report_names
from marginscope.reports.periods import ReportPeriods, with_period_metadata

# Views keep extra precision for shares and daily rates because the reports sum them before rounding.
VIEW_DECIMAL_PLACES = 6

_VIEW_MEASURES = (
    "revenue",
    "gross_profit",
    "revenue_share_pct",
    "revenue_per_day",
    "gp_per_day",
)


def build_segment_view(
    fact: DataFrame, periods: ReportPeriods, keys: Sequence[str]
) -> DataFrame:
    """Aggregate core revenue and GP by period and segment, with daily rates and share of the period's core revenue."""
    monthly_df = (
        fact.filter(periods.in_either() & is_core())
        .groupBy("period_month", *keys)
        .agg(measures.revenue(), measures.gross_profit("gross_profit"))
        .withColumn(
            "revenue_share_pct",
            percent_of_group("revenue", ["period_month"], VIEW_DECIMAL_PLACES),
        )
    )
    return with_period_metadata(monthly_df, fact, periods).select(
        "period_label",
        *keys,
        "revenue",
        "gross_profit",
        "revenue_share_pct",
        per_selling_day("revenue", VIEW_DECIMAL_PLACES).alias("revenue_per_day"),
        per_selling_day("gross_profit", VIEW_DECIMAL_PLACES).alias("gp_per_day"),
    )


def channel_margin_view(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return unrounded measures by channel and subgroup."""
    return build_segment_view(fact, periods, ["customer_type", "customer_subtype"])


def regional_margin_view(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return unrounded measures by region, including the corporate region and rows without a region."""
    return build_segment_view(fact, periods, ["price_branch_region"]).drop("gp_per_day")


def roll_up(view: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum a segment view's amounts, shares and daily rates to a coarser grain."""
    return view.groupBy("period_label", *keys).agg(
        *measures.sum_columns(*_VIEW_MEASURES)
    )


def format_segment_view(
    view: DataFrame, keys: Sequence[str], sections: Sequence[str] = ()
) -> DataFrame:
    """Sort a segment view by unrounded revenue within each period and section, then round it for display."""
    sorted_df = view.orderBy(
        *ascending(["period_label", *sections]), *ranking_order("revenue", keys)
    )
    return sorted_df.select(
        "period_label",
        *keys,
        round_to_whole("revenue").alias("revenue"),
        round_to_whole("gross_profit").alias("gp"),
        pct("gross_profit", "revenue").alias("margin_pct"),
        F.round("revenue_share_pct", 2).alias("revenue_share_pct"),
        round_to_whole("revenue_per_day").alias("revenue_per_day"),
        round_to_whole("gp_per_day").alias("gp_per_day"),
    )


def channel_performance(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return core margin, revenue share and daily rates by channel."""
    view = with_report_names(channel_margin_view(fact, periods), "channel")
    return format_segment_view(roll_up(view, ["channel"]), ["channel"])


def subgroup_performance(
    fact: DataFrame, periods: ReportPeriods, channel: str | None = None
) -> DataFrame:
    """Return core margin by channel and subgroup, optionally filtered to one channel (case-insensitive)."""
    view = apply_filters(channel_margin_view(fact, periods), channel=channel)
    view = with_report_names(view, "channel").withColumnRenamed(
        "customer_subtype", "subgroup"
    )
    report = format_segment_view(
        view, ["channel", "subgroup"], sections=[] if channel else ["channel"]
    )
    return report.drop("revenue_share_pct", "revenue_per_day")


def regional_performance(
    fact: DataFrame, periods: ReportPeriods, excluded: str = CORPORATE_REGION
) -> DataFrame:
    """Return core margin by sales region. Shares are of total core revenue, so they can sum to less than 100%."""
    view = build_segment_view(fact, periods, ["price_branch_region"]).filter(
        is_sales_region(excluded=excluded)
    )
    return format_segment_view(with_report_names(view, "region"), ["region"]).drop(
        "gp_per_day"
    )
