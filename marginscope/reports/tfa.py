"""Tool and fastener agreement (TFA) reports: tool costs in the report months and conversion to account revenue.

A placement is the aggregate of the tool lines for one month, account and region.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, isnull, lit, when

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, pct, per_selling_day
from marginscope.functions.columns import ascending
from marginscope.functions.measures import GP, SALES, amount_sum
from marginscope.functions.months import is_valid_month, month_number, format_month
from marginscope.functions.placements import (
    LARGE_COST,
    MAJOR_COST,
    NEW_CUSTOMER_MONTHS,
    is_large_placement,
    placement_cost,
    placement_segment,
    revenue_status,
)
from marginscope.functions.scopes import (
    TOOL_CATEGORY,
    all_not_null,
    is_core,
    is_placement,
)
from marginscope.operators.joins import prefilter_by_join_keys
from marginscope.operators.ranking import top_per_group
from marginscope.operators.shaping import with_report_names
from marginscope.reports.periods import ReportPeriods, with_period_metadata

GL_CATEGORY = "GL_CATEGORY"
PLACEMENT_SEGMENT = "PLACEMENT_SEGMENT"
LARGE_PLACEMENT = "LARGE_PLACEMENT"

# Grouping columns for each record type, in addition to the month.
GRAINS = {
    GL_CATEGORY: ("gl_code",),
    PLACEMENT_SEGMENT: ("placement_segment",),
    LARGE_PLACEMENT: ("parentname", "customer_type", "price_branch_region"),
}

_AMOUNT_COLUMNS = ("tfa_revenue", "tfa_cogs", "tfa_gp")
_DIMENSIONS = tuple(name for names in GRAINS.values() for name in names)
_PLACEMENT_SORT_KEYS = ("tfa_gp", "parentname", "price_branch_region")


def placements(fact: DataFrame, tool_category: str = TOOL_CATEGORY) -> DataFrame:
    """Return one row per placement, with its amounts and its alphabetically first channel."""
    return (
        fact.filter(is_placement(tool_category))
        .groupBy("period_month", "parentname", "price_branch_region")
        .agg(*_placement_measures())
    )


def large_placements(
    fact: DataFrame, threshold: int = LARGE_COST, tool_category: str = TOOL_CATEGORY
) -> DataFrame:
    return placements(fact, tool_category).filter(
        is_large_placement(threshold=threshold)
    )


def tfa_detail_view(
    fact: DataFrame,
    periods: ReportPeriods,
    top_n: int = 20,
    bands: tuple[int, int] = (LARGE_COST, MAJOR_COST),
    lookback_months: int = NEW_CUSTOMER_MONTHS,
    tool_category: str = TOOL_CATEGORY,
    record_types: Collection[str] = tuple(GRAINS),
) -> DataFrame:
    """Return each report month's TFA costs at three grains, identified by ``record_type``.

    GL_CATEGORY covers all TFA lines. PLACEMENT_SEGMENT buckets placements by size. LARGE_PLACEMENT lists the ``top_n``
    large placements by cost and flags an account as new if it had no placement in the lookback window.
    Earlier months are scanned only if ``record_types`` includes LARGE_PLACEMENT.
    """
    tfa_totals = (
        fact.filter(periods.in_either() & col("is_tfa"))
        .groupBy("period_month", "gl_code", "parentname", "price_branch_region")
        .agg(*_placement_measures())
    )
    # Explode each row into up to three record types so that all grains are computed in a single scan.
    is_tool = col("gl_code") == tool_category
    applicable_types = array(
        lit(GL_CATEGORY),
        when(is_tool, PLACEMENT_SEGMENT),
        when(is_tool & is_large_placement(threshold=bands[0]), LARGE_PLACEMENT),
    )
    grain_columns = (
        when(col("record_type") == record_type, col(name)).alias(name)
        for record_type, names in GRAINS.items()
        for name in names
    )
    records = (
        tfa_totals.select(
            "*",
            placement_segment(bands),
            explode(applicable_types).alias("record_type"),
        )
        .filter(col("record_type").isin(*record_types))
        .groupBy("record_type", "period_month", *grain_columns)
        .agg(measures.customer_count(), *measures.sum_columns(*_AMOUNT_COLUMNS))
    )
    if LARGE_PLACEMENT in record_types:
        # Each category and segment forms a single-row group, so the top-N limit only affects placements.
        group_keys = ["record_type", "period_month", "gl_code", "placement_segment"]
        top_records = top_per_group(
            records, group_keys, ascending(_PLACEMENT_SORT_KEYS), max(top_n, 1)
        )
        repeat_customers = _find_repeat_customers(
            fact, periods, lookback_months, tool_category
        )
        records = top_records.join(
            repeat_customers, ["period_month", "parentname"], "left"
        )
    else:
        records = records.withColumn("is_repeat", lit(None))
    return with_period_metadata(records, fact, periods).select(
        "record_type",
        "period_label",
        "period_month",
        *_DIMENSIONS,
        "customer_count",
        *_AMOUNT_COLUMNS,
        per_selling_day("tfa_gp").alias("tfa_gp_per_day"),
        when(col("record_type") == LARGE_PLACEMENT, isnull("is_repeat")).alias(
            "is_new_customer"
        ),
    )


def tfa_analysis(fact: DataFrame, periods: ReportPeriods, **view_options) -> DataFrame:
    """Return TFA costs by category, by placement size and for the top placements, highest cost first."""
    view = tfa_detail_view(fact, periods, **view_options)
    ordered = view.orderBy(
        *ascending(["record_type", "period_label", "tfa_gp", *_DIMENSIONS])
    )
    return with_report_names(ordered, "customer", "region")


def in_analysed_months(
    periods: ReportPeriods, lookback_months: int = NEW_CUSTOMER_MONTHS
) -> Column:
    """Return a predicate matching the months that ``tfa_analysis`` reads."""
    in_current_lookback, in_comparison_lookback = _lookback_conditions(
        periods, lookback_months
    )
    return periods.in_either() | in_current_lookback | in_comparison_lookback


def with_account_revenue(
    placements_df: DataFrame, fact: DataFrame, periods: ReportPeriods
) -> DataFrame:
    """Add each account's core sales totals for both report months across all regions, or null if it has none.

    An account with placements in two regions shows its total revenue on both rows, and null names never match. Few
    accounts have a placement in a given month, so other accounts are filtered out during the scan.
    """
    in_current = periods.in_current()
    in_comparison = periods.in_comparison()
    core_lines = fact.filter(
        periods.in_either() & is_core() & all_not_null("parentname")
    )
    account_totals = (
        prefilter_by_join_keys(core_lines, placements_df, ["parentname"])
        .groupBy("parentname")
        .agg(
            amount_sum(SALES, in_current).alias("current_revenue"),
            amount_sum(GP, in_current).alias("current_gp"),
            amount_sum(SALES, in_comparison).alias("prior_revenue"),
            count_if(in_comparison).alias("prior_rows"),
        )
    )
    return placements_df.join(account_totals, "parentname", "left")


def tfa_conversion_status(
    fact: DataFrame,
    periods: ReportPeriods,
    threshold: int = LARGE_COST,
    tool_category: str = TOOL_CATEGORY,
) -> DataFrame:
    """Return the current month's large placements with each account's core revenue trend, highest cost first."""
    placements_df = large_placements(
        fact.filter(periods.in_current()), threshold, tool_category
    )
    enriched = with_account_revenue(placements_df, fact, periods).orderBy(
        *ascending(_PLACEMENT_SORT_KEYS)
    )
    return with_report_names(enriched, "customer", "region").select(
        "customer",
        "region",
        placement_cost(),
        or_zero("current_revenue").alias("current_revenue"),
        or_zero(pct("current_gp", "current_revenue")).alias("current_margin_pct"),
        or_zero("prior_revenue").alias("prior_revenue"),
        revenue_status(),
    )


def _placement_measures() -> list[Column]:
    return [
        F.min("customer_type").alias("customer_type"),
        measures.revenue("tfa_revenue"),
        measures.cogs("tfa_cogs"),
        measures.gross_profit("tfa_gp"),
    ]


def _lookback_conditions(periods: ReportPeriods, lookback_months: int) -> list[Column]:
    """Return predicates for the lookback windows before the current and comparison months, in that order."""
    period_month = col("period_month")
    return [
        (period_month >= format_month(month_number(month) - lookback_months))
        & (period_month < month)
        for month in (periods.current, periods.comparison)
    ]


def _find_repeat_customers(
    fact: DataFrame, periods: ReportPeriods, lookback_months: int, tool_category: str
) -> DataFrame:
    """Return the accounts that had a placement in each report month's lookback window."""
    in_current_lookback, in_comparison_lookback = _lookback_conditions(
        periods, lookback_months
    )
    report_months = array(
        when(in_current_lookback, periods.current),
        when(in_comparison_lookback, periods.comparison),
    )
    return (
        fact.filter(
            is_placement(tool_category)
            & (in_current_lookback | in_comparison_lookback)
            & is_valid_month()
        )
        .select(
            "parentname",
            explode(report_months).alias("period_month"),
            lit(True).alias("is_repeat"),
        )
        .distinct()
    )
