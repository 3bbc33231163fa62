"""Time series analyses of revenue and margin."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_distinct,
    dayofmonth,
    isnotnull,
    size,
    sort_array,
    unix_date,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import (
    or_zero,
    pct,
    safe_divide,
    raw_pct,
    snap_to_zero,
)
from marginscope.functions.measures import GP, SALES, amount_or_zero, sum_or_zero
from marginscope.functions.months import month_of, format_month
from marginscope.functions.scopes import all_not_null, is_core, is_sales_region
from marginscope.operators.filters import calendar_months
from marginscope.operators.quantiles import LOWER_MEDIAN
from marginscope.operators.ranking import percent_of_group
from marginscope.operators.shaping import union_all, with_report_names
from marginscope.reports.bridge import fill_absent_channels
from marginscope.reports.periods import ReportPeriods
from marginscope.sources.scratch import stage


def _core_by_segment(fact: DataFrame) -> DataFrame:
    return with_report_names(fact.filter(is_core()), "channel", "region")


def year_over_year(fact: DataFrame) -> DataFrame:
    """Compare monthly core revenue and margin per channel and region with the same month of the prior year."""
    monthly = (
        _core_by_segment(fact)
        .groupBy("period_month", "channel", "region")
        .agg(measures.revenue(), measures.gross_profit())
        .transform(calendar_months)
        .withColumn("margin_pct", raw_pct("gp", "revenue"))
    )
    prior_year_window = (
        Window.partitionBy("channel", "region").orderBy("month").rangeBetween(-12, -12)
    )
    yoy = monthly.withColumns(
        {
            "prior_revenue": F.max("revenue").over(prior_year_window),
            "prior_margin_pct": F.max("margin_pct").over(prior_year_window),
        }
    ).drop("month")
    return yoy.withColumn(
        "revenue_growth_pct",
        raw_pct(F.expr("revenue - prior_revenue"), F.abs("prior_revenue")),
    )


def seasonality(fact: DataFrame) -> DataFrame:
    """Compute core revenue, margin and seasonal index (1 = average month) per item group and month of year.

    Only years with sales in all twelve months are included, since a partial year would overweight the months it covers.
    """
    monthly = (
        fact.filter(is_core())
        .groupBy("master2", "period_month")
        .agg(measures.revenue(), measures.gross_profit())
        .transform(calendar_months)
        .withColumns(
            {"year": F.expr("month DIV 12"), "month_of_year": F.expr("month % 12 + 1")}
        )
    )
    monthly = stage(monthly, "group-months")
    complete_years = (
        monthly.groupBy("year")
        .agg(count_distinct("month_of_year").alias("months"))
        .filter("months = 12")
    )
    complete_year_rows = monthly.join(complete_years, "year", "left_semi")
    month_spine = complete_year_rows.select(
        "master2", F.expr("explode(sequence(1, 12))").alias("month_of_year")
    )
    seasonal_totals = (
        union_all([complete_year_rows, month_spine])
        .groupBy("master2", "month_of_year")
        .agg(sum_or_zero("revenue").alias("revenue"), F.sum("gp").alias("gp"))
    )
    return seasonal_totals.select(
        "master2",
        "month_of_year",
        "revenue",
        safe_divide(
            col("revenue") * 12, F.sum("revenue").over(Window.partitionBy("master2"))
        ).alias("seasonal_index"),
        raw_pct("gp", "revenue").alias("margin_pct"),
    )


def regional_share_shift(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Compute each sales region's share of core revenue per item group in both report months, and the change."""
    revenues = (
        _core_by_segment(fact)
        .filter(periods.in_either())
        .groupBy("master2", "region")
        .agg(
            amount_or_zero(SALES, periods.in_comparison()).alias("prior_revenue"),
            amount_or_zero(SALES, periods.in_current()).alias("current_revenue"),
        )
    )
    shares = revenues.withColumns(
        {
            "prior_share_pct": percent_of_group("prior_revenue", ["master2"]),
            "current_share_pct": percent_of_group("current_revenue", ["master2"]),
        }
    )
    return shares.filter(is_sales_region("region")).withColumn(
        "shift_pp", F.expr("current_share_pct - prior_share_pct")
    )


def month_to_date_pacing(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Compute month-to-date core revenue and GP in both report months, and revenue pace, per region and day (1-31)."""
    agg_exprs = {
        f"{period}_{name}": amount_or_zero(value, in_month)
        for period, in_month in (
            ("current", periods.in_current()),
            ("prior", periods.in_comparison()),
        )
        for name, value in (("revenue", SALES), ("gp", GP))
    }
    daily = (
        _core_by_segment(fact)
        .filter(periods.in_either() & (month_of("txn_date") == col("period_month")))
        .groupBy("region", dayofmonth("txn_date").alias("sold_on"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    month_to_date = (
        daily.withColumn("day_of_month", F.expr("explode(sequence(1, 31))"))
        .groupBy("region", "day_of_month")
        .agg(
            *(
                sum_or_zero(name, F.expr("sold_on <= day_of_month")).alias(name)
                for name in agg_exprs
            )
        )
    )
    return month_to_date.withColumn(
        "pace_pct", raw_pct("current_revenue", "prior_revenue")
    )


def bridge_history(fact: DataFrame) -> DataFrame:
    """Decompose each region's month-over-month core margin change into channel mix, rate and interaction effects."""
    channels = (
        _core_by_segment(fact)
        .groupBy("period_month", "region", "channel")
        .agg(measures.revenue(), amount_or_zero(GP).alias("gp"))
        .transform(calendar_months)
        .filter("revenue != 0")
        .withColumn(
            "total", F.sum("revenue").over(Window.partitionBy("region", "period_month"))
        )
        .filter("total > 0")
        .withColumns(
            {"w": safe_divide("revenue", "total"), "m": raw_pct("gp", "revenue")}
        )
    )
    # Emit each month twice: as the current period (side 1), and as the next month's prior period (side 0).
    month_pairs = (
        channels.withColumn("side", F.expr("explode(array(0, 1))"))
        .groupBy(F.expr("month + 1 - side").alias("month"), "region", "channel")
        .agg(
            *(
                F.max(when(col("side") == i, col(name))).alias(f"{name}{i}")
                for name in "wm"
                for i in (0, 1)
            )
        )
        .withColumns({"has_prior": isnotnull("w0"), "has_current": isnotnull("w1")})
        .transform(fill_absent_channels)
    )
    effects = {
        "prior_margin_pct": "w0 * m0",
        "margin_pct": "w1 * m1",
        "mix_pp": "(w1 - w0) * m0",
        "rate_pp": "w0 * (m1 - m0)",
        "interaction_pp": "(w1 - w0) * (m1 - m0)",
    }
    regions = month_pairs.groupBy("month", "region").agg(
        (bool_or("has_prior") & bool_or("has_current")).alias("comparable"),
        *(F.sum(F.expr(expr)).alias(name) for name, expr in effects.items()),
    )
    return regions.filter("comparable").select(
        format_month("month").alias("period_month"),
        "region",
        *(snap_to_zero(name).alias(name) for name in effects),
    )


def daily_margin_alerts(
    fact: DataFrame, baseline_days: int = 28, tolerance_pp: int = 10
) -> DataFrame:
    """Compute daily core margin per region and channel, and flag outliers.

    A day is flagged when it deviates by more than ``tolerance_pp`` from the median of the preceding ``baseline_days``.
    """
    daily = (
        _core_by_segment(fact)
        .filter(all_not_null("txn_date", "sales_amt", "cogs_amt"))
        .groupBy("txn_date", "region", "channel")
        .agg(measures.revenue(), measures.gross_profit())
        .filter("revenue > 0")
        .select(
            "txn_date",
            "region",
            "channel",
            "revenue",
            pct("gp", "revenue").alias("margin_pct"),
        )
    )
    window = (
        Window.partitionBy("region", "channel")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        daily.withColumn("recent", sort_array(collect_list("margin_pct").over(window)))
        .withColumns(
            {
                "baseline_days": size("recent"),
                "baseline_pct": LOWER_MEDIAN.of_sorted(col("recent")),
            }
        )
        .withColumn(
            "is_alert", or_zero(F.expr("abs(margin_pct - baseline_pct)")) > tolerance_pp
        )
        .drop("recent")
    )
