"""Short-term forecast of core revenue by region and channel."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from marginscope.functions.measures import SALES, amount_or_zero, sum_or_zero
from marginscope.functions.months import format_month, parse_month
from marginscope.functions.scopes import all_not_null, is_core
from marginscope.operators.filters import calendar_months
from marginscope.operators.shaping import with_report_names
from marginscope.sources.scratch import stage

_LEVEL_MONTHS = 3


def forecast_core_revenue(
    fact: DataFrame, last_known_month: str, horizon: int = 3
) -> DataFrame:
    """Forecast up to twelve months after ``last_known_month``, alongside actual and prior-year revenue.

    Individual series are noisy, so the forecast is top-down: the company total is forecast, then allocated by each
    series' share of the trailing twelve months. The forecast uses no data after ``last_known_month``.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("horizon must be between 1 and 12 months")
    origin = parse_month(last_known_month)
    monthly = (
        with_report_names(fact.filter(is_core()), "region", "channel")
        .filter(all_not_null("region", "channel"))
        .groupBy("region", "channel", "period_month")
        .agg(amount_or_zero(SALES).alias("revenue"))
        .transform(calendar_months)
        .withColumn("ahead", col("month") - origin)
    )
    monthly = stage(monthly, "revenue-series")
    months_ahead = col("ahead")

    # Safe to collect: at most fifteen rows, one company total per recent month.
    recent = (
        monthly.filter(months_ahead.between(1 - 12 - _LEVEL_MONTHS, 0))
        .groupBy("ahead")
        .agg(F.sum("revenue"))
    )
    company_totals = {month: float(revenue) for month, revenue in recent.collect()}
    trailing_year_total = sum(company_totals.get(month, 0.0) for month in range(-11, 1))

    def build_forecast_row(step: int) -> Column:
        scale = (
            _forecast_company_total(company_totals, step) / trailing_year_total
            if trailing_year_total > 0
            else 0.0
        )
        return struct(
            format_month(lit(origin + step)).alias("period_month"),
            sum_or_zero("revenue", months_ahead == step).alias("actual_revenue"),
            sum_or_zero("revenue", months_ahead == step - 12).alias(
                "last_year_revenue"
            ),
            (sum_or_zero("revenue", months_ahead.between(-11, 0)) * scale).alias(
                "forecast_revenue"
            ),
        )

    series = monthly.groupBy("region", "channel").agg(
        F.min(months_ahead).alias("starts"),
        array(*map(build_forecast_row, range(1, horizon + 1))).alias("months"),
    )
    return series.filter("starts <= 0").select("region", "channel", inline("months"))


def _forecast_company_total(totals: dict[int, float], step: int) -> float:
    """Return the recent level plus half of last year's change over the same months.

    The change is damped because a single year is weak evidence of seasonality.
    """
    level_months = [
        month
        for month in range(1 - _LEVEL_MONTHS, 1)
        if month >= min(totals, default=0)
    ]
    level = fmean(totals.get(month, 0.0) for month in level_months)
    prior_year = [totals.get(month - 12) for month in (*level_months, step)]
    if None in prior_year:
        return level
    return level + (prior_year[-1] - fmean(prior_year[:-1])) / 2
