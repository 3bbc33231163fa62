"""Saved queries for the models. Predictions are made as of an earlier date so they can be backtested."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginscope.models import (
    churn,
    conversion,
    costs,
    cross_sell,
    discount_limits,
    forecast,
    price_response,
    segments,
    uplift,
)
from marginscope.saved import AS_OF_DATE, read_fact_and_periods, read_fact, saved_query
from marginscope.sources import Tables

BACKTEST_CUTOFF = date(2025, 12, 1)


@saved_query
def account_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active account's probability of placing no order for 90 days."""
    return churn.predict_churn(read_fact(spark, folder), BACKTEST_CUTOFF)


@saved_query
def tfa_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of revenue growth after each placement from September to November."""
    return conversion.score_placements(read_fact(spark, folder), "2025-09", "2025-11")


@saved_query
def core_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast December to February core revenue by region and channel, as of November."""
    return forecast.forecast_core_revenue(read_fact(spark, folder), "2025-11")


@saved_query
def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of order quantity for each item group."""
    return price_response.price_elasticity(read_fact(spark, folder))


@saved_query
def discount_limit_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate revenue and GP by channel and tier under discount limits of 0 to 30 percent."""
    return discount_limits.simulate_discount_limits(read_fact(spark, folder))


@saved_query
def account_discount_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose discounts into account and product effects."""
    return price_response.discount_effects(read_fact(spark, folder))


@saved_query
def missing_cost_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing costs, holding out the current month for evaluation."""
    return costs.estimate_costs(*read_fact_and_periods(spark, folder))


@saved_query
def estimated_cost_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate monthly margin using estimates for missing costs."""
    return costs.margin_with_estimated_costs(read_fact(spark, folder))


@saved_query
def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into six segments by purchasing pattern."""
    return segments.segment_accounts(read_fact(spark, folder))


@saved_query
def cross_sell_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five item groups for each account."""
    return cross_sell.recommend_groups(read_fact(spark, folder), BACKTEST_CUTOFF)


@saved_query
def tfa_incremental_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate incremental profit from placements by channel and kind, with reasons for any that cannot be measured."""
    tables = Tables(spark, folder)
    return uplift.incremental_profit(tables.fact, tables.agreements, today=AS_OF_DATE)
