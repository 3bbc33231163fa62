"""Saved queries for reports, reporting views and batch requests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marginscope.reports import (
    batches,
    bridge,
    catalog,
    margin,
    periods,
    realization,
    segments,
    tfa,
)
from marginscope.reports.registry import ReportArguments, run_report
from marginscope.saved import AS_OF_DATE, read_fact_and_periods, saved_query
from marginscope.sources import Tables

LARGE_LINES_OF_ACCOUNTS = """
    SELECT parentname, gl_code, count(*) AS row_count, sum(sales_amt) AS revenue, sum(sales_amt - cogs_amt) AS gp
    FROM margin_fact
    WHERE contains(parentname, :name) AND txn_date BETWEEN :first_day AND :last_day AND sales_amt >= :least_amount
    GROUP BY parentname, gl_code
"""


def _run_named_report(
    name: str, spark: SparkSession, folder: str, **arguments
) -> DataFrame:
    return run_report(
        name, Tables(spark, folder), ReportArguments(today=AS_OF_DATE, **arguments)
    )


def _tfa_records(
    spark: SparkSession, folder: str, record_type: str, *extra_columns: str
) -> DataFrame:
    records = tfa.tfa_detail_view(
        *read_fact_and_periods(spark, folder), record_types=[record_type]
    )
    measure_columns = (
        "customer_count",
        "tfa_revenue",
        "tfa_cogs",
        "tfa_gp",
        "tfa_gp_per_day",
    )
    return records.select(
        "period_label",
        "period_month",
        *tfa.GRAINS[record_type],
        *measure_columns,
        *extra_columns,
    )


def _fact_and_requests(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, folder)
    return tables.fact, batches.resolve_requests(
        tables.requests, periods.ReportPeriods.from_control(tables.control)
    )


def _fact_and_history_requests(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the fact table and requests. History reports are relative to today, so they need no control table."""
    tables = Tables(spark, folder)
    return tables.fact, batches.resolve_requests(
        tables.requests, periods.ReportPeriods.fixed(None, None)
    )


@saved_query
def margin_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return blended and core margin, TFA drag and daily rates for both report months."""
    return _run_named_report("margin_summary", spark, folder)


@saved_query
def margin_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin trend for the last six months."""
    return _run_named_report("margin_history", spark, folder, months=6)


@saved_query
def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return core margin, revenue share and daily rates by channel."""
    return _run_named_report("channel_performance", spark, folder)


@saved_query
def subgroup_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return core margin by subgroup for all channels."""
    return _run_named_report("subgroup_performance", spark, folder)


@saved_query
def subgroup_performance_channel(
    spark: SparkSession, folder: str, channel: str = "construction"
) -> DataFrame:
    """Return core margin by subgroup within one channel."""
    return _run_named_report("subgroup_performance", spark, folder, channel=channel)


@saved_query
def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return core margin, revenue share and daily revenue by sales region."""
    return _run_named_report("regional_performance", spark, folder)


@saved_query
def tfa_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Return tool agreement (TFA) costs by ledger category, placement size band and large placement."""
    return _run_named_report("tfa_analysis", spark, folder)


@saved_query
def price_realization(spark: SparkSession, folder: str) -> DataFrame:
    """Return discounts against suggested prices: overall, by product and by customer."""
    return _run_named_report("price_realization", spark, folder)


@saved_query
def margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the margin waterfall between the two report months."""
    return _run_named_report("margin_bridge", spark, folder)


@saved_query
def report_config(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report settings."""
    return _run_named_report("report_config", spark, folder)


@saved_query
def account_history(
    spark: SparkSession, folder: str, account_name: str = "lumber"
) -> DataFrame:
    """Return six months of purchase history for accounts matching ``account_name``."""
    return _run_named_report(
        "account_history", spark, folder, account_name=account_name, months=6
    )


@saved_query
def tfa_conversion_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion status of the current month's large placements."""
    return _run_named_report("tfa_conversion_status", spark, folder)


@saved_query
def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current month's top 20 customers by revenue."""
    return _run_named_report("top_customers", spark, folder)


@saved_query
def top_customers_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's top industrial customers in the Lakes region, capped at the report's maximum row limit."""
    return _run_named_report(
        "top_customers",
        spark,
        folder,
        period_month="2026-01",
        region="lakes",
        channel="industrial",
        limit=500,
    )


@saved_query
def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current month's top 20 products by revenue."""
    return _run_named_report("product_performance", spark, folder)


@saved_query
def product_performance_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return October's top coil products, capped at the report's maximum row limit."""
    return _run_named_report(
        "product_performance",
        spark,
        folder,
        product_search="coil",
        period_month="2025-10",
        limit=80,
    )


@saved_query
def top_customers_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all top customer requests as a batch."""
    return batches.top_customers_batch(*_fact_and_requests(spark, folder))


@saved_query
def product_performance_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all product performance requests as a batch."""
    return batches.product_performance_batch(*_fact_and_requests(spark, folder))


@saved_query
def account_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all account history requests as a batch."""
    return batches.account_history_batch(
        *_fact_and_history_requests(spark, folder), AS_OF_DATE
    )


@saved_query
def margin_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all margin history requests as a batch."""
    return batches.margin_history_batch(
        *_fact_and_history_requests(spark, folder), AS_OF_DATE
    )


@saved_query
def subgroup_performance_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run all subgroup performance requests as a batch."""
    tables = Tables(spark, folder)
    report_periods = periods.ReportPeriods.from_control(tables.control)
    subgroups = segments.subgroup_performance(tables.fact, report_periods)
    return batches.subgroup_performance_batch(
        subgroups, batches.resolve_requests(tables.requests, report_periods)
    )


@saved_query
def period_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report months and their selling-day counts."""
    return periods.period_frame(*read_fact_and_periods(spark, folder))


@saved_query
def margin_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return the view underlying the margin summary report."""
    return margin.margin_summary_view(*read_fact_and_periods(spark, folder))


@saved_query
def channel_margin_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded core measures by channel and subgroup."""
    return segments.channel_margin_view(*read_fact_and_periods(spark, folder))


@saved_query
def regional_margin_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return unrounded core measures by region, including regions excluded from the regional report."""
    return segments.regional_margin_view(*read_fact_and_periods(spark, folder))


@saved_query
def tfa_gl_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return TFA costs by ledger category."""
    return _tfa_records(spark, folder, tfa.GL_CATEGORY)


@saved_query
def tfa_placement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return placement costs by size band."""
    return _tfa_records(spark, folder, tfa.PLACEMENT_SEGMENT)


@saved_query
def tfa_large_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest-cost placements, with each customer flagged as new or repeat."""
    return _tfa_records(spark, folder, tfa.LARGE_PLACEMENT, "is_new_customer")


@saved_query
def realization_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return price realization for each report month."""
    return realization.price_realization_view(
        *read_fact_and_periods(spark, folder), record_types=["SUMMARY"]
    )


@saved_query
def realization_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products with the largest discounts."""
    return realization.price_realization_view(
        *read_fact_and_periods(spark, folder), record_types=["PRODUCT"]
    )


@saved_query
def realization_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers with the largest discounts."""
    return realization.price_realization_view(
        *read_fact_and_periods(spark, folder), record_types=["CUSTOMER"]
    )


@saved_query
def bridge_channel_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's contribution to the margin bridge's mix and rate effects."""
    return bridge.bridge_channel_effects(*read_fact_and_periods(spark, folder))


@saved_query
def published_view(
    spark: SparkSession, folder: str, name: str = "v_channel_margin"
) -> DataFrame:
    """Publish one reporting view and read it back by name."""
    catalog.publish_views(Tables(spark, folder), [name])
    return catalog.read_view(spark, name)


def published_bridge_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the margin bridge SQL view and read it back."""
    return published_view(spark, folder, name="v_margin_bridge")


@saved_query
def publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all reporting views and read a control total from each."""
    catalog.publish_views(Tables(spark, folder))
    return catalog.control_totals(spark)


@saved_query
def sql_with_bound_values(spark: SparkSession, folder: str) -> DataFrame:
    """Run a parameterized ad hoc query that totals large line items for builders' co-operatives by ledger category."""
    catalog.register_tables(Tables(spark, folder), ["margin_fact"])
    values = {
        "name": "Builders' Co-op",
        "first_day": date(2024, 2, 1),
        "last_day": date(2026, 2, 28),
        "least_amount": Decimal("100.00"),
    }
    return catalog.run_sql(spark, LARGE_LINES_OF_ACCOUNTS, values)
