"""Saved queries for the analytics modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.analytics import (
    accounts,
    allocation,
    amortization,
    audit,
    cube,
    explanations,
    firms,
    placements,
    pricing,
    products,
    reach,
    sketches,
    trends,
)
from marginscope.analytics.buyer_sets import BuyerSets
from marginscope.saved import (
    AS_OF_DATE,
    read_fact_and_periods,
    read_fact,
    resolve_output_path,
    saved_query,
)
from marginscope.sources import MonthlyTable, Tables


@saved_query
def margin_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly core revenue and margin year over year."""
    return trends.year_over_year(read_fact(spark, folder))


@saved_query
def revenue_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each item group's sales by month of the year."""
    return trends.seasonality(read_fact(spark, folder))


@saved_query
def regional_share_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in regional share within each item group."""
    return trends.regional_share_shift(*read_fact_and_periods(spark, folder))


@saved_query
def month_to_date_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Track each region's daily month-to-date results against the comparison month."""
    return trends.month_to_date_pacing(*read_fact_and_periods(spark, folder))


@saved_query
def margin_bridge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mix, rate and interaction effects for each region and month."""
    return trends.bridge_history(read_fact(spark, folder))


@saved_query
def daily_margin_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose margin deviates by more than 10 points from the median of the preceding 28 days."""
    return trends.daily_margin_alerts(read_fact(spark, folder))


@saved_query
def margin_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute margins and account counts for all combinations of month, channel, region and item group."""
    return cube.margin_cube(read_fact(spark, folder))


@saved_query
def blended_to_core_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile blended margin to core margin for each month."""
    return audit.scope_reconciliation(read_fact(spark, folder))


@saved_query
def fact_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report data quality issues in the margin fact table by month."""
    return audit.quality_audit(read_fact(spark, folder))


@saved_query
def crossover_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Restate monthly figures with crossovers assigned to the month of sale."""
    return audit.crossover_restatement(read_fact(spark, folder))


@saved_query
def late_row_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how late-arriving rows changed each month's figures after the close."""
    return audit.late_row_restatement(read_fact(spark, folder))


@saved_query
def ledger_fault_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit ledger lines for unknown IDs and mismatched agreements."""
    return audit.audit_ledger_faults(Tables(spark, folder))


@saved_query
def top_customers_by_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's top 20 accounts by margin, among those meeting the size threshold."""
    return accounts.top_customers_by_margin(*read_fact_and_periods(spark, folder))


@saved_query
def account_product_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's product mix by item group."""
    return accounts.product_mix(read_fact(spark, folder))


@saved_query
def account_trailing_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing 12-month margin for each account and month."""
    return accounts.trailing_margin(read_fact(spark, folder))


@saved_query
def account_revenue_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, lost, growing and shrinking accounts."""
    return accounts.revenue_movement(read_fact(spark, folder))


@saved_query
def account_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute account retention by cohort month and whether the account started with tools."""
    return accounts.cohort_retention(read_fact(spark, folder))


@saved_query
def customer_profit_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all accounts by lifetime profit, with the cumulative profit share."""
    return accounts.profit_concentration(read_fact(spark, folder))


@saved_query
def overdue_reorders(spark: SparkSession, folder: str) -> DataFrame:
    """Find recurring purchases that are overdue for a reorder."""
    return accounts.overdue_reorders(read_fact(spark, folder), AS_OF_DATE)


@saved_query
def account_top_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each account's root account and flag orphans and cycles."""
    return firms.resolve_top_parents(Tables(spark, folder).accounts)


@saved_query
def account_hierarchy_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue and GP through every level of the account hierarchy."""
    tables = Tables(spark, folder)
    return firms.hierarchy_margin(tables.accounts, tables.changes)


@saved_query
def account_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts that belong to the same firm."""
    return firms.find_duplicate_groups(Tables(spark, folder).accounts)


@saved_query
def similar_account_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find account name pairs within an edit distance of 1 after normalization."""
    return firms.find_similar_names(read_fact(spark, folder))


@saved_query
def customer_opportunity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all customers by discount amount."""
    return pricing.customer_opportunity_ranking(*read_fact_and_periods(spark, folder))


@saved_query
def product_opportunity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 products by discount amount for each month and region."""
    return pricing.product_opportunity_by_month(read_fact(spark, folder))


@saved_query
def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unit price percentiles per item and customer tier."""
    return pricing.price_dispersion(read_fact(spark, folder))


@saved_query
def underpriced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return lines sold below cost or below 80 percent of the item's monthly median price."""
    return pricing.underpriced_lines(read_fact(spark, folder))


@saved_query
def cost_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeat purchases where a cost increase was absorbed."""
    return pricing.cost_pass_through(read_fact(spark, folder))


@saved_query
def list_margin_erosion(spark: SparkSession, folder: str) -> DataFrame:
    """Find items whose margin at the suggested price declined year over year."""
    return pricing.list_margin_erosion(*read_fact_and_periods(spark, folder))


@saved_query
def like_for_like_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute price and cost inflation indices per ledger category."""
    return pricing.price_index(read_fact(spark, folder))


@saved_query
def best_margin_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's 20 best and 20 worst items by margin."""
    return products.best_and_worst_margins(*read_fact_and_periods(spark, folder))


@saved_query
def product_price_volume_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each item's GP change into volume, price and cost effects."""
    return products.price_volume_bridge(*read_fact_and_periods(spark, folder))


@saved_query
def product_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find item pairs that co-occur on at least three invoices."""
    return products.affinity_pairs(read_fact(spark, folder))


@saved_query
def return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match returns to their most likely original sales."""
    return products.match_returns(read_fact(spark, folder))


@saved_query
def tfa_placement_register(spark: SparkSession, folder: str) -> DataFrame:
    """List all placements with their size segment and new-customer flag."""
    return placements.placement_register(read_fact(spark, folder))


@saved_query
def tfa_conversion_history(spark: SparkSession, folder: str) -> DataFrame:
    """Report revenue conversion for large placements in every month."""
    return placements.conversion_history(read_fact(spark, folder))


@saved_query
def tfa_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's return on tool costs and its payback month."""
    return placements.payback(read_fact(spark, folder))


@saved_query
def tfa_days_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the days from each tool delivery to the account's next order."""
    return placements.days_to_first_order(read_fact(spark, folder))


@saved_query
def tfa_revenue_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare core revenue and GP in the 90 days before and after each placement."""
    return placements.revenue_lift(read_fact(spark, folder), today=AS_OF_DATE)


@saved_query
def agreement_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare purchases under each agreement with its commitment."""
    tables = Tables(spark, folder)
    return placements.agreement_attainment(tables.fact, tables.agreements, AS_OF_DATE)


@saved_query
def tfa_cost_without_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the cost of tools, parts and repairs supplied without an active agreement."""
    tables = Tables(spark, folder)
    return placements.cost_without_agreement(tables.fact, tables.agreements)


@saved_query
def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of active accounts and products, with totals."""
    return sketches.estimate_active_counts(read_fact(spark, folder))


@saved_query
def approx_trailing_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store monthly buyer sketches per item group and use them to estimate trailing 12-month distinct buyers."""
    sketch_table = MonthlyTable(
        spark,
        resolve_output_path(spark, output, "buyers"),
        sketches.BUYER_SKETCHES_SCHEMA,
    )
    sketches.store_buyer_sketches(read_fact(spark, folder), sketch_table)
    return sketches.trailing_buyers(sketch_table.read())


@saved_query
def approx_line_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate line margin quantiles per month and channel."""
    return sketches.line_margin_quantiles(read_fact(spark, folder))


@saved_query
def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Find items that appear on at least 0.2 percent of all order lines."""
    return sketches.find_frequent_items(read_fact(spark, folder))


@saved_query
def margin_change_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five slices that best explain the change in blended margin."""
    return explanations.explain_margin_change(*read_fact_and_periods(spark, folder))


@saved_query
def tfa_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute profit by account and product after allocating the account's agreement costs."""
    return allocation.allocate_tfa_costs(read_fact(spark, folder))


@saved_query
def tfa_cost_amortization(spark: SparkSession, folder: str) -> DataFrame:
    """Amortize each region's tool costs over the remaining months of their agreements."""
    tables = Tables(spark, folder)
    return amortization.amortize_tool_costs(tables.fact, tables.agreements)


@saved_query
def item_group_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact monthly, trailing 12-month and new buyer counts per item group."""
    return reach.buyer_reach(read_fact(spark, folder))


@saved_query
def quarterly_buyer_movement(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report retained, gained and lost buyers per region and item group for the last three full months."""
    buyer_sets = _build_buyer_sets(spark, folder, output)
    return buyer_sets.movement(
        ("2025-09", "2025-11"), ("2025-12", "2026-02"), by=["region", "master2"]
    )


@saved_query
def lapsed_group_buyers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find accounts that ordered from an item group in the past year, but not in its final three months or since."""
    return _build_buyer_sets(spark, folder, output).lost(
        ("2025-03", "2025-11"), ("2025-12", "2026-03"), by=["master2"]
    )


def _build_buyer_sets(
    spark: SparkSession, folder: str, output: str | None
) -> BuyerSets:
    buyer_sets = BuyerSets(spark, resolve_output_path(spark, output, "buyer-sets"))
    buyer_sets.update(read_fact(spark, folder))
    return buyer_sets
