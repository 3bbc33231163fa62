"""Saved queries that each expose one step of a report: a scope filter, a measure, a join or a ranking.

They call the same functions as the reports, so their results reflect the actual report logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit

from marginscope.functions import measures, scopes
from marginscope.functions.arithmetic import (
    or_zero,
    per_selling_day,
    ratio,
    round_to_whole,
)
from marginscope.functions.columns import ranking_order
from marginscope.functions.measures import SALES, scoped_amount
from marginscope.functions.months import month_cutoff
from marginscope.functions.placements import (
    is_new_account,
    placement_cost,
    revenue_status,
)
from marginscope.functions.text import fold_case
from marginscope.operators import filters, ranking
from marginscope.operators.shaping import union_record_types, with_report_names
from marginscope.reports import segments, tfa
from marginscope.reports.limits import CUSTOMER_ROWS, HISTORY_MONTHS
from marginscope.reports.periods import (
    ReportPeriods,
    filter_to_month,
    with_period_metadata,
)
from marginscope.reports.realization import RANK, opportunity_sums
from marginscope.saved import AS_OF_DATE, read_fact_and_periods, read_fact, saved_query
from marginscope.sources import Tables


def _select_lines(rows: DataFrame, *extra_cols: str) -> DataFrame:
    return rows.select("line_id", "period_month", *extra_cols, "sales_amt", "cogs_amt")


def _placements_with_core_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Join the current month's placements, regardless of size, to each account's core sales."""
    fact_df, periods = read_fact_and_periods(spark, folder)
    return tfa.with_account_revenue(
        tfa.placements(fact_df.filter(periods.in_current())), fact_df, periods
    )


# Line-level queries.


@saved_query
def all_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the margin table with its declared schema."""
    return read_fact(spark, folder)


@saved_query
def lines_with_report_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines with the column names used in the reports."""
    report_cols = ("customer", "channel", "region")
    return _select_lines(
        with_report_names(read_fact(spark, folder), *report_cols), *report_cols
    )


@saved_query
def core_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines included in core margin."""
    return _select_lines(read_fact(spark, folder).filter(scopes.is_core()))


@saved_query
def goods_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the goods lines used for account history, including period crossovers."""
    return _select_lines(
        read_fact(spark, folder).filter(scopes.is_goods()), "is_period_crossover"
    )


@saved_query
def placement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tool placement lines."""
    return _select_lines(
        read_fact(spark, folder).filter(scopes.is_placement()), "parentname"
    )


@saved_query
def sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines with a positive sales amount."""
    return _select_lines(read_fact(spark, folder).filter(scopes.is_sale()))


@saved_query
def sales_region_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines for the regions included in the regional report."""
    return _select_lines(
        read_fact(spark, folder).filter(scopes.is_sales_region()), "price_branch_region"
    )


@saved_query
def recent_lines(
    spark: SparkSession, folder: str, months: int = HISTORY_MONTHS.default
) -> DataFrame:
    """Return the lines within a lookback window of the given number of months."""
    return _select_lines(
        filters.filter_trailing_months(read_fact(spark, folder), months, AS_OF_DATE)
    )


@saved_query
def month_lines(
    spark: SparkSession, folder: str, period_month: str | None = None
) -> DataFrame:
    """Return the lines for one month, defaulting to the current report month."""
    fact_df, periods = read_fact_and_periods(spark, folder)
    return _select_lines(filter_to_month(fact_df, period_month, periods))


@saved_query
def channel_lines(
    spark: SparkSession, folder: str, channel: str = "Industrial"
) -> DataFrame:
    """Return the lines for one channel, matched case-insensitively."""
    tables = Tables(spark, folder)
    return _select_lines(
        filters.apply_filters(
            tables.fact, channel=channel, spellings=tables.spellings()
        ),
        "customer_type",
    )


@saved_query
def account_lines(
    spark: SparkSession, folder: str, search: str = "pallet%llc"
) -> DataFrame:
    """Return the lines for accounts that match a search pattern."""
    return _select_lines(
        filters.search_accounts(read_fact(spark, folder), search), "parentname"
    )


@saved_query
def product_lines(spark: SparkSession, folder: str, search: str = "s_rew") -> DataFrame:
    """Return the lines for products whose code, name or group matches a search pattern."""
    return _select_lines(
        filters.search_products(read_fact(spark, folder), search), "item_sn2"
    )


@saved_query
def narrowed_lines(
    spark: SparkSession,
    folder: str,
    region: str = "lakes",
    channel: str = "",
    product_search: str = "coil",
) -> DataFrame:
    """Return the lines that match all of the given filters."""
    tables = Tables(spark, folder)
    filtered_df = filters.apply_filters(
        tables.fact, region, channel, product_search, tables.spellings()
    )
    return _select_lines(
        filtered_df, "price_branch_region", "customer_type", "item_sn2"
    )


# Report periods.


@saved_query
def settings_with_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report settings with a row count for each report month, to check that both are loaded."""
    tables = Tables(spark, folder)
    months_df = tables.control.selectExpr(
        "explode(array(current_period, comparison_period))"
    )
    counts_df = (
        tables.fact.filter(filters.build_month_filter(months_df))
        .groupBy("period_month")
        .count()
    )
    settings_df = tables.control
    for period in ("current", "comparison"):
        settings_df = settings_df.join(
            counts_df.toDF(f"{period}_period", f"{period}_rows"),
            f"{period}_period",
            "left",
        )
    return settings_df.select(
        *tables.control.columns, "current_rows", "comparison_rows"
    ).fillna(0)


@saved_query
def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, revenue and period label for each month set in the control table."""
    fact_df, periods = read_fact_and_periods(spark, folder)
    monthly_df = (
        fact_df.filter(periods.in_either())
        .groupBy("period_month")
        .agg(measures.row_count(), measures.revenue())
    )
    return periods.label(monthly_df)


@saved_query
def current_month_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue by ledger category for the current month, resolved from the control table at execution time."""
    tables = Tables(spark, folder)
    current_df = tables.fact.filter(
        ReportPeriods.following(tables.control).in_current()
    )
    return current_df.groupBy("period_month", "gl_code").agg(measures.revenue())


@saved_query
def history_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start month and line count for each non-empty lookback window."""
    counts_df = (
        read_fact(spark, folder).groupBy("period_month").agg(measures.row_count())
    )
    return (
        counts_df.withColumn(
            "months",
            explode(
                lit(list(range(HISTORY_MONTHS.minimum, HISTORY_MONTHS.maximum + 1)))
            ),
        )
        .withColumn("first_month", month_cutoff(col("months"), AS_OF_DATE))
        .filter("period_month >= first_month")
        .groupBy("months", "first_month")
        .agg(*measures.sum_columns("row_count"))
    )


# Individual measures.


@saved_query
def totals_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue, cost and quantity by month and channel."""
    by_channel = read_fact(spark, folder).groupBy("period_month", "customer_type")
    return by_channel.agg(measures.revenue(), measures.cogs(), measures.quantity_sum())


@saved_query
def line_counts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Count lines by month and ledger category."""
    return (
        read_fact(spark, folder)
        .groupBy("period_month", "gl_code")
        .agg(measures.row_count())
    )


@saved_query
def gross_profit_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue, cost and GP by item group. Null costs make GP differ from revenue minus cost."""
    return (
        read_fact(spark, folder)
        .groupBy("master2")
        .agg(measures.revenue(), measures.cogs(), measures.gross_profit())
    )


@saved_query
def revenue_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Sum monthly revenue for each of the three flags that exclude a line from core margin."""
    flags = {
        "tfa_revenue": "is_tfa",
        "service_revenue": "is_service",
        "crossover_revenue": "is_period_crossover",
    }
    by_month = read_fact(spark, folder).groupBy("period_month")
    return by_month.agg(
        *(scoped_amount(SALES, col(flag)).alias(name) for name, flag in flags.items())
    )


def _margin_sums_by(spark: SparkSession, folder: str, *keys: str) -> DataFrame:
    return (
        read_fact(spark, folder).groupBy(*keys).agg(*measures.blended_and_core_sums())
    )


@saved_query
def blended_margin_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute blended margin by month and customer tier."""
    keys = ("period_month", "customer_tier")
    return _margin_sums_by(spark, folder, *keys).select(*keys, measures.margin_pct())


@saved_query
def core_margin_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute core margin by month and region."""
    keys = ("period_month", "price_branch_region")
    return _margin_sums_by(spark, folder, *keys).select(
        *keys, measures.core_margin_pct()
    )


@saved_query
def tfa_drag_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TFA drag by month and channel."""
    keys = ("period_month", "customer_type")
    return _margin_sums_by(spark, folder, *keys).select(*keys, measures.tfa_drag_pp())


@saved_query
def product_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct items per account."""
    return (
        read_fact(spark, folder).groupBy("parentname").agg(measures.distinct_products())
    )


@saved_query
def average_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net revenue per net unit by month and item; null where returns bring the net quantity to zero."""
    items_df = (
        read_fact(spark, folder)
        .groupBy("period_month", "item_sn2")
        .agg(measures.revenue(), measures.quantity_sum())
    )
    return items_df.withColumn("unit_price", ratio("revenue", "total_qty"))


@saved_query
def rounded_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice's total, both exact and rounded as in the reports."""
    invoices_df = read_fact(spark, folder).groupBy("txn_id").agg(measures.revenue())
    return invoices_df.withColumn("rounded_revenue", round_to_whole("revenue"))


@saved_query
def daily_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per selling day by ledger category for both report months."""
    fact_df, periods = read_fact_and_periods(spark, folder)
    monthly_df = (
        fact_df.filter(periods.in_either())
        .groupBy("period_month", "gl_code")
        .agg(measures.revenue())
    )
    daily_df = with_period_metadata(monthly_df, fact_df, periods).withColumn(
        "revenue_per_day", per_selling_day("revenue")
    )
    return daily_df.select(
        "period_label", "gl_code", "period_days_calc", "revenue_per_day"
    )


@saved_query
def unrounded_channel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channel report's totals before rounding."""
    return segments.roll_up(
        segments.channel_margin_view(*read_fact_and_periods(spark, folder)),
        ["customer_type"],
    )


@saved_query
def region_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List the case variants of each region. Filters match all variants, but reports group them separately."""
    spellings_df = (
        read_fact(spark, folder)
        .groupBy("price_branch_region")
        .agg(measures.row_count())
    )
    return spellings_df.withColumn("matched_as", fold_case("price_branch_region"))


@saved_query
def revenue_at_three_grains(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue separately by month, channel and region, and union the results."""
    fact_df = read_fact(spark, folder)
    grains = {
        "MONTH": "period_month",
        "CHANNEL": "customer_type",
        "REGION": "price_branch_region",
    }
    union_df = union_record_types(
        {
            name: fact_df.groupBy(key).agg(measures.revenue())
            for name, key in grains.items()
        }
    )
    return union_df.select("record_type", *grains.values(), "revenue")


# Rankings.


@saved_query
def subgroup_revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each subgroup's share of monthly core revenue."""
    core_df = read_fact(spark, folder).filter(scopes.is_core())
    subgroups_df = core_df.groupBy("period_month", "customer_subtype").agg(
        measures.revenue()
    )
    return subgroups_df.withColumn(
        "revenue_share_pct", ranking.percent_of_group("revenue", ["period_month"])
    )


@saved_query
def item_groups_in_report_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return item group margins sorted by month, then revenue, both descending. Revenue is not in the output."""
    keys = ("period_month", "master2")
    groups_df = _margin_sums_by(spark, folder, *keys).orderBy(
        desc("period_month"), *ranking_order("revenue", keys)
    )
    return groups_df.select(*keys, measures.margin_pct())


@saved_query
def biggest_accounts_ever(
    spark: SparkSession, folder: str, limit: int = CUSTOMER_ROWS.maximum
) -> DataFrame:
    """Return the top accounts by all-time revenue."""
    accounts_df = read_fact(spark, folder).groupBy("parentname").agg(measures.revenue())
    return ranking.top_by_revenue(
        accounts_df, ["parentname"], CUSTOMER_ROWS.settle(limit)
    )


@saved_query
def biggest_accounts_by_month(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return the top accounts by revenue in each month."""
    accounts_df = (
        read_fact(spark, folder)
        .groupBy("period_month", "parentname")
        .agg(measures.revenue())
    )
    return ranking.top_per_group(
        accounts_df, ["period_month"], ranking_order("revenue", ["parentname"]), limit
    )


@saved_query
def product_opportunity_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all products by total discount in each report month. The price realization report shows the top ones."""
    fact_df, periods = read_fact_and_periods(spark, folder)
    keys = ["item_sn2", "master2"]
    priced_df = fact_df.filter(periods.in_either() & scopes.has_suggested_price())
    products_df = priced_df.groupBy("period_month", *keys).agg(*opportunity_sums())
    return periods.label(
        ranking.rank_all(
            products_df, ["period_month"], ranking_order("gp_opportunity", keys), RANK
        )
    )


# Steps of the placement follow-up report.


@saved_query
def large_placements_ever(spark: SparkSession, folder: str) -> DataFrame:
    """Return the large placements across all months."""
    return tfa.large_placements(read_fact(spark, folder))


@saved_query
def large_placement_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each large placement's loss as a positive, rounded cost, as in the follow-up report."""
    placements_df = tfa.large_placements(read_fact(spark, folder))
    return placements_df.select(
        "period_month", "parentname", "price_branch_region", placement_cost()
    )


@saved_query
def placement_account_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Return each current placement with its account's core sales in both report months; null if there are none."""
    return _placements_with_core_trade(spark, folder).select(
        "parentname",
        "price_branch_region",
        "tfa_gp",
        "current_revenue",
        "current_gp",
        "prior_revenue",
        "prior_rows",
    )


@saved_query
def placement_revenue_shown(spark: SparkSession, folder: str) -> DataFrame:
    """Return account core revenue for each current placement, with nulls replaced by 0 as in the follow-up report."""
    revenue_cols = (
        or_zero(name).alias(name) for name in ("current_revenue", "prior_revenue")
    )
    return _placements_with_core_trade(spark, folder).select(
        "parentname", "price_branch_region", *revenue_cols
    )


@saved_query
def placements_at_new_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag current placements whose account has no core lines in the comparison month."""
    placements_df = _placements_with_core_trade(spark, folder)
    return placements_df.select(
        "parentname", "price_branch_region", is_new_account().alias("is_new_account")
    )


@saved_query
def placement_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count current placements of all sizes and sum their GP by follow-up status."""
    by_status = _placements_with_core_trade(spark, folder).groupBy(revenue_status())
    return by_status.agg(
        measures.row_count("placements"), *measures.sum_columns("tfa_gp")
    )
