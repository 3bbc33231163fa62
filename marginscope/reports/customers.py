"""Customer reports: top accounts by monthly revenue, and purchase history by account name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, desc, lit, pmod, size, xxhash64

from marginscope.functions import measures
from marginscope.functions.columns import ranking_order
from marginscope.functions.scopes import is_core, is_goods
from marginscope.operators.filters import (
    SpellingVariants,
    apply_filters,
    search_accounts,
    filter_trailing_months,
)
from marginscope.operators.ranking import filter_to_top_groups, top_by_revenue
from marginscope.operators.shaping import with_report_names
from marginscope.reports.limits import CUSTOMER_ROWS, HISTORY_MONTHS
from marginscope.reports.periods import ReportPeriods, filter_to_month
from marginscope.sources.schemas import AMOUNT

# An account that trades in several channels, tiers or regions has a row for each.
CUSTOMER_KEYS = (
    "parentname",
    "customer_type",
    "customer_subtype",
    "customer_tier",
    "region",
)

TOP_CUSTOMER_COLUMNS = (
    *CUSTOMER_KEYS,
    "revenue",
    "cogs",
    "gp",
    "margin_pct",
    "distinct_products",
)
ACCOUNT_HISTORY_COLUMNS = (
    "period_month",
    *CUSTOMER_KEYS,
    "revenue",
    "cogs",
    "gp",
    "margin_pct",
    "tfa_gp",
    "distinct_products",
    "total_qty",
)


def aggregate_customer_months(
    goods: DataFrame, num_product_buckets: Column | None = None
) -> DataFrame:
    """Aggregate purchases by month and customer. ``tfa_gp`` is 0 because tools do not count as purchases.

    Spark's distinct count shuffles one row per product twice, including all grouping keys and sums. When aggregating
    many months, pass ``num_product_buckets`` to shuffle at most that many product sets per customer and month instead.
    Any positive bucket count gives the same result, provided that it is constant within each account.
    """
    lines = with_report_names(goods, "region")
    if num_product_buckets is None:
        totals = lines.groupBy("period_month", *CUSTOMER_KEYS).agg(
            *_purchase_measures(measures.distinct_products())
        )
    else:
        totals = _totals_from_product_sets(lines, num_product_buckets)
    return totals.select(
        "*", measures.margin_pct(), lit(0).cast(AMOUNT).alias("tfa_gp")
    )


def top_customers(
    fact: DataFrame,
    periods: ReportPeriods | None = None,
    period_month: str | None = None,
    region: str | None = None,
    channel: str | None = None,
    limit: int | None = CUSTOMER_ROWS.default,
    spellings: SpellingVariants | None = None,
) -> DataFrame:
    """Return the top 1 to 100 customers by core revenue, net of returns, for a month (default: current)."""
    filtered_df = apply_filters(
        filter_to_month(fact, period_month, periods).filter(is_core()),
        region,
        channel,
        spellings=spellings,
    )
    limit = CUSTOMER_ROWS.settle(limit)
    totals = aggregate_customer_months(
        filter_to_top_groups(
            with_report_names(filtered_df, "region"), CUSTOMER_KEYS, limit
        )
    )
    return top_by_revenue(totals, CUSTOMER_KEYS, limit).select(*TOP_CUSTOMER_COLUMNS)


def account_history(
    fact: DataFrame,
    account_name: str,
    months: int | None = HISTORY_MONTHS.default,
    today: date | None = None,
) -> DataFrame:
    """Return monthly purchases for accounts whose name contains ``account_name`` (case-insensitive), latest first.

    Period crossovers are included, so an account can show more revenue than in ``top_customers``.
    """
    if account_name is None:
        raise ValueError("account_history needs an account name")
    recent_df = filter_trailing_months(
        fact.filter(is_goods()), HISTORY_MONTHS.settle(months), today
    )
    history = aggregate_customer_months(
        search_accounts(recent_df, account_name)
    ).select(*ACCOUNT_HISTORY_COLUMNS)
    return history.orderBy(*account_history_order())


def account_history_order() -> list[Column]:
    return [desc("period_month"), *ranking_order("revenue", CUSTOMER_KEYS)]


def _purchase_measures(product_count: Column) -> list[Column]:
    return [
        measures.revenue(),
        measures.cogs(),
        measures.gross_profit(),
        product_count,
        measures.quantity_sum(),
    ]


def _totals_from_product_sets(lines: DataFrame, num_buckets: Column) -> DataFrame:
    """Sum totals and distinct counts over disjoint product buckets, partitioning by account for shuffle-free joins."""
    product_count = (
        size(collect_set("item_sn2")).cast("bigint").alias("distinct_products")
    )
    keys = [*CUSTOMER_KEYS, "period_month", "part"]
    bucket_totals = (
        lines.withColumn("part", pmod(xxhash64("item_sn2"), num_buckets))
        .groupBy(*keys)
        .agg(*_purchase_measures(product_count))
    )
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in bucket_totals.schema
        if field.name not in keys
    ]
    return (
        bucket_totals.repartition("parentname")
        .groupBy("period_month", *CUSTOMER_KEYS)
        .agg(*sum_exprs)
    )
