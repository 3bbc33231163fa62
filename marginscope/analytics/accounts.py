"""Account-level purchasing, profitability and trends. Accounts are keyed by ``parentname``, exactly as stored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    expr,
    first,
    get,
    lag,
    lead,
    least,
    posexplode,
    row_number,
    size,
    sort_array,
    transform,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, raw_pct
from marginscope.functions.columns import evaluate_once, with_hash_prefix, ranking_order
from marginscope.functions.measures import (
    GP,
    SALES,
    amount_or_zero,
    amount_sum,
    sum_or_zero,
    sum_where,
)
from marginscope.functions.months import day_or_today, month_number, format_month
from marginscope.functions.scopes import (
    all_not_null,
    is_core,
    is_goods,
    is_order,
    is_placement,
    is_sale,
)
from marginscope.operators.filters import calendar_months
from marginscope.operators.quantiles import LOWER_MEDIAN
from marginscope.operators.ranking import rank_all, top_per_group
from marginscope.operators.shaping import with_report_names
from marginscope.reports.periods import ReportPeriods
from marginscope.sources.scratch import stage_with_metrics


def top_customers_by_margin(
    fact: DataFrame, periods: ReportPeriods, min_revenue: int = 1000, limit: int = 20
) -> DataFrame:
    """Return each region's top accounts by current-month core margin, among those with at least ``min_revenue``."""
    eligible = (
        with_report_names(fact.filter(periods.in_current() & is_core()), "region")
        .groupBy("region", "parentname")
        .agg(measures.revenue(), measures.gross_profit())
        .filter((col("revenue") >= min_revenue) & all_not_null("gp"))
        .select("*", measures.margin_pct())
    )
    ranked = top_per_group(
        eligible,
        ["region"],
        [desc("margin_pct"), *ranking_order("revenue", ["parentname"])],
        limit,
    )
    return ranked.select("region", "place", "parentname", "revenue", "gp", "margin_pct")


def product_mix(fact: DataFrame) -> DataFrame:
    """Return revenue and GP per account and item group, with each group's revenue share and rank within the account."""
    item_groups = (
        fact.filter(is_goods() & all_not_null("parentname"))
        .groupBy("parentname", "master2")
        .agg(
            measures.revenue(),
            measures.gross_profit(),
            measures.distinct_products(),
            F.max(when(is_sale(), col("txn_date"))).alias("last_bought"),
        )
    )
    rank_window = Window.partitionBy("parentname").orderBy(
        *ranking_order("revenue", ["master2"])
    )
    account_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return item_groups.select(
        "parentname",
        "master2",
        "revenue",
        "gp",
        raw_pct("revenue", F.sum("revenue").over(account_window)).alias("share_pct"),
        "distinct_products",
        "last_bought",
        row_number().over(rank_window).alias("place"),
    )


def trailing_margin(fact: DataFrame, months: int = 12) -> DataFrame:
    """Compute trailing revenue, margin and distinct product count for each month in which an account traded.

    The distinct count is exact and uses a running sum instead of collecting a set. Each monthly purchase emits +1,
    followed by -1 when it leaves the trailing window or is superseded by the next purchase of the same product.
    """
    purchases = (
        fact.filter(is_goods() & all_not_null("parentname"))
        .groupBy("parentname", "item_sn2", "period_month")
        .agg(measures.revenue(), measures.gross_profit())
        .transform(calendar_months)
        .withColumnRenamed("month", "bought")
    )
    next_purchase = lead("bought").over(
        Window.partitionBy(*with_hash_prefix("parentname", "item_sn2")).orderBy(
            "bought"
        )
    )
    events = purchases.withColumn(
        "lapses", least(next_purchase, col("bought") + months)
    ).select("*", posexplode(array("bought", "lapses")).alias("is_lapse", "month"))
    is_purchase = col("is_lapse") == 0
    monthly = events.groupBy("parentname", "month").agg(
        bool_or(is_purchase).alias("traded"),
        sum_where("revenue", is_purchase).alias("revenue"),
        sum_where("gp", is_purchase).alias("gp"),
        sum_or_zero(when(is_purchase, 1).otherwise(-1), all_not_null("item_sn2")).alias(
            "product_change"
        ),
    )
    window = Window.partitionBy("parentname").orderBy("month")
    trailing_window = window.rangeBetween(1 - months, 0)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    trailing = monthly.withColumns(
        {
            "trailing_revenue": F.sum("revenue").over(trailing_window),
            "trailing_gp": F.sum("gp").over(trailing_window),
            "trailing_products": F.sum("product_change").over(running_window),
        }
    )
    return trailing.filter("traded").select(
        "parentname",
        format_month("month").alias("period_month"),
        "revenue",
        "trailing_revenue",
        "trailing_gp",
        raw_pct("trailing_gp", "trailing_revenue").alias("trailing_margin_pct"),
        "trailing_products",
    )


def revenue_movement(fact: DataFrame) -> DataFrame:
    """Return monthly account counts and revenue by movement: NEW, RETURNING, GROWING, DECLINING, FLAT or LOST."""
    window = Window.partitionBy("parentname").orderBy("month")
    account_months = (
        fact.filter(is_order() & all_not_null("parentname"))
        .groupBy("parentname", "period_month")
        .agg(measures.revenue())
        .transform(calendar_months)
        .withColumns(
            {
                "since_last": col("month") - lag("month").over(window),
                "until_next": lead("month").over(window) - col("month"),
                "last_revenue": lag("revenue").over(window),
            }
        )
    )
    movement = (
        when(col("since_last").isNull(), "NEW")
        .when(col("since_last") > 1, "RETURNING")
        .when(expr("revenue > last_revenue"), "GROWING")
        .when(expr("revenue < last_revenue"), "DECLINING")
        .otherwise("FLAT")
    )
    # Emit one movement per month with orders, plus a LOST row for the next month if that has no orders.
    movements = account_months.withColumn("movement", movement).selectExpr("""stack(2,
            month, movement, revenue, if(since_last = 1, last_revenue, NULL),
            if(until_next = 1, NULL, month + 1), 'LOST', NULL, revenue
        ) AS (month, movement, revenue, prior_revenue)""")
    summary, metrics = stage_with_metrics(
        movements.filter(all_not_null("month"))
        .groupBy("month", "movement")
        .agg(
            measures.row_count("accounts"),
            *(sum_or_zero(name).alias(name) for name in ("revenue", "prior_revenue")),
        ),
        "movements",
        after_last=or_zero(F.max("month")),
    )
    # Exclude the month after the data ends, in which every active account would appear as LOST.
    observed = summary.filter(col("month") < metrics["after_last"])
    return observed.select(
        format_month("month").alias("period_month"),
        "movement",
        "accounts",
        "revenue",
        "prior_revenue",
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute account retention, revenue and GP by monthly cohort and months since the cohort started.

    An account's cohort is the month of its first order or tool placement. Accounts with a placement in that month form
    separate cohorts, to show whether tools improve retention. A month in which a cohort has no orders or placements
    produces no row.
    """
    account_window = Window.partitionBy("parentname").orderBy("period_month")
    cohort_keys = ["first_month", "started_with_tools"]
    cohort_months = (
        fact.filter((is_order() | is_placement()) & all_not_null("parentname"))
        .groupBy("parentname", "period_month")
        .agg(
            (count_if(is_placement()) > 0).alias("placed"),
            amount_sum(SALES, is_order()).alias("revenue"),
            amount_sum(GP, is_order()).alias("gp"),
        )
        .transform(calendar_months)
        .withColumns(
            {
                "first_month": first("period_month").over(account_window),
                "started_with_tools": first("placed").over(account_window),
            }
        )
        .groupBy(*cohort_keys, "period_month")
        .agg(
            measures.row_count("seen"),
            count("revenue").alias("ordering_accounts"),
            *measures.sum_columns("revenue", "gp"),
        )
        .withColumn(
            "cohort_accounts",
            first("seen").over(
                Window.partitionBy(*cohort_keys).orderBy("period_month")
            ),
        )
    )
    return cohort_months.select(
        *cohort_keys,
        (month_number() - month_number("first_month")).alias("months_on"),
        "cohort_accounts",
        "ordering_accounts",
        raw_pct("ordering_accounts", "cohort_accounts").alias("retention_pct"),
        "revenue",
        "gp",
    )


def profit_concentration(fact: DataFrame) -> DataFrame:
    """Rank accounts by lifetime GP after tool costs. The cumulative share exceeds 100% if some accounts lose money."""
    accounts = (
        fact.filter(all_not_null("parentname"))
        .groupBy("parentname")
        .agg(
            amount_or_zero(SALES).alias("revenue"),
            amount_or_zero(GP).alias("gp"),
            amount_or_zero(GP, col("is_tfa")).alias("tfa_gp"),
        )
    )
    return rank_all(
        accounts, [], ranking_order("gp", ["parentname"]), "place", ["gp"]
    ).select(
        *accounts.columns,
        "place",
        col("running_gp").alias("cumulative_gp"),
        raw_pct("running_gp", "total_gp").alias("cumulative_gp_pct"),
    )


def overdue_reorders(
    fact: DataFrame,
    today: date | None = None,
    min_purchase_days: int = 4,
    factor: int = 2,
) -> DataFrame:
    """Find products that an account bought regularly but has not reordered within ``factor`` times its median gap."""
    today = day_or_today(today)
    # The collected set is bounded: it holds each date at most once, regardless of the number of purchases.
    purchase_history = (
        fact.filter(
            is_goods()
            & is_sale()
            & all_not_null("parentname", "item_sn2")
            & (col("txn_date") <= today)
        )
        .groupBy(*with_hash_prefix("parentname", "item_sn2"))
        .agg(sort_array(collect_set("txn_date")).alias("days"), measures.revenue())
        .filter(size("days") >= min_purchase_days)
    )
    reorder_days = F.slice("days", 2, size("days") - 1)
    gaps = transform(reorder_days, lambda day, index: datediff(day, get("days", index)))
    return (
        purchase_history.withColumn("gaps", evaluate_once(sort_array(gaps)))
        .select(
            "parentname",
            "item_sn2",
            size("days").alias("purchase_days"),
            LOWER_MEDIAN.of_sorted(col("gaps")).alias("usual_gap_days"),
            array_max("days").alias("last_bought"),
            datediff(today, array_max("days")).alias("days_since"),
            "revenue",
        )
        .filter(col("days_since") > factor * col("usual_gap_days"))
    )
