"""Historical tool placement analytics: costs, subsequent sales, and agreement attainment and coverage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    isnull,
    least,
    lit,
    unix_date,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, safe_divide, raw_pct
from marginscope.functions.measures import (
    GP,
    NET_COST,
    QUANTITY,
    SALES,
    amount_or_zero,
    amount_sum,
    sum_or_zero,
)
from marginscope.functions.months import day_or_today, month_number
from marginscope.functions.placements import (
    LARGE_COST,
    NEW_CUSTOMER_MONTHS,
    is_large_placement,
    placement_cost,
    placement_segment,
    revenue_status,
)
from marginscope.functions.scopes import (
    all_not_null,
    is_core,
    is_order,
    is_placement,
    is_tool_delivery,
)
from marginscope.operators.filters import calendar_months
from marginscope.operators.joins import asof_join
from marginscope.operators.shaping import union_all, with_report_names
from marginscope.reports.tfa import placements


def placement_register(
    fact: DataFrame, lookback_months: int = NEW_CUSTOMER_MONTHS
) -> DataFrame:
    """List monthly placements with their size segment. A customer is new if it had none in the lookback window."""
    monthly_placements = with_report_names(
        calendar_months(placements(fact)), "customer", "region"
    )
    lookback_window = (
        Window.partitionBy("customer")
        .orderBy("month")
        .rangeBetween(-lookback_months, -1)
    )
    is_new = isnull("customer") | (count("*").over(lookback_window) == 0)
    return monthly_placements.select(
        "*", placement_segment(), is_new.alias("is_new_customer")
    ).drop("customer_type", "month")


def conversion_history(fact: DataFrame, threshold: int = LARGE_COST) -> DataFrame:
    """Compare the account's core revenue in the month of each large placement with the previous calendar month.

    Placements and core sales are computed in a single aggregation and combined using a window partitioned by account.
    """
    placement_flag = coalesce(is_placement(), lit(False))
    monthly_totals = (
        fact.filter(is_placement() | (is_core() & all_not_null("parentname")))
        .groupBy(
            "period_month",
            col("parentname").alias("customer"),
            when(placement_flag, col("price_branch_region")).alias("region"),
            placement_flag.alias("placed"),
        )
        .agg(
            amount_sum(GP, placement_flag).alias("tfa_gp"),
            amount_sum(SALES, ~placement_flag).alias("revenue"),
        )
        .transform(calendar_months)
    )
    customer_window = Window.partitionBy("customer").orderBy("month")
    current_month_window = customer_window.rangeBetween(0, 0)
    prior_month_window = customer_window.rangeBetween(-1, -1)
    with_revenue = monthly_totals.withColumns(
        {
            "current_revenue": or_zero(F.sum("revenue").over(current_month_window)),
            "prior_revenue": or_zero(F.sum("revenue").over(prior_month_window)),
            "prior_rows": count_if(~col("placed")).over(prior_month_window),
        }
    )
    return with_revenue.filter(is_large_placement(threshold=threshold)).select(
        "period_month",
        "customer",
        "region",
        placement_cost(),
        "current_revenue",
        "prior_revenue",
        revenue_status(),
    )


def payback(fact: DataFrame) -> DataFrame:
    """Compute each account's agreement costs, core GP and first break-even month, starting at its first placement."""
    monthly_totals = (
        fact.filter((col("is_tfa") | is_core()) & all_not_null("parentname"))
        .groupBy("parentname", "period_month")
        .agg(
            bool_or(is_placement()).alias("placed"),
            amount_or_zero(NET_COST, col("is_tfa")).alias("tfa_cost"),
            amount_or_zero(GP, is_core()).alias("core_gp"),
        )
        .transform(calendar_months)
    )
    running_window = Window.partitionBy("parentname").orderBy("period_month")
    accounts = (
        monthly_totals.withColumn("has_tools", bool_or("placed").over(running_window))
        .filter("has_tools")
        .withColumn("balance", F.sum(expr("core_gp - tfa_cost")).over(running_window))
        .groupBy("parentname")
        .agg(
            F.min("period_month").alias("first_month"),
            *measures.sum_columns("tfa_cost", "core_gp"),
            F.min(when(col("balance") >= 0, col("period_month"))).alias(
                "payback_month"
            ),
        )
    )
    return accounts.select(
        "parentname",
        "first_month",
        "tfa_cost",
        "core_gp",
        when(col("tfa_cost") > 0, safe_divide("core_gp", "tfa_cost")).alias(
            "return_ratio"
        ),
        "payback_month",
        (month_number("payback_month") - month_number("first_month")).alias(
            "months_to_payback"
        ),
    )


def account_days(
    fact: DataFrame, sales_filter: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate tool deliveries and ``sales_filter`` lines by account and day; ``placed`` flags delivery days."""
    lines = fact.filter(
        all_not_null("parentname", "txn_date") & (is_tool_delivery() | sales_filter)
    )
    has_delivery = count_if(is_tool_delivery()) > 0
    return lines.groupBy("parentname", "txn_date").agg(
        has_delivery.alias("placed"), *aggregates
    )


def sum_over_days(amount_col: str, start_offset: int, end_offset: int) -> Column:
    """Sum a column of ``account_days`` per account between inclusive day offsets from each row, defaulting to 0.

    Spark recomputes a sliding frame for every row, so subtract two running sums, which each take one addition per row.
    """
    account_window = Window.partitionBy("parentname").orderBy(unix_date("txn_date"))
    sum_through_end = F.sum(amount_col).over(
        account_window.rangeBetween(Window.unboundedPreceding, end_offset)
    )
    sum_before_start = F.sum(amount_col).over(
        account_window.rangeBetween(Window.unboundedPreceding, start_offset - 1)
    )
    return or_zero(sum_through_end) - or_zero(sum_before_start)


def days_to_first_order(fact: DataFrame) -> DataFrame:
    """Find the account's latest order on or before each tool delivery date and its first order after that date."""
    daily_totals = account_days(
        fact,
        is_order(),
        amount_sum(QUANTITY, is_tool_delivery()).alias("tools"),
        amount_sum(SALES, is_order()).alias("revenue"),
    ).withColumn("ordered_on", when(all_not_null("revenue"), col("txn_date")))
    account_window = Window.partitionBy("parentname").orderBy("txn_date")
    with_orders = daily_totals.withColumns(
        {
            "last_order_on": F.max("ordered_on").over(account_window),
            "next_order_on": expr("lead(ordered_on) IGNORE NULLS").over(account_window),
            "next_order_revenue": expr("lead(revenue) IGNORE NULLS").over(
                account_window
            ),
        }
    )
    return with_orders.filter("placed").select(
        "parentname",
        col("txn_date").alias("placed_on"),
        "tools",
        "last_order_on",
        "next_order_on",
        datediff("next_order_on", "txn_date").alias("days_to_order"),
        "next_order_revenue",
    )


def revenue_lift(
    fact: DataFrame, window_days: int = 90, today: date | None = None
) -> DataFrame:
    """Compute the account's core revenue and GP for ``window_days`` days before and after each tool delivery date."""
    daily_totals = account_days(
        fact,
        is_core(),
        amount_or_zero(NET_COST, is_tool_delivery()).alias("placement_cost"),
        amount_sum(SALES, is_core()).alias("revenue"),
        amount_sum(GP, is_core()).alias("gp"),
    )
    window_sums = {
        f"{amount_col}_{suffix}": sum_over_days(amount_col, start_offset, end_offset)
        for amount_col in ("revenue", "gp")
        for suffix, start_offset, end_offset in (
            ("before", -window_days, -1),
            ("after", 1, window_days),
        )
    }
    placement_days = (
        daily_totals.withColumns(window_sums)
        .filter("placed")
        .withColumnRenamed("txn_date", "placed_on")
    )
    is_complete = date_add("placed_on", window_days) < day_or_today(today)
    return placement_days.select(
        "parentname",
        "placed_on",
        "placement_cost",
        *window_sums,
        is_complete.alias("is_complete"),
    )


def agreement_attainment(
    fact: DataFrame, agreements: DataFrame, today: date | None = None
) -> DataFrame:
    """Compute each agreement's term-to-date core revenue, tool costs and attainment of its purchase commitment.

    A term's total is the account's running total on the last day minus that on the day before the start. This takes
    two as-of lookups per agreement and avoids a range join against every line in the term.
    """
    terms = agreements.withColumn(
        "last_day", least("end_date", day_or_today(today))
    ).filter(all_not_null("parentname") & expr("start_date <= last_day"))
    running_window = Window.partitionBy("parentname").orderBy("txn_date")
    running_totals = (
        fact.filter(
            all_not_null("parentname", "txn_date") & (col("is_tfa") | is_core())
        )
        .groupBy("parentname", "txn_date")
        .agg(
            amount_or_zero(SALES, is_core()).alias("bought"),
            amount_or_zero(NET_COST, col("is_tfa")).alias("cost"),
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("bought", "cost")}
        )
    )
    term_boundaries = terms.selectExpr(
        "agreement_id",
        "parentname",
        "monthly_commitment",
        "12 * (year(last_day) - year(start_date)) + month(last_day) - month(start_date) + 1 AS term_months",
        "stack(2, last_day, 1, date_sub(start_date, 1), -1) AS (day, sign)",
    )
    term_totals = (
        asof_join(
            term_boundaries, running_totals, ["parentname"], day="day", since="txn_date"
        )
        .withColumn("committed_amt", expr("monthly_commitment * term_months"))
        .groupBy("agreement_id", "parentname", "term_months", "committed_amt")
        .agg(
            sum_or_zero(expr("sign * bought")).alias("core_revenue"),
            sum_or_zero(expr("sign * cost")).alias("tfa_cost"),
        )
    )
    return term_totals.withColumn(
        "attainment_pct", raw_pct("core_revenue", "committed_amt")
    )


def cost_without_agreement(fact: DataFrame, agreements: DataFrame) -> DataFrame:
    """Sum the cost of tools, parts and repairs supplied without an active agreement, by account and ledger category.

    Supplies and agreement starts are unioned into one timeline per account. A day is covered if the running maximum
    of agreement end dates is on or after it, so overlapping agreements never duplicate rows.
    """
    supplies = (
        fact.filter("is_tfa")
        .groupBy("parentname", "gl_code", col("txn_date").alias("day"))
        .agg(measures.row_count(), measures.gross_profit())
    )
    effective_end = when(
        all_not_null("start_date"),
        coalesce("end_date", lit(date.max.isoformat()).cast("date")),
    )
    agreement_starts = (
        agreements.filter(all_not_null("parentname"))
        .groupBy("parentname", col("start_date").alias("day"))
        .agg(F.max(effective_end).alias("ends"), lit(True).alias("is_agreement"))
    )
    running_window = Window.partitionBy("parentname").orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timeline = union_all([supplies, agreement_starts]).withColumns(
        {
            "covered": coalesce(
                F.max("ends").over(running_window) >= col("day"), lit(False)
            ),
            "has_agreement": count("is_agreement").over(unbounded_window) > 0,
        }
    )
    return (
        timeline.filter("is_agreement IS NULL AND NOT covered")
        .groupBy("parentname", "gl_code")
        .agg(
            F.sum("row_count").alias("row_count"),
            (-sum_or_zero("gp")).alias("uncovered_cost"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            bool_or("has_agreement").alias("has_agreement"),
        )
    )
