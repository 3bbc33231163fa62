"""Data quality checks and restatements that identify and quantify distortions in the reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    explode,
    expr,
    isnull,
    last_day,
    lit,
    shiftright,
    when,
)

from marginscope.analytics.firms import resolve_top_parents
from marginscope.functions import measures
from marginscope.functions.arithmetic import raw_pct
from marginscope.functions.measures import SALES, amount_or_zero, sum_or_zero, sum_where
from marginscope.functions.months import is_valid_month, month_of
from marginscope.functions.scopes import CHANNELS, all_not_null
from marginscope.operators.filters import calendar_months
from marginscope.operators.joins import lookup_join
from marginscope.operators.shaping import union_all, with_report_names
from marginscope.sources import Tables
from marginscope.sources.ledger import current_lines
from marginscope.sources.scratch import stage

_FLAG_COLUMNS = ("is_tfa", "is_service", "is_period_crossover")


def scope_reconciliation(fact: DataFrame) -> DataFrame:
    """Reconcile blended to core margin per month. Each line has exactly one scope, so contributions are additive."""
    scope = (
        when(col("is_tfa"), "TFA")
        .when(col("is_service"), "SERVICE")
        .when(col("is_period_crossover"), "CROSSOVER")
        .when(~all_not_null(*_FLAG_COLUMNS), "UNFLAGGED")
        .otherwise("CORE")
    )
    scope_totals = fact.groupBy("period_month", scope.alias("scope")).agg(
        measures.row_count(), measures.revenue(), measures.gross_profit()
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("period_month"))
    return scope_totals.withColumns(
        {
            "margin_pct": raw_pct("gp", "revenue"),
            "contribution_pp": raw_pct("gp", month_revenue),
        }
    )


def quality_audit(fact: DataFrame) -> DataFrame:
    """Count, per stored month, the lines with each data quality issue that the reports would silently ignore."""
    is_uncosted = expr("sales_amt IS NOT NULL AND cogs_amt IS NULL")
    is_misdated = ~col("is_period_crossover") & (
        month_of("txn_date") != col("period_month")
    )
    is_known_channel = coalesce(col("customer_type").isin(*CHANNELS), lit(False))
    quality_metrics = fact.groupBy("period_month").agg(
        measures.row_count(),
        count_if(~all_not_null(*_FLAG_COLUMNS)).alias("null_flag_rows"),
        count_if(expr("coalesce(trim(parentname), '') = ''")).alias("no_account_rows"),
        count_if(is_uncosted).alias("no_cost_rows"),
        amount_or_zero(SALES, is_uncosted).alias("uncosted_revenue"),
        count_if(is_misdated).alias("misdated_rows"),
        count_if(~is_known_channel).alias("odd_channel_rows"),
    )
    # Pack 64 consecutive ids into each bitmap word, so the exact distinct count shuffles far fewer rows than lines.
    distinct_counts = (
        fact.groupBy(col("period_month").alias("month"), shiftright("line_id", 6))
        .agg(expr("bit_or(shiftleft(1L, int(line_id & 63)))").alias("seen"))
        .groupBy("month")
        .agg(F.sum(bit_count("seen")).alias("lines"))
    )
    return quality_metrics.join(distinct_counts, expr("period_month <=> month")).select(
        "period_month",
        coalesce(is_valid_month(), lit(False)).alias("valid_month"),
        "row_count",
        expr("row_count - lines").alias("repeated_rows"),
        *quality_metrics.columns[2:],
    )


def crossover_restatement(fact: DataFrame) -> DataFrame:
    """Return monthly revenue and GP, both as booked and with period crossovers moved to the month of sale."""
    sale_month = coalesce(
        when(col("is_period_crossover"), month_of("txn_date")), "period_month"
    )
    month_pairs = fact.groupBy(
        col("period_month").alias("booked"), sale_month.alias("restated")
    ).agg(measures.row_count(), measures.revenue(), measures.gross_profit())
    is_booked_month = expr("period_month <=> booked")
    is_restated_month = expr("period_month <=> restated")
    return (
        month_pairs.withColumn(
            "period_month", explode(array_distinct(array("booked", "restated")))
        )
        .groupBy("period_month")
        .agg(
            sum_or_zero("revenue", is_booked_month).alias("booked_revenue"),
            sum_or_zero("revenue", is_restated_month).alias("restated_revenue"),
            sum_or_zero("gp", is_booked_month).alias("booked_gp"),
            sum_or_zero("gp", is_restated_month).alias("restated_gp"),
            sum_or_zero("row_count", ~is_restated_month).alias("rows_out"),
            sum_or_zero("row_count", ~is_booked_month).alias("rows_in"),
        )
    )


def late_row_restatement(fact: DataFrame, closing_day: int = 4) -> DataFrame:
    """Return revenue and margin per month and region, both at month close and including late-arriving rows.

    A month closes at the start of ``closing_day`` in the next month.
    """
    month_start = concat("period_month", lit("-01")).try_cast("date")
    is_on_time = col("loaded_on") < date_add(last_day(month_start), closing_day)
    monthly = (
        with_report_names(fact, "region")
        .groupBy(
            "period_month", "region", col("loaded_at").cast("date").alias("loaded_on")
        )
        .agg(measures.row_count(), measures.revenue(), measures.gross_profit())
        .transform(calendar_months)
        .groupBy("period_month", "region")
        .agg(
            sum_or_zero("row_count", ~is_on_time).alias("late_rows"),
            sum_where("revenue", is_on_time).alias("revenue_at_close"),
            F.sum("revenue").alias("final_revenue"),
            sum_where("gp", is_on_time).alias("gp_at_close"),
            F.sum("gp").alias("final_gp"),
        )
    )
    return monthly.withColumns(
        {
            "margin_at_close_pct": raw_pct("gp_at_close", "revenue_at_close"),
            "final_margin_pct": raw_pct("final_gp", "final_revenue"),
        }
    ).drop("gp_at_close", "final_gp")


def audit_ledger_faults(tables: Tables) -> DataFrame:
    """Summarise, per month and fault, the current ledger lines that would be loaded unattributed or misattributed.

    Building the margin table never rejects a line: an unknown id only leaves columns null, and any agreement id marks
    a line as TFA. Run this check before a merge. A line is counted once for each check that it fails. An agreement must
    be verifiable to pass: a missing holder, account, start date or sale date counts as a fault.
    """
    agreements = tables.agreements.selectExpr(
        "*", "true AS has_agreement"
    ).withColumnRenamed("parentname", "holder")
    lines = (
        lookup_join(
            current_lines(tables.changes),
            resolve_top_parents(tables.accounts),
            ["account_id"],
        )
        .join(
            tables.products.selectExpr("product_id", "true AS has_product"),
            "product_id",
            "left",
        )
        .join(
            tables.branches.selectExpr("branch_id", "true AS has_branch"),
            "branch_id",
            "left",
        )
    )
    # Most lines have no agreement, so they bypass the join to avoid skew on the null key.
    lines = stage(lines, "ledger-lines")
    agreement_lines = lines.filter(all_not_null("agreement_id")).join(
        agreements, "agreement_id", "left"
    )
    lines = union_all([agreement_lines, lines.filter(isnull("agreement_id"))])
    outside_term = "txn_date IS NULL OR txn_date < start_date OR txn_date > end_date"
    checks = {
        "UNKNOWN_ACCOUNT": "status IS NULL",
        "ACCOUNT_IN_LOOP": "status = 'LOOP'",
        "UNKNOWN_PRODUCT": "has_product IS NULL",
        "UNKNOWN_BRANCH": "has_branch IS NULL",
        "UNKNOWN_AGREEMENT": "agreement_id IS NOT NULL AND has_agreement IS NULL",
        "AGREEMENT_OF_OTHER_ACCOUNT": "has_agreement AND (holder = parentname) IS NOT TRUE",
        "AGREEMENT_WITHOUT_START": "has_agreement AND start_date IS NULL",
        "OUTSIDE_AGREEMENT_TERM": f"has_agreement AND ({outside_term})",
    }
    faults = array(
        *(when(expr(condition), fault) for fault, condition in checks.items())
    )
    invalid_lines = lines.withColumn("fault", explode(faults)).filter(
        all_not_null("fault")
    )
    return invalid_lines.groupBy("period_month", "fault").agg(
        measures.row_count(), measures.revenue(), measures.cogs()
    )
