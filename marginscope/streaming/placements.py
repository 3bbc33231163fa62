"""Streaming jobs that track tool placements and follow-up orders from margin fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, unix_date, when

from marginscope.analytics.placements import account_days, sum_over_days
from marginscope.functions import measures
from marginscope.functions.measures import SALES, amount_sum
from marginscope.functions.placements import LARGE_COST, is_large_placement
from marginscope.functions.scopes import is_order, is_placement
from marginscope.operators.shaping import with_report_names
from marginscope.operators.upserts import upsert
from marginscope.sources import MonthlyTable, StoredTable
from marginscope.sources.stored import partition_by_month_of_date
from marginscope.streaming.job import StreamJob


def large_placement_job(
    fact: DataFrame, output: str, threshold: int = LARGE_COST
) -> StreamJob:
    """Build a job that maintains a table of large placements, deleting any that a credit takes below the threshold."""
    keys = ["period_month", "customer", "region"]
    placements = (
        with_report_names(fact.filter(is_placement()), "customer", "region")
        .groupBy(*keys)
        .agg(
            measures.row_count(),
            measures.gross_profit("tfa_gp"),
            F.max("txn_date").alias("last_date"),
        )
    )
    table = MonthlyTable(fact.sparkSession, f"{output}/placements", placements.schema)
    is_large = is_large_placement(threshold=threshold)
    return StreamJob(
        placements,
        output,
        lambda batch_df, _: upsert(table, batch_df, keys, is_large),
        table.read,
    )


def followup_job(fact: DataFrame, output: str, followup_days: int = 30) -> StreamJob:
    """Build a job that maintains follow-up order totals per account and placement date, regardless of arrival order.

    A stream-stream join would keep every order line in state indefinitely and pair it with every placement. Instead,
    the only state is a stored table of totals per account and day. Each batch appends partial totals, which are merged
    on read to compute the follow-ups.
    """

    def aggregate_daily(lines: DataFrame) -> DataFrame:
        orders = count_if(is_order()).alias("orders")
        revenue = amount_sum(SALES, is_order()).alias("revenue")
        return account_days(lines, is_order(), orders, revenue)

    daily_table = StoredTable(
        fact.sparkSession,
        f"{output}/account-days",
        aggregate_daily(fact).schema,
        partition_by_month_of_date("txn_date"),
    )

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        by_day = partial_totals.groupBy("parentname", "txn_date")
        return by_day.agg(
            bool_or("placed").alias("placed"),
            *measures.sum_columns("orders", "revenue"),
        ).to(daily_table.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_table.append_once(batch_df, batch_id)
        daily_table.compact(condense=merge_totals)

    return StreamJob(
        fact,
        output,
        process_batch,
        lambda: _compute_followup_orders(
            merge_totals(daily_table.read()), followup_days
        ),
        reduce=aggregate_daily,
    )


def _compute_followup_orders(daily_df: DataFrame, followup_days: int) -> DataFrame:
    followup_window = (
        Window.partitionBy("parentname")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(1, followup_days)
    )
    followup_df = daily_df.withColumns(
        {
            "order_rows": sum_over_days("orders", 1, followup_days),
            "order_revenue": sum_over_days("revenue", 1, followup_days),
            "first_order_on": F.min(when(col("orders") > 0, col("txn_date"))).over(
                followup_window
            ),
        }
    )
    return followup_df.filter("placed").select(
        "parentname",
        col("txn_date").alias("placed_on"),
        "order_rows",
        "order_revenue",
        "first_order_on",
    )
