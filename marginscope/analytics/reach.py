"""Exact distinct buyer counts per item group over rolling monthly windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count, explode, expr, lit, when

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.months import format_month
from marginscope.functions.scopes import all_not_null, is_order
from marginscope.operators import bitmaps
from marginscope.operators.filters import calendar_months
from marginscope.sources.scratch import stage_with_metrics


def buyer_reach(fact: DataFrame, window_months: int = 12) -> DataFrame:
    """Count monthly, trailing-window and new buyers for each item group and month with orders.

    A buyer is new if it did not order from the group earlier in the window. Distinct counts are not additive across
    months, so each month's buyers are encoded as a bitmap, and only the bitmaps are replicated across their windows.
    """
    orders = fact.filter(is_order() & all_not_null("parentname"))
    buyers = calendar_months(
        orders.select("master2", "period_month", "parentname").distinct()
    )
    buyers, metrics = stage_with_metrics(buyers, "buyers", rows=count("*"))
    partitioned = bitmaps.repartition_by_word(
        bitmaps.with_bitmap(buyers, "parentname"), metrics["rows"] * window_months
    )
    monthly_bitmaps = partitioned.groupBy("master2", "month", "word").agg(
        bitmaps.bitmap_union()
    )
    current_bits, prior_bits = (
        or_zero(bit_or(when(expr(age_filter), col("bits"))))
        for age_filter in ("age = 0", "age > 0")
    )
    window_bitmaps = (
        monthly_bitmaps.withColumn("age", explode(lit(list(range(window_months)))))
        .groupBy("master2", expr("month + age AS last_month"), "word")
        .agg(current_bits.alias("now"), prior_bits.alias("before"))
    )
    bitmap_exprs = {
        "month_buyers": "now",
        "trailing_buyers": "now | before",
        "new_buyers": "now & ~before",
    }
    counts = window_bitmaps.groupBy("master2", "last_month").agg(
        *(bitmaps.cardinality(*named_expr) for named_expr in bitmap_exprs.items())
    )
    return counts.filter("month_buyers > 0").select(
        "master2", format_month("last_month").alias("period_month"), *bitmap_exprs
    )
