"""Approximate aggregations using mergeable sketches. Only bounded-size sketches are shuffled, never raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from marginscope.functions import measures
from marginscope.functions.arithmetic import raw_pct
from marginscope.functions.months import month_number, format_month
from marginscope.functions.scopes import all_not_null, is_core, is_order
from marginscope.operators.filters import calendar_months
from marginscope.operators.shaping import with_empty_cell, with_report_names
from marginscope.sources import MonthlyTable
from marginscope.sources.schemas import TEXT, build_schema
from marginscope.sources.scratch import stage

# HyperLogLog with 2**14 registers: at most about 8 KB per sketch, and a standard error of 0.8 percent.
HLL_BITS = 14

BUYER_SKETCHES_SCHEMA = build_schema(
    master2=TEXT, period_month=TEXT, buyers=BinaryType()
)

# Per-task frequent-item sketches are first merged into this many groups, so that no task receives all of them.
_MERGE_GROUPS = 256


def estimate_active_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct accounts and products in core sales by month and region, by month, and overall."""
    sketches = (
        with_report_names(fact.filter(is_core()), "region")
        .groupBy("period_month", "region")
        .agg(
            measures.row_count(),
            _distinct_sketch("parentname").alias("accounts"),
            _distinct_sketch("item_sn2").alias("items"),
        )
    )
    grain = when(grouping("period_month") == 1, "ALL").when(
        grouping("region") == 1, "MONTH"
    )
    totals = (
        with_empty_cell(sketches)
        .rollup("period_month", "region")
        .agg(
            grain.otherwise("MONTH_REGION").alias("grain"),
            F.sum("row_count").alias("row_count"),
            _merged_estimate(col("accounts")).alias("customer_count"),
            _merged_estimate(col("items")).alias("distinct_products"),
        )
        .filter("row_count > 0 OR grain = 'ALL'")
    )
    return totals.select(
        "grain",
        "period_month",
        "region",
        "row_count",
        "customer_count",
        "distinct_products",
    )


def store_buyer_sketches(fact: DataFrame, sketch_table: MonthlyTable) -> None:
    """Write one HLL sketch of buyers per item group and month.

    ``fact`` must contain complete months: their partitions are overwritten, and other partitions are left unchanged.
    """
    sketches = (
        fact.filter(is_order() & all_not_null("parentname"))
        .groupBy("master2", "period_month")
        .agg(_distinct_sketch("parentname").alias("buyers"))
        .transform(calendar_months)
    )
    sketches = stage(sketches, "buyer-sketches")
    sketch_table.replace(sketch_table.partitions_of(sketches), sketches)


def trailing_buyers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate monthly and trailing-window distinct buyers per item group, using only the stored sketches."""
    is_current_month = col("age") == 0
    estimates = (
        sketches.withColumn("age", explode(lit(list(range(months)))))
        .groupBy("master2", (month_number() + col("age")).alias("month"))
        .agg(
            bool_or(is_current_month).alias("sold"),
            measures.row_count("months_with_sales"),
            _merged_estimate(when(is_current_month, col("buyers"))).alias(
                "month_buyers"
            ),
            _merged_estimate(col("buyers")).alias("trailing_buyers"),
        )
    )
    return estimates.filter("sold").select(
        "master2",
        format_month("month").alias("period_month"),
        "months_with_sales",
        "month_buyers",
        "trailing_buyers",
    )


def line_margin_quantiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of line-level margin per month and channel."""
    percentiles = (5, 50, 95)
    margin = raw_pct(expr(measures.GP), "sales_amt")
    quantiles = percentile_approx(
        margin, [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    aggregated = (
        with_report_names(fact.filter(is_order() & all_not_null("cogs_amt")), "channel")
        .groupBy("period_month", "channel")
        .agg(measures.row_count(), quantiles.alias("quantiles"))
    )
    percentile_cols = {
        f"p{p:02d}": col("quantiles")[index] for index, p in enumerate(percentiles)
    }
    return aggregated.withColumns(percentile_cols).drop("quantiles")


def find_frequent_items(
    fact: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find items that appear on at least ``share`` of all order lines, in a single pass with bounded memory.

    The result includes every such item and none below ``share - error``. The count error is at most ``error`` times
    the total line count. These bounds are deterministic and hold for any input order.
    """
    if not 0 < error < share:
        raise ValueError("error must be above 0 and below share")
    # A frequent-items sketch tracking n items has an error below 3 / n of the total; size it for error / 2.
    max_items_tracked = math.ceil(6 / error)
    top_k = min(max_items_tracked, math.ceil(1 / (share - error)))
    partial_sketches = (
        fact.filter(is_order() & all_not_null("item_sn2"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            measures.row_count(),
            expr(f"approx_top_k_accumulate(item_sn2, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch, which Spark cannot serialise.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("items"),
    )
    candidates = merged.select(
        inline("items").alias("item_sn2", "estimated_rows"), "total_rows"
    )
    return candidates.filter(
        col("estimated_rows") >= col("total_rows") * (share - error / 2)
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), HLL_BITS)


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, True))
