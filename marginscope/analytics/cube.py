"""Margins and exact account counts for every combination of month, channel, region and item group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, grouping_id, lit

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, raw_pct
from marginscope.functions.measures import GP, SALES, amount_sum
from marginscope.functions.scopes import all_not_null, is_core
from marginscope.operators import bitmaps
from marginscope.operators.shaping import union_all, with_empty_cell, with_report_names
from marginscope.sources.scratch import stage_with_metrics

DIMENSIONS = ("period_month", "channel", "region", "master2")

_MEASURE_COLUMNS = ("row_count", "revenue", "gp", "core_revenue", "core_gp")
_GRAND_TOTAL_GROUPING_ID = 2 ** len(DIMENSIONS) - 1
_GROUP_KEYS = ("rolled_up", *DIMENSIONS)


def margin_cube(fact: DataFrame) -> DataFrame:
    """Build the margin cube, with one row per group for every subset of the dimensions.

    ``rolled_up`` is the grouping id, a bitmask (8, 4, 2, 1) of the rolled-up dimensions that distinguishes totals from
    stored nulls. The lines are scanned and aggregated once, by account and cell, and only the accounts are sorted.
    """
    account_cells = (
        with_report_names(fact, "channel", "region")
        .groupBy("parentname", *DIMENSIONS)
        .agg(
            measures.row_count(),
            measures.revenue(),
            measures.gross_profit(),
            amount_sum(SALES, is_core()).alias("core_revenue"),
            amount_sum(GP, is_core()).alias("core_gp"),
        )
    )
    account_cells, metrics = stage_with_metrics(
        account_cells, "account-cells", rows=count("*")
    )
    totals = (
        with_empty_cell(
            account_cells.groupBy(*DIMENSIONS).agg(
                *measures.sum_columns(*_MEASURE_COLUMNS)
            )
        )
        .cube(*DIMENSIONS)
        .agg(grouping_id().alias("rolled_up"), *measures.sum_columns(*_MEASURE_COLUMNS))
        .filter((col("row_count") > 0) | (col("rolled_up") == _GRAND_TOTAL_GROUPING_ID))
    )
    counts = _account_counts(account_cells, metrics["rows"])
    cube = (
        union_all([totals, counts])
        .groupBy(*_GROUP_KEYS)
        .agg(*measures.sum_columns(*_MEASURE_COLUMNS, "accounts"))
    )
    return cube.select(
        *_GROUP_KEYS,
        "row_count",
        "revenue",
        "gp",
        raw_pct("gp", "revenue").alias("blended_margin_pct"),
        raw_pct("core_gp", "core_revenue").alias("core_margin_pct"),
        or_zero("accounts").alias("customer_count"),
    )


def _account_counts(account_cells: DataFrame, rows: int) -> DataFrame:
    """Count distinct ``accounts`` per group by building one bitmap per cell and merging it into each of its groups."""
    accounts = account_cells.filter(all_not_null("parentname")).select(
        "parentname", *DIMENSIONS
    )
    grouping_ids = list(range(_GRAND_TOTAL_GROUPING_ID + 1))
    account_bits = bitmaps.repartition_by_word(
        bitmaps.with_bitmap(accounts, "parentname", ["channel", "region"]),
        rows * len(grouping_ids),
    )
    cell_bitmaps = account_bits.groupBy("word", *DIMENSIONS).agg(bitmaps.bitmap_union())
    # Expand manually: with grouping sets, Spark would lose the partitioning by word and shuffle all expanded rows.
    masked_dims = {
        name: expr(f"if(rolled_up & {2**bit} = 0, {name}, NULL)")
        for bit, name in enumerate(DIMENSIONS[::-1])
    }
    expanded = cell_bitmaps.withColumn(
        "rolled_up", explode(lit(grouping_ids).cast("array<bigint>"))
    ).withColumns(masked_dims)
    group_bitmaps = expanded.groupBy("word", *_GROUP_KEYS).agg(bitmaps.bitmap_union())
    return group_bitmaps.groupBy(*_GROUP_KEYS).agg(bitmaps.cardinality("accounts"))
