"""Top-N, percentage share, ranking and running total operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    row_number,
    spark_partition_id,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, pct
from marginscope.functions.columns import ranking_order
from marginscope.operators.joins import lookup_join
from marginscope.sources.scratch import stage


def top_by_revenue(groups: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` groups ordered by ``revenue``. Each task keeps a local top N, avoiding a full sort."""
    return groups.orderBy(*ranking_order("revenue", keys)).limit(limit)


def filter_to_top_groups(
    lines: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Filter lines to the top ``limit`` groups by revenue.

    A distinct count shuffles nearly every line. Finding the top groups first, with a plain sum, limits that shuffle to
    their lines.
    """
    top_groups = top_by_revenue(
        lines.groupBy(*keys).agg(measures.revenue()), keys, limit
    )
    return lookup_join(lines, broadcast(top_groups), keys, "left_semi")


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``.

    Below ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit in each input task before the
    shuffle. Larger limits use ``running_totals`` to avoid sorting a whole group in one task.
    """
    if limit < int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = rows.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = rank_all(rows, group_cols, order_by, rank_col)
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def percent_of_group(
    amount_col: str, group_cols: Sequence[str], scale: int = 2
) -> Column:
    """Return each row's percentage of its group total. Intended for aggregated rows, such as channels per month."""
    return pct(
        amount_col,
        f"sum({amount_col}) OVER (PARTITION BY {', '.join(group_cols)})",
        scale,
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<amount>`` and the group total ``total_<amount>`` for each amount.

    A plain window would sort each group in one task. Instead, rows are range-partitioned on the sort order and summed
    per partition. A group that spans several partitions is then offset by the sums of its preceding ones.
    ``order_by`` must be unique within a group, and the amounts must not be null.
    """
    input_cols = rows.columns
    if not group_cols:
        rows = rows.withColumn("_all", lit(0))
        group_cols = ["_all"]
    # Range bounds are sampled, so stage the rows to give both reads below the same partitioning.
    ranged = stage(
        rows.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        ),
        "ranges",
    )

    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        ranged.groupBy(*group_cols, "_range")
        .agg(*measures.sum_columns(*amount_cols))
        .select(
            *group_cols,
            "_range",
            count("*").over(all_ranges).alias("_spanned"),
            *(
                F.sum(name).over(preceding_ranges).alias(f"_before_{name}")
                for name in amount_cols
            ),
            *(
                F.sum(name).over(all_ranges).alias(f"_total_{name}")
                for name in amount_cols
            ),
        )
        .filter("_spanned > 1")
    )

    local_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = ranged.select(
        "*",
        *(
            F.sum(name).over(running_window).alias(f"_so_far_{name}")
            for name in amount_cols
        ),
        *(
            F.sum(name).over(total_window).alias(f"_piece_{name}")
            for name in amount_cols
        ),
    )
    # Only a range's first and last groups can span other ranges, so the broadcast has at most two rows per range.
    return lookup_join(local_sums, broadcast(offsets), [*group_cols, "_range"]).select(
        *input_cols,
        *(
            (or_zero(f"_before_{name}") + col(f"_so_far_{name}")).alias(
                f"running_{name}"
            )
            for name in amount_cols
        ),
        *(
            coalesce(f"_total_{name}", f"_piece_{name}").alias(f"total_{name}")
            for name in amount_cols
        ),
    )


def rank_all(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    amount_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within groups of any size, plus ``running_totals`` for any ``amount_cols``."""
    numbered = running_totals(
        rows.withColumn("_one", lit(1)), group_cols, order_by, ["_one", *amount_cols]
    )
    return numbered.withColumnRenamed("running__one", rank_col).drop(
        "_one", "total__one"
    )
