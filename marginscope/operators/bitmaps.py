"""Exact, mergeable distinct counts using sparse bitmaps stored in plain columns.

Values are dictionary-encoded as integer ids. A bitmap has one row per 64-bit ``word``, with ``bits`` marking the ids
present. Union is a bitwise OR, which supports partial aggregation. Counts can therefore be rolled up from the finest
grain to any number of coarser ones, and a high-cardinality group is distributed across the cluster by word.

Spark's built-in bitmap aggregates need 4 KiB per group and a sort, which is too expensive for many small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.scopes import all_not_null
from marginscope.sources.scratch import stage

_ROWS_PER_TASK = 2**21


def with_bitmap(
    rows: DataFrame, column: str, cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``word`` and ``bits`` columns encoding each row's value as a singleton bitmap; both are null for null values.

    Values with the same ``cluster_by`` columns and similar frequency get adjacent ids, so words are densely packed.
    """
    cluster_aggs = [F.min(name).alias(name) for name in cluster_by]
    value_counts = (
        rows.filter(all_not_null(column))
        .groupBy(column)
        .agg(*cluster_aggs, count("*").alias("_rows"))
    )
    sorted_values = value_counts.sortWithinPartitions(*cluster_by, "_rows", column)
    value_ids = stage(
        sorted_values.select(column, monotonically_increasing_id().alias("_number")),
        "numbers",
    )
    return (
        rows.join(value_ids, column, "left")
        .withColumns(singleton_bitmap("_number"))
        .drop("_number")
    )


def repartition_by_word(bitmaps: DataFrame, expanded_row_count: int) -> DataFrame:
    """Repartition by ``word`` so that downstream aggregations whose keys include it avoid a shuffle.

    Spark sizes tasks by their input, ignoring the row expansion needed for coarser groups. Deriving the partition
    count from ``expanded_row_count`` keeps memory per task constant as the table grows.
    """
    num_partitions = max(
        bitmaps.sparkSession.sparkContext.defaultParallelism,
        expanded_row_count // _ROWS_PER_TASK + 1,
    )
    return bitmaps.repartition(num_partitions, "word")


def singleton_bitmap(number: str) -> dict[str, Column]:
    """Return the ``word`` and ``bits`` expressions for a bitmap containing only the id in column ``number``."""
    return {
        "word": shiftright(number, 6),
        "bits": expr(f"shiftleft(1L, int({number} & 63))"),
    }


def members(bits: str = "bits") -> Column:
    """Explode a bitmap ``word`` into one row per id it contains. ``bits`` may be any SQL expression."""
    return expr(
        f"explode(filter(sequence(64 * word, 64 * word + 63), n -> bit_get({bits}, int(n & 63)) = 1))"
    )


def bitmap_union() -> Column:
    """Return an aggregate that unions bitmaps. The grouping keys must include ``word``."""
    return bit_or("bits").alias("bits")


def cardinality(name: str, bits: str = "bits") -> Column:
    """Return an aggregate that counts set bits, assuming one row per ``word``. ``bits`` may be any SQL expression."""
    return or_zero(F.sum(bit_count(expr(bits)))).alias(name)
