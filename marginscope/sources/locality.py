"""Identify rows that can be written to monthly partitions without a shuffle.

Files in ingestion order mostly contain one month each, and files of a stored table contain exactly one. Each task can
write its dominant month directly, so only the remaining rows need a shuffle. This adds at most one file per task. It
does not increase the peak sort size either, since a shuffle cannot split one task's output for a single month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    rank,
    spark_partition_id,
    when,
    xxhash64,
)

from marginscope.sources.scratch import stage_with_metrics

# Flag column for rows that are written to a monthly table directly by the task that read them.
IN_PLACE = "_in_place"

# The remaining rows need a second scan, which is only worthwhile if at least this fraction of rows skips the shuffle.
_MIN_IN_PLACE_FRACTION = 0.25

# Each row range is three longs, so the broadcast is at most 6 MiB.
_MAX_BROADCAST_ROW_RANGES = 2**18


def mark_in_place(rows: DataFrame) -> DataFrame:
    """Flag the rows in each task's most frequent ``period_month`` as ``IN_PLACE``. Requires a scan of that column.

    No rows are flagged unless the input is a direct Parquet scan and enough rows qualify. Rows are identified by file
    and row index, so the flags stay valid even if a later scan splits the files across tasks differently.
    """
    if not _is_parquet_scan(rows):
        return rows.withColumn(IN_PLACE, lit(False))
    metadata = rows.metadataColumn("_metadata")
    indexed_df = rows.withColumns(
        {
            "_file_month": xxhash64(metadata.file_path, "period_month"),
            "_row": metadata.row_index,
        }
    )
    ranges_df, metrics = stage_with_metrics(
        _get_month_row_ranges(indexed_df),
        "month-stretches",
        main=count_if("is_main"),
        share=F.sum(when(col("is_main"), col("rows"))) / F.sum("rows"),
    )
    if (
        not 0 < metrics["main"] <= _MAX_BROADCAST_ROW_RANGES
        or metrics["share"] < _MIN_IN_PLACE_FRACTION
    ):
        return rows.withColumn(IN_PLACE, lit(False))
    dominant_ranges_df = broadcast(
        ranges_df.filter("is_main").select("file_month", "first", "last")
    )
    file_month = col("_file_month").outer()
    row_index = col("_row").outer()
    in_range = (col("file_month") == file_month) & row_index.between(
        col("first"), col("last")
    )
    return indexed_df.withColumn(
        IN_PLACE, dominant_ranges_df.filter(in_range).exists()
    ).drop("_file_month", "_row")


def _get_month_row_ranges(indexed_df: DataFrame) -> DataFrame:
    """Return the row index range per task, file and month, with ``is_main`` marking each task's dominant month."""
    group_keys = (
        spark_partition_id().alias("task"),
        "period_month",
        col("_file_month").alias("file_month"),
    )
    ranges_df = indexed_df.groupBy(*group_keys).agg(
        F.min("_row").alias("first"),
        F.max("_row").alias("last"),
        count("*").alias("rows"),
    )
    with_counts_df = ranges_df.withColumn(
        "month_rows", F.sum("rows").over(Window.partitionBy("task", "period_month"))
    )
    rank_window = Window.partitionBy("task").orderBy(desc("month_rows"), "period_month")
    return with_counts_df.withColumn("is_main", rank().over(rank_window) == 1)


def _is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the logical plan is a Parquet scan with only deterministic filters and projections."""
    node = rows._jdf.queryExecution().withCachedData()
    while node.nodeName() in ("Project", "Filter") and node.deterministic():
        node = node.child()
    return (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
