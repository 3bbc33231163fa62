"""Resolve duplicate and out-of-order events in the ledger's CDC feed, and look up suggested prices for its lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by

from marginscope.operators.joins import asof_join, latest_per_key


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest committed change per line, including deletes. Arrival order and timestamps are ignored."""
    return latest_per_key(changes, ["line_id"], ["change_id"])


def is_upsert() -> Column:
    """Return a predicate for inserts and updates. Both carry the full row, whereas deletes carry no row data."""
    return col("change_type") != "D"


def current_lines(changes: DataFrame) -> DataFrame:
    return latest_changes(changes).filter(is_upsert())


def with_unit_price(lines_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Add the ``unit_price`` effective on each line's ``txn_date``, breaking ties by the highest ``price_id``."""
    daily_prices_df = prices_df.groupBy("product_id", "effective_from").agg(
        max_by("unit_price", "price_id").alias("unit_price")
    )
    return asof_join(
        lines_df,
        daily_prices_df,
        ["product_id"],
        day="txn_date",
        since="effective_from",
    )
