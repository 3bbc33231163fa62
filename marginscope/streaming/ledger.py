"""Streaming jobs over the ledger change feed, which delivers duplicate and out-of-order messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from marginscope.operators.filters import build_id_range_filter
from marginscope.operators.joins import lookup_join
from marginscope.operators.upserts import insert_if_absent
from marginscope.sources import StoredTable
from marginscope.sources.ledger import (
    is_upsert,
    current_lines,
    latest_changes,
    with_unit_price,
)
from marginscope.sources.schemas import create_empty_df
from marginscope.sources.scratch import staged_briefly
from marginscope.sources.stored import partition_by_id_range
from marginscope.streaming.job import StreamJob


def current_lines_job(changes: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the table of current ledger lines.

    Uses merge-on-read: each batch appends only its own latest changes, and reads select the latest change per line.
    Superseded changes are removed during compaction. Deletes are retained as tombstones and filtered out on read, so
    an older change that arrives late cannot restore a deleted line.
    """
    table = StoredTable(
        changes.sparkSession,
        f"{output}/lines",
        changes.schema,
        partition_by_id_range("line_id"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(batch_df, batch_id)
        table.compact(condense=latest_changes)

    return StreamJob(
        changes,
        output,
        process_batch,
        lambda: current_lines(table.read()),
        reduce=latest_changes,
    )


def discount_alerts_job(
    changes: DataFrame,
    prices: DataFrame,
    accounts: DataFrame,
    output: str,
    floor_pct: int = 75,
) -> StreamJob:
    """Build a job that appends one alert per entry priced below ``floor_pct`` percent of the suggested price.

    Uses the price effective on the transaction date. Lines under an agreement are exempt, and a later correction does
    not retract an alert.
    """
    sales = changes.filter(
        is_upsert() & expr("agreement_id IS NULL AND sales_amt > 0 AND sales_qty > 0")
    ).select(
        "change_id",
        "line_id",
        "product_id",
        "account_id",
        "txn_date",
        "sales_amt",
        "sales_qty",
    )

    def build_alerts(entries: DataFrame) -> DataFrame:
        suggested_amt = expr("sales_qty * unit_price")
        batch_prices = prices.join(
            entries.select("product_id").distinct(), "product_id", "left_semi"
        )
        underpriced = with_unit_price(entries, batch_prices).filter(
            col("sales_amt") * 100 < suggested_amt * floor_pct
        )
        return lookup_join(
            underpriced, accounts.select("account_id", "account_name"), ["account_id"]
        ).select(
            "change_id",
            "line_id",
            "product_id",
            "account_name",
            "sales_amt",
            "unit_price",
            (suggested_amt - col("sales_amt")).alias("shortfall"),
        )

    spark = changes.sparkSession
    schema = build_alerts(create_empty_df(spark, sales.schema)).schema
    table = StoredTable(
        spark, f"{output}/alerts", schema, partition_by_id_range("change_id")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staged_briefly(build_alerts(batch_df), "alerts") as alerts:
            insert_if_absent(
                table, alerts, ["change_id"], build_id_range_filter(alerts, "change_id")
            )

    return StreamJob(
        sales,
        output,
        process_batch,
        table.read,
        reduce=lambda batch_df: batch_df.distinct(),
    )
