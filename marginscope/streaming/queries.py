"""Saved queries that run a streaming job over all available input and return its output table. Pass the ``output`` of
an earlier run to resume it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginscope.saved import resolve_output_path, saved_query
from marginscope.sources import Tables
from marginscope.streaming.registry import build_job


def _run_catch_up(
    name: str, spark: SparkSession, folder: str, output: str | None
) -> DataFrame:
    return build_job(
        name, Tables(spark, folder), resolve_output_path(spark, output, name)
    ).catch_up()


@saved_query
def stream_monthly_margin(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return blended margin, core margin and TFA drag per month."""
    return _run_catch_up("monthly_margin", spark, folder, output)


@saved_query
def stream_daily_sales_once(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return daily revenue and GP per region, deduplicating reloaded lines."""
    return _run_catch_up("daily_sales", spark, folder, output)


@saved_query
def stream_rolling_channel_margin(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return core margin per channel over sliding seven-day windows."""
    return _run_catch_up("rolling_channel_margin", spark, folder, output)


@saved_query
def stream_large_placement_watch(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return placements that exceed the large-placement threshold net of all credits."""
    return _run_catch_up("large_placements", spark, folder, output)


@saved_query
def stream_placement_followup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize orders in the 30 days after each placement."""
    return _run_catch_up("placement_followup", spark, folder, output)


@saved_query
def stream_line_upserts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the current ledger lines after applying upserts and deletes."""
    lines_df = _run_catch_up("current_lines", spark, folder, output)
    measure_cols = ("sales_amt", "cogs_amt", "sales_qty")
    return lines_df.select(
        "line_id",
        "change_id",
        "period_month",
        "txn_date",
        "account_id",
        "product_id",
        *measure_cols,
    )


@saved_query
def stream_discount_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return ledger entries priced below 75 percent of the suggested price."""
    return _run_catch_up("discount_alerts", spark, folder, output)
