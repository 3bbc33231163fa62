"""Streaming revenue and margin aggregations over margin fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    isnull,
    lit,
    xxhash64,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import raw_pct
from marginscope.functions.scopes import all_not_null, is_core
from marginscope.operators.shaping import with_report_names
from marginscope.operators.upserts import insert_if_absent, upsert
from marginscope.reports.margin import monthly_margin
from marginscope.sources import StoredTable
from marginscope.sources.stored import partition_by_month_of_date, unpartitioned
from marginscope.streaming.job import StreamJob


def monthly_margin_job(fact: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains blended margin, core margin and TFA drag per month."""
    monthly_df = monthly_margin(fact).drop("cogs")
    table = StoredTable(
        fact.sparkSession, f"{output}/months", monthly_df.schema, unpartitioned()
    )
    return StreamJob(
        monthly_df,
        output,
        lambda batch_df, _: upsert(table, batch_df, ["period_month"]),
        table.read,
    )


def rolling_channel_margin_job(
    fact: DataFrame, output: str, window_days: int = 7
) -> StreamJob:
    """Build a job that maintains core margin per channel over windows that slide by one calendar day.

    Each line is aggregated into its day once, and the windows are computed from the small set of daily totals. Windows
    use dates rather than timestamps, so time zones and daylight saving changes cannot shift a line between them.
    """
    totals = (
        with_report_names(fact.filter(is_core() & all_not_null("txn_date")), "channel")
        .groupBy("txn_date", "channel")
        .agg(measures.row_count(), measures.revenue(), measures.gross_profit())
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.withColumn(
                "first_day",
                explode(array(*(date_sub("txn_date", n) for n in range(window_days)))),
            )
            .groupBy(
                "first_day",
                date_add("first_day", window_days - 1).alias("last_day"),
                "channel",
            )
            .agg(*measures.sum_columns("row_count", "revenue", "gp"))
            .withColumn("margin_pct", raw_pct("gp", "revenue"))
        )

    spark = fact.sparkSession
    daily_table = StoredTable(spark, f"{output}/days", totals.schema, unpartitioned())
    window_table = StoredTable(
        spark,
        f"{output}/windows",
        aggregate_windows(daily_table.read(())).schema,
        unpartitioned(),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(daily_table, batch_df, ["txn_date", "channel"])
        window_table.overwrite(aggregate_windows(daily_table.read()))

    return StreamJob(totals, output, process_batch, window_table.read)


def daily_sales_job(fact: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains daily revenue and GP per region.

    Rows that differ only in ``loaded_at`` are deduplicated across all batches. A digest of each distinct row is stored,
    clustered by date, and a batch looks up and re-aggregates only its own dates. Duplicates within a batch are removed
    before the shuffle.
    """
    # The hash skips nulls, so include a null flag for each column. Two hashes with different seeds give 128 bits.
    hash_inputs = [
        expr
        for name in fact.columns
        if name != "loaded_at"
        for expr in (col(name), isnull(name))
    ]
    lines = fact.filter(all_not_null("txn_date")).select(
        "line_id",
        *(xxhash64(lit(seed), *hash_inputs).alias(f"digest_{seed}") for seed in (1, 2)),
        "txn_date",
        col("price_branch_region").alias("region"),
        "sales_amt",
        "cogs_amt",
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy("txn_date", "region").agg(
            measures.row_count("line_count"),
            measures.revenue(),
            measures.gross_profit(),
        )

    spark = fact.sparkSession
    dedup_table = StoredTable(
        spark,
        f"{output}/lines",
        lines.schema,
        partition_by_month_of_date("txn_date"),
        cluster_by=["txn_date"],
    )
    daily_table = StoredTable(
        spark,
        f"{output}/days",
        aggregate_daily(lines).schema,
        partition_by_month_of_date("txn_date"),
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # The number of distinct dates is bounded, so they are safe to collect to the driver.
        batch_dates = [
            f"DATE '{row[0]}'"
            for row in batch_df.selectExpr("string(txn_date)").distinct().collect()
        ]
        date_filter = F.expr(f"txn_date IN ({', '.join(batch_dates) or 'NULL'})")
        if months := insert_if_absent(
            dedup_table, batch_df, ["line_id", "digest_1", "digest_2"], date_filter
        ):
            unchanged_df = daily_table.read(months).filter(~date_filter)
            daily_table.replace(
                months,
                unchanged_df.unionByName(
                    aggregate_daily(dedup_table.read(months).filter(date_filter))
                ),
            )

    return StreamJob(
        lines,
        output,
        process_batch,
        daily_table.read,
        reduce=lambda batch_df: batch_df.distinct(),
    )
