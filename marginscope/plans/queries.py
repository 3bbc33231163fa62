"""Saved queries that run a batch job and read its output. ``output`` defaults to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from marginscope import cli
from marginscope.functions import measures
from marginscope.functions.scopes import is_goods
from marginscope.plans import (
    fact_build,
    line_history,
    maintenance,
    month_close,
    nightly,
    requests,
    spellings,
)
from marginscope.plans.extract_load import ExtractStore
from marginscope.reports import ReportArguments, run_report
from marginscope.saved import AS_OF_DATE, read_fact, resolve_output_path, saved_query
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.json_records import read_json_records, write_json_records
from marginscope.sources.schemas import ID, TEXT, build_schema

RECENT_LARGE_LINES_BY_ITEM = """
    SELECT period_month, item_sn2, count(*) AS row_count, sum(sales_amt) AS revenue, sum(sales_amt - cogs_amt) AS gp
    FROM margin_fact
    WHERE period_month >= date_format(add_months(:today, -:months), 'yyyy-MM') AND sales_amt >= :least_amount
      AND is_tfa = :under_agreement AND contains(item_sn2, :code) AND (:region IS NULL OR price_branch_region = :region)
    GROUP BY period_month, item_sn2
    ORDER BY revenue DESC, period_month, item_sn2
    LIMIT :row_limit
"""


@saved_query
def materialize_fact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the margin fact table from the ledger and master data."""
    table = MonthlyTable(spark, resolve_output_path(spark, output, "margin-table"))
    fact_build.materialize(Tables(spark, folder), table)
    return table.read().drop("loaded_at")


@saved_query
def merge_fact_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge ledger changes into the stored fact table, initializing it from the input on the first run."""
    tables = Tables(spark, folder)
    return maintenance.merge_changes(tables, _store_fact(tables, output))


@saved_query
def changed_line_lookup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the stored fact rows that merging the ledger changes would replace."""
    tables = Tables(spark, folder)
    return maintenance.find_lines(_store_fact(tables, output), tables.changes)


@saved_query
def stored_regional_performance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the regional report in a single scan of the stored fact table, using its selling-day metadata."""
    tables = Tables(
        spark, folder, margin_fact=_store_fact(Tables(spark, folder), output).path
    )
    return run_report("regional_performance", tables)


@saved_query
def stored_top_customers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the top customers for a region and channel, using the stored fact table's spelling metadata to filter."""
    tables = Tables(
        spark, folder, margin_fact=_store_fact(Tables(spark, folder), output).path
    )
    arguments = ReportArguments(
        period_month="2026-01", region="lakes", channel="industrial", limit=100
    )
    return run_report("top_customers", tables, arguments)


def _store_fact(tables: Tables, output: str | None) -> MonthlyTable:
    table = MonthlyTable(
        tables.spark, resolve_output_path(tables.spark, output, "margin-table")
    )
    if not table.version:
        table.overwrite(tables.fact)
    return table


@saved_query
def standardize_fact_spellings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the fact table with standardized names and months, and return the changed values."""
    table = MonthlyTable(spark, resolve_output_path(spark, output, "margin-table"))
    return spellings.standardize_spellings(read_fact(spark, folder), table)


@saved_query
def remove_repeated_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated fact table and summarize the rows and revenue removed."""
    table = MonthlyTable(spark, resolve_output_path(spark, output, "margin-table"))
    return maintenance.remove_repeats(read_fact(spark, folder), table)


@saved_query
def load_fact_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load the JSON extract and return each record with its load status."""
    store = ExtractStore(spark, resolve_output_path(spark, output, "extract"))
    store.load(Tables(spark, folder).extract)
    return store.records().select(
        "record_id",
        "status",
        "period_month",
        "txn_date",
        "parentname",
        "item_sn2",
        "sales_amt",
        "cogs_amt",
        "sales_qty",
        "is_tfa",
        "is_service",
        "is_period_crossover",
    )


@saved_query
def nightly_report_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the nightly report bundle and return its manifest."""
    return nightly.run_nightly(
        spark, folder, resolve_output_path(spark, output, "nightly"), AS_OF_DATE
    )


@saved_query
def answer_report_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all report requests and return the request log."""
    return requests.process_requests(
        Tables(spark, folder), resolve_output_path(spark, output, "answers"), AS_OF_DATE
    )


@saved_query
def report_json_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export monthly purchases per account as JSON records and read them back as a downstream consumer would."""
    report = (
        read_fact(spark, folder)
        .filter(is_goods())
        .groupBy("period_month", "parentname")
        .agg(
            measures.row_count(),
            measures.revenue(),
            measures.gross_profit(),
            F.max("txn_date").alias("last_sale"),
        )
    )
    path = resolve_output_path(spark, output, "export")
    write_json_records(report, path)
    return read_json_records(spark, path, report.schema)


@saved_query
def month_close_run(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the February 2026 month-end close and return the margin summary published after each stage."""
    output = resolve_output_path(spark, output, "month-close")
    summaries = month_close.close_month(
        Tables(spark, folder), output, "2026-03", "2026-02"
    )
    return summaries.drop("revenue_per_day", "gp_per_day", "core_gp_per_day")


@saved_query
def ledger_line_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the ledger audit trail and return the revenue and GP impact of each change."""
    history = line_history.store_line_history(
        Tables(spark, folder), resolve_output_path(spark, output, "audit-trail")
    )
    impact_columns = ("action", "revenue_change", "gp_change")
    return history.select(
        "change_id", "line_id", "version", "valid_from", "valid_to", *impact_columns
    )


@saved_query
def command_line_sql(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run a SQL statement with typed parameters through the CLI and read back its JSON result."""
    bindings = (
        f"today:date={AS_OF_DATE}",
        "months:integer=6",
        "least_amount:decimal=99.50",
        "under_agreement:boolean=false",
        "code:text=04",
        "region:null",
        "row_limit:integer=50",
    )
    path = resolve_output_path(spark, output, "answer")
    options = [
        "--input",
        folder,
        "--save",
        path,
        *(f"--value={binding}" for binding in bindings),
    ]
    cli.execute(["sql", RECENT_LARGE_LINES_BY_ITEM, *options], spark)

    money_type = DecimalType(38, 2)
    schema = build_schema(
        period_month=TEXT,
        item_sn2=TEXT,
        row_count=ID,
        revenue=money_type,
        gp=money_type,
    )
    return read_json_records(spark, path, schema).select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )
