"""Command-line interface. Commands that return a result print it as JSON Lines or write it to the --save folder."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from marginscope.analytics.buyer_sets import DIMENSIONS, BuyerSets
from marginscope.plans import (
    fact_build,
    line_history,
    maintenance,
    mirror,
    month_close,
    nightly,
    requests,
    spellings,
)
from marginscope.plans.extract_load import ExtractStore
from marginscope.reports import (
    REPORT_NAMES,
    ReportArguments,
    bindings,
    catalog,
    run_report,
)
from marginscope.saved import get_saved_queries
from marginscope.session import build_session
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.jdbc import read_warehouse_fact
from marginscope.sources.json_records import to_json_lines, write_json_records
from marginscope.sources.schemas import SCHEMAS
from marginscope.sources.slices import SliceOptions
from marginscope.sources.tables import WAREHOUSE_PREFIX
from marginscope.streaming.registry import JOB_NAMES, build_job

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    try:
        execute(argv)
    except (ValueError, AnalysisException) as error:
        print(f"marginscope: {error}", file=sys.stderr)
        return 2
    return 0


def execute(argv: Sequence[str] | None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is given."""
    args = _build_parser().parse_args(argv)
    tables = Tables(
        spark or build_session(args.master), args.input, args.absent, **dict(args.table)
    )
    result_df = args.command(tables, args)
    if result_df is not None and args.save:
        write_json_records(result_df, args.save)
    elif result_df is not None:
        for row in to_json_lines(result_df).toLocalIterator():
            print(row.value)


def report(tables: Tables, args: Arguments) -> DataFrame:
    """Run one of the thirteen reports."""
    report_kwargs = {
        field.name: getattr(args, field.name) for field in fields(ReportArguments)
    }
    return run_report(args.name, tables, ReportArguments(**report_kwargs))


def query(tables: Tables, args: Arguments) -> DataFrame:
    """Run a saved query."""
    if args.table or args.absent:
        raise ValueError("a saved query reads complete tables from --input")
    return get_saved_queries()[args.name](tables.spark, args.input)


def sql(tables: Tables, args: Arguments) -> DataFrame:
    """Run a SQL statement against margin_fact, report_control and the reporting views."""
    params = dict(map(bindings.parse_binding, args.value))
    # Register only the tables and views the statement may reference, so the other inputs need not exist.
    search_text = " ".join([args.statement, *args.value]).lower()
    catalog.register_tables(
        tables,
        [name for name in ("margin_fact", "report_control") if name in search_text],
    )
    if views := [name for name in catalog.VIEWS if name in search_text]:
        catalog.publish_views(tables, views)
    return catalog.run_sql(tables.spark, args.statement, params)


def answer_requests(tables: Tables, args: Arguments) -> DataFrame:
    """Process every request in report_requests."""
    return requests.process_requests(tables, args.output, args.today)


def run_nightly(tables: Tables, args: Arguments) -> DataFrame:
    """Publish the period reports as a dated bundle, if a run is due."""
    return nightly.run_nightly(tables.spark, tables, args.output, args.run_date)


def materialize(tables: Tables, args: Arguments) -> None:
    """Build the stored margin table from the ledger and the master data."""
    fact_build.materialize(tables, MonthlyTable(tables.spark, args.output))


def refresh(tables: Tables, args: Arguments) -> DataFrame:
    """Copy the months with newly loaded rows from margin_fact into the stored margin table."""
    return maintenance.refresh_months(
        tables.fact, MonthlyTable(tables.spark, args.output), args.since
    )


def merge(tables: Tables, args: Arguments) -> DataFrame:
    """Apply ledger_changes to the stored margin table."""
    return maintenance.merge_changes(tables, MonthlyTable(tables.spark, args.output))


def close_month(tables: Tables, args: Arguments) -> DataFrame:
    """Ingest ledger_changes and fact_extract, then advance the report months."""
    return month_close.close_month(tables, args.output, args.current, args.comparison)


def audit_trail(tables: Tables, args: Arguments) -> None:
    """Store every version of every line in ledger_changes, with its effect on revenue and GP."""
    line_history.store_line_history(tables, args.output)


def unused_folders(tables: Tables, args: Arguments) -> None:
    """List the folders of a stored table that no longer contain live data."""
    for folder in MonthlyTable(tables.spark, args.output).unused_folders():
        print(folder)


def remove_repeats(tables: Tables, args: Arguments) -> DataFrame:
    """Deduplicate margin_fact to one row per ledger line and store the result."""
    return maintenance.remove_repeats(
        tables.fact, MonthlyTable(tables.spark, args.output)
    )


def standardize(tables: Tables, args: Arguments) -> DataFrame:
    """Store margin_fact with canonical spellings for month, account, channel, region and ledger category."""
    return spellings.standardize_spellings(
        tables.fact, MonthlyTable(tables.spark, args.output)
    )


def find_lines(tables: Tables, args: Arguments) -> DataFrame:
    """Look up rows in the stored margin table by line ID."""
    line_ids_df = tables.spark.range(1).select(
        explode(lit(args.line_id).cast("array<bigint>")).alias("line_id")
    )
    return maintenance.find_lines(
        MonthlyTable(tables.spark, args.output), line_ids_df
    ).orderBy("line_id", "loaded_at")


def register(tables: Tables, args: Arguments) -> None:
    """Register the stored margin table in the catalog under a name that tracks the latest commit."""
    MonthlyTable(tables.spark, args.output).register(args.name)


def audit_files(tables: Tables, args: Arguments) -> DataFrame:
    """List the files of an input table that do not match its declared schema."""
    return tables.audit_files(args.name).filter("fault IS NOT NULL").orderBy("path")


def index_months(tables: Tables, args: Arguments) -> DataFrame:
    """Index new margin_fact files by month so that reports can skip files they do not need."""
    return tables.index_months().orderBy("period_month")


def sync(tables: Tables, args: Arguments) -> DataFrame:
    """Copy the months in which margin_fact and the stored margin table differ."""
    if (location := tables.location("margin_fact")).startswith(WAREHOUSE_PREFIX):
        source = mirror.WarehouseSource(
            tables.spark, location.removeprefix(WAREHOUSE_PREFIX)
        )
    else:
        source = mirror.FrameSource(tables.fact)
    job = mirror.compare_months if args.dry_run else mirror.sync_months
    return job(source, MonthlyTable(tables.spark, args.output), args.since).orderBy(
        "period_month"
    )


def store_buyers(tables: Tables, args: Arguments) -> None:
    """Store the set of buyers for each month, channel, region and item group."""
    BuyerSets(tables.spark, args.output).update(tables.fact, args.month)


def buyers(tables: Tables, args: Arguments) -> DataFrame:
    """Count the buyers in a month range from the stored buyer sets, or compare them with an earlier range."""
    buyer_sets = BuyerSets(tables.spark, args.output)
    if args.lost_since:
        return buyer_sets.lost(args.lost_since, args.months, args.by)
    return (
        buyer_sets.movement(args.against, args.months, args.by)
        if args.against
        else buyer_sets.count(args.months, args.by)
    )


def import_warehouse(tables: Tables, args: Arguments) -> None:
    """Import the margin table, or selected months of it, from the warehouse at MARGINSCOPE_JDBC_URL."""
    table = MonthlyTable(tables.spark, args.output)
    slice_options = {
        "slices_per_month": args.slices_per_month,
        "max_slice_rows": args.max_slice_rows,
    }
    fact_df = read_warehouse_fact(
        tables.spark, args.source, months=args.month, **slice_options
    )
    table.replace(args.month or table.partitions, fact_df)


def load_extract(tables: Tables, args: Arguments) -> DataFrame:
    """Load fact_extract and count the records by status."""
    store = ExtractStore(tables.spark, args.output)
    store.load(tables.extract)
    return store.records().groupBy("status").count().orderBy("status")


def stream(tables: Tables, args: Arguments) -> DataFrame | None:
    """Run a streaming job until all available input is processed, or keep it running with --every."""
    job = build_job(args.name, tables, args.output)
    if not args.every:
        return job.catch_up()
    job.start(processingTime=args.every).awaitTermination()
    return None


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marginscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    assignment_kwargs = {"type": _parse_assignment, "action": "append", "default": []}

    def add_command(
        name: str, handler: Callable, output_help: str | None = None
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        sub.add_argument(
            "--input",
            help="folder of <table>.parquet, table:<database> or warehouse:[<schema>]",
        )
        sub.add_argument(
            "--table",
            **assignment_kwargs,
            metavar="NAME=LOCATION",
            help="read one table from elsewhere",
        )
        sub.add_argument(
            "--absent",
            nargs="+",
            default=[],
            metavar="COLUMN",
            help="columns that the input lacks",
        )
        sub.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder instead of printing it",
        )
        sub.add_argument("--master", help="Spark master, unless spark-submit sets it")
        if output_help:
            sub.add_argument("--output", required=True, help=output_help)
        return sub

    sub = add_command("report", report)
    sub.add_argument("name", choices=REPORT_NAMES)
    sub.add_argument("--months", type=int)
    sub.add_argument("--limit", type=int)
    sub.add_argument("--today", type=date.fromisoformat)
    for option in (
        "--period-month",
        "--region",
        "--channel",
        "--account-name",
        "--product-search",
    ):
        sub.add_argument(option)

    sub, saved_queries = add_command("query", query), get_saved_queries()
    sub.add_argument("name", choices=saved_queries, metavar="NAME")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "saved queries:\n" + "\n".join(
        f"  {name:32}{func.__doc__}" for name, func in saved_queries.items()
    )

    sub = add_command("sql", sql)
    sub.add_argument("statement")
    value_help = (
        f"bind a :NAME marker; the type is one of {', '.join(bindings.PARAMETER_TYPES)}"
    )
    sub.add_argument(
        "--value",
        action="append",
        default=[],
        metavar="NAME[:TYPE]=VALUE",
        help=value_help,
    )

    add_command("requests", answer_requests, "folder for the answers").add_argument(
        "--today", type=date.fromisoformat
    )
    sub = add_command("nightly", run_nightly, "folder of the dated bundles")
    sub.add_argument("--run-date", type=date.fromisoformat, default=date.today())

    table_help = "folder of the stored margin table"
    add_command("materialize", materialize, table_help)
    sub = add_command("refresh", refresh, table_help)
    sub.add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="time of the last refresh",
    )
    add_command("merge", merge, table_help)
    add_command("remove-repeats", remove_repeats, table_help)
    add_command("standardize", standardize, table_help)
    add_command("find-lines", find_lines, table_help).add_argument(
        "line_id", type=int, nargs="+"
    )
    add_command("register", register, table_help).add_argument(
        "name", metavar="[DATABASE.]NAME"
    )
    add_command("audit-files", audit_files).add_argument("name", choices=SCHEMAS)
    add_command("index-months", index_months)
    sub = add_command("sync", sync, table_help)
    sub.add_argument(
        "--since",
        metavar="yyyy-MM",
        help="leave earlier and malformed months as they are",
    )
    sub.add_argument(
        "--dry-run", action="store_true", help="only show which months differ"
    )
    add_command("unused-folders", unused_folders, "folder of any stored table")
    add_command("audit-trail", audit_trail, "folder of the stored trail")
    sub = add_command("close-month", close_month, "folder of the closed tables")
    for option in ("--current", "--comparison"):
        sub.add_argument(
            option,
            required=True,
            metavar="yyyy-MM",
            help="the report month from now on",
        )
    sub = add_command("import-warehouse", import_warehouse, table_help)
    sub.add_argument("source", help="the table's name in the warehouse")
    sub.add_argument("--month", action="append", help="yyyy-MM; may be repeated")
    sub.add_argument(
        "--slices-per-month",
        type=int,
        default=SliceOptions.slices_per_month,
        help="tasks for each month",
    )
    sub.add_argument(
        "--max-slice-rows",
        type=int,
        default=SliceOptions.max_slice_rows,
        help="beyond this, more tasks",
    )

    buyers_help = "folder of the buyer sets"
    range_kwargs = {"nargs": 2, "metavar": ("FIRST", "LAST")}
    add_command("store-buyers", store_buyers, buyers_help).add_argument(
        "--month", action="append", help="yyyy-MM; may be repeated"
    )
    sub = add_command("buyers", buyers, buyers_help)
    sub.add_argument("--months", **range_kwargs, required=True)
    sub.add_argument("--by", nargs="+", default=[], choices=DIMENSIONS)
    baseline_group = sub.add_mutually_exclusive_group()
    baseline_group.add_argument(
        "--against",
        **range_kwargs,
        help="count the buyers kept, gained and lost since these months",
    )
    baseline_group.add_argument(
        "--lost-since", **range_kwargs, help="name the buyers lost since these months"
    )

    add_command(
        "load-extract", load_extract, "folder of the loaded and the quarantined records"
    )
    sub = add_command("stream", stream, "folder of the job's checkpoint and tables")
    sub.add_argument("name", choices=JOB_NAMES)
    sub.add_argument("--every", metavar="INTERVAL", help="for example '5 minutes'")
    return parser
