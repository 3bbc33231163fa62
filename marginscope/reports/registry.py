"""Single entry point for running any report by name."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marginscope.functions.months import month_cutoff
from marginscope.reports.bridge import margin_bridge
from marginscope.reports.customers import account_history, top_customers
from marginscope.reports.limits import HISTORY_MONTHS
from marginscope.reports.margin import margin_history, margin_summary
from marginscope.reports.periods import ReportPeriods, report_config
from marginscope.reports.products import product_performance
from marginscope.reports.realization import price_realization
from marginscope.reports.segments import (
    channel_performance,
    regional_performance,
    subgroup_performance,
)
from marginscope.reports.tfa import (
    in_analysed_months,
    tfa_analysis,
    tfa_conversion_status,
)
from marginscope.sources import Tables

# Reports that require only the margin table and the two report months.
PERIOD_REPORTS = {
    "margin_summary": margin_summary,
    "channel_performance": channel_performance,
    "subgroup_performance": subgroup_performance,
    "regional_performance": regional_performance,
    "tfa_analysis": tfa_analysis,
    "price_realization": price_realization,
    "margin_bridge": margin_bridge,
    "tfa_conversion_status": tfa_conversion_status,
}

REPORT_NAMES = (
    *PERIOD_REPORTS,
    "margin_history",
    "account_history",
    "top_customers",
    "product_performance",
    "report_config",
)


@dataclass(frozen=True)
class ReportArguments:
    """Arguments for all reports. ``None`` means unset, and each report ignores the arguments it does not use."""

    months: int | None = None
    limit: int | None = None
    period_month: str | None = None
    region: str | None = None
    channel: str | None = None
    account_name: str | None = None
    product_search: str | None = None
    today: date | None = None


def run_report(
    name: str, tables: Tables, args: ReportArguments = ReportArguments()
) -> DataFrame:
    """Run the named report, applying defaults and bounds to its arguments."""
    match name:
        case "report_config":
            return report_config(tables.control)
        case "margin_history":
            return margin_history(
                _read_recent_lines(tables, args), args.months, args.today
            )
        case "account_history":
            return account_history(
                _read_recent_lines(tables, args),
                args.account_name,
                args.months,
                args.today,
            )
        case "top_customers":
            filters = args.period_month, args.region, args.channel
            return top_customers(
                *_read_month_lines(tables, args),
                *filters,
                args.limit,
                tables.spellings(),
            )
        case "product_performance":
            filters = args.product_search, args.period_month
            return product_performance(
                *_read_month_lines(tables, args), *filters, args.limit
            )
        case _ if name in PERIOD_REPORTS:
            periods = ReportPeriods.of(tables)
            month_filter = (
                in_analysed_months(periods)
                if name == "tfa_analysis"
                else periods.in_either()
            )
            extra_args = [args.channel] if name == "subgroup_performance" else []
            return PERIOD_REPORTS[name](
                tables.fact_of(month_filter), periods, *extra_args
            )
    raise ValueError(
        f"unknown report {name!r}; choose one of {', '.join(REPORT_NAMES)}"
    )


def _read_recent_lines(tables: Tables, args: ReportArguments) -> DataFrame:
    return tables.fact_of(
        col("period_month")
        >= month_cutoff(HISTORY_MONTHS.settle(args.months), args.today)
    )


def _read_month_lines(
    tables: Tables, args: ReportArguments
) -> tuple[DataFrame, ReportPeriods | None]:
    """Read one month of fact rows, querying the control table only if no month is specified."""
    if args.period_month:
        return tables.fact_of(col("period_month") == args.period_month), None
    periods = ReportPeriods.from_control(tables.control)
    return tables.fact_of(periods.in_current()), periods
