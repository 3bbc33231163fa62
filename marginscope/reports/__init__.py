"""The thirteen margin reports and their underlying views. Each takes DataFrames and returns a lazy DataFrame."""

from marginscope.reports.bridge import bridge_channel_effects, margin_bridge
from marginscope.reports.customers import account_history, top_customers
from marginscope.reports.margin import margin_history, margin_summary
from marginscope.reports.periods import ReportPeriods
from marginscope.reports.products import product_performance
from marginscope.reports.realization import price_realization
from marginscope.reports.registry import REPORT_NAMES, ReportArguments, run_report
from marginscope.reports.segments import (
    channel_performance,
    regional_performance,
    subgroup_performance,
)
from marginscope.reports.tfa import tfa_analysis, tfa_conversion_status

__all__ = [
    "REPORT_NAMES",
    "ReportArguments",
    "ReportPeriods",
    "account_history",
    "bridge_channel_effects",
    "channel_performance",
    "margin_bridge",
    "margin_history",
    "margin_summary",
    "price_realization",
    "product_performance",
    "regional_performance",
    "run_report",
    "subgroup_performance",
    "tfa_analysis",
    "tfa_conversion_status",
    "top_customers",
]
