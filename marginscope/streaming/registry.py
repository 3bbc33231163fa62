"""Registry of streaming jobs, keyed by name."""

from __future__ import annotations

from dataclasses import replace

from marginscope.sources import Tables
from marginscope.streaming import ledger, margins, placements
from marginscope.streaming.job import StreamJob

_FACT_JOB_BUILDERS = {
    "monthly_margin": margins.monthly_margin_job,
    "daily_sales": margins.daily_sales_job,
    "rolling_channel_margin": margins.rolling_channel_margin_job,
    "large_placements": placements.large_placement_job,
    "placement_followup": placements.followup_job,
}

JOB_NAMES = (*_FACT_JOB_BUILDERS, "current_lines", "discount_alerts")


def build_job(name: str, tables: Tables, output_path: str) -> StreamJob:
    """Build the named job, which streams its source table and stores its state and result under ``output_path``."""
    return replace(
        _build_unverified_job(name, tables, output_path), verify=tables.check_arrivals
    )


def _build_unverified_job(name: str, tables: Tables, output_path: str) -> StreamJob:
    if name in _FACT_JOB_BUILDERS:
        return _FACT_JOB_BUILDERS[name](tables.stream("margin_fact"), output_path)
    if name == "current_lines":
        return ledger.current_lines_job(tables.stream("ledger_changes"), output_path)
    if name == "discount_alerts":
        return ledger.discount_alerts_job(
            tables.stream("ledger_changes"), tables.prices, tables.accounts, output_path
        )
    raise ValueError(
        f"unknown streaming job {name!r}; choose one of {', '.join(JOB_NAMES)}"
    )
