"""Nightly job that publishes the period reports as one bundle per run date.

::

    <output_dir>/run_date=2026-03-10/_settings.json    snapshot of the control settings at the start of the run
    <output_dir>/run_date=2026-03-10/<report>/         JSON records; renamed into place only once complete
    <output_dir>/run_date=2026-03-10/manifest/         written last; signals completion to recipients
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, create_map, explode, lit

from marginscope.plans.concurrency import run_concurrently
from marginscope.reports.periods import ReportPeriods, read_control_settings
from marginscope.reports.registry import PERIOD_REPORTS
from marginscope.sources import Tables
from marginscope.sources.files import SharedPath
from marginscope.sources.json_records import (
    publish_json_records,
    read_json_lines,
    read_json_records,
)
from marginscope.sources.schemas import DAY, ID, TEXT, create_empty_df, build_schema

MANIFEST_SCHEMA = build_schema(
    report_name=TEXT,
    run_date=DAY,
    current_period=TEXT,
    comparison_period=TEXT,
    report_recipients=TEXT,
    source_rows=ID,
    row_count=ID,
)

_RUN_SETTINGS = ("current_period", "comparison_period", "report_recipients")
_SATURDAY = 5


def is_due(settings: Row | None, run_date: date) -> bool:
    """Return whether the job should run: it must be active, and weekend runs require ``send_on_weekends``."""
    return bool(
        settings
        and settings.is_active
        and (run_date.weekday() < _SATURDAY or settings.send_on_weekends)
    )


def run_nightly(
    spark: SparkSession, source: str | Tables, output_dir: str, run_date: date
) -> DataFrame:
    """Publish the bundle for ``run_date`` and return its manifest, which is empty if no run is due. No email is sent.

    A rerun builds only the missing outputs and reuses the first attempt's periods, so all reports in a bundle share
    the same settings.
    """
    tables = source if isinstance(source, Tables) else Tables(spark, source)
    control = read_control_settings(tables.control)
    if not is_due(control, run_date):
        return create_empty_df(spark, MANIFEST_SCHEMA)

    fact = tables.fact
    bundle_dir = SharedPath(spark, output_dir) / f"run_date={run_date.isoformat()}"
    if not (bundle_dir / "_settings.json").exists():
        (bundle_dir / "_settings.json").create_json(
            {name: control[name] for name in _RUN_SETTINGS}
        )
    if not (bundle_dir / "manifest").exists():
        _complete_bundle(bundle_dir, fact, tables.selling_days(), run_date)
    manifest = read_json_records(spark, str(bundle_dir / "manifest"), MANIFEST_SCHEMA)
    return manifest.withColumn("run_date", col("run_date").cast(DAY)).select(
        *MANIFEST_SCHEMA.names
    )


def _complete_bundle(
    bundle_dir: SharedPath,
    fact: DataFrame,
    recorded_days: dict[str, int],
    run_date: date,
) -> None:
    spark = fact.sparkSession
    settings = (bundle_dir / "_settings.json").read_json()
    periods = ReportPeriods.fixed(
        settings["current_period"], settings["comparison_period"]
    )
    periods = periods.with_days_recorded(fact, recorded_days).with_days_counted(fact)

    def publish_report(name: str) -> int:
        if not (bundle_dir / name).exists():
            publish_json_records(PERIOD_REPORTS[name](fact, periods), bundle_dir, name)
        return read_json_lines(spark, str(bundle_dir / name)).count()

    row_counts = run_concurrently(spark, PERIOD_REPORTS, publish_report)
    row_count_map = create_map(
        *(lit(value) for entry in row_counts.items() for value in entry)
    )
    manifest = (
        fact.filter(periods.in_either())
        .agg(count("*").alias("source_rows"))
        .select(
            explode(row_count_map).alias("report_name", "row_count"),
            lit(run_date.isoformat()).alias("run_date"),
            *(lit(settings[name]).cast(TEXT).alias(name) for name in _RUN_SETTINGS),
            "source_rows",
        )
    )
    publish_json_records(
        manifest.select(*MANIFEST_SCHEMA.names), bundle_dir, "manifest"
    )
