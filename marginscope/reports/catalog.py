"""Register the margin tables and reporting views as temporary views for SQL users and tools."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marginscope.functions.measures import sum_or_zero
from marginscope.operators.shaping import union_all
from marginscope.reports.bridge import margin_bridge
from marginscope.reports.margin import margin_summary_view
from marginscope.reports.periods import ReportPeriods
from marginscope.reports.realization import price_realization_view
from marginscope.reports.segments import channel_margin_view, regional_margin_view
from marginscope.reports.tfa import tfa_detail_view
from marginscope.sources import Tables

VIEWS = {
    "v_margin_summary": margin_summary_view,
    "v_channel_margin": channel_margin_view,
    "v_regional_margin": regional_margin_view,
    "v_tfa_detail": tfa_detail_view,
    "v_price_realization": price_realization_view,
    "v_margin_bridge": margin_bridge,
}

# Maps each view to the column to sum and the row filter used to reconcile it against the ledger.
_CONTROL_TOTALS = {
    "v_margin_summary": ("blended_revenue", "period_label = 'CURRENT'"),
    "v_channel_margin": ("revenue", "period_label = 'CURRENT'"),
    "v_regional_margin": ("gross_profit", "period_label = 'CURRENT'"),
    "v_tfa_detail": (
        "tfa_gp",
        "period_label = 'CURRENT' AND record_type = 'GL_CATEGORY'",
    ),
    "v_price_realization": (
        "actual_revenue",
        "period_label = 'CURRENT' AND record_type = 'SUMMARY'",
    ),
    "v_margin_bridge": ("bridge_value_pp", "step = 6"),
}

# Source tables of each published view, keyed by session and view name.
_published: dict[SparkSession, dict[str, Tables]] = {}


def register_tables(
    tables: Tables, names: Iterable[str] = ("margin_fact", "report_control")
) -> None:
    _publish(tables, names)


def publish_views(tables: Tables, names: Iterable[str] = tuple(VIEWS)) -> None:
    """Register the reporting views in the session. Report months are read from the control table at query time.

    Views over stored tables referenced by catalog name reflect every commit. For tables referenced by path,
    ``read_view`` and ``run_sql`` refresh automatically; call ``refresh_views`` before querying Spark directly. After
    rewriting plain Parquet files, run ``REFRESH TABLE``, as for any file-based table.
    """
    _publish(tables, ["margin_fact", "report_control", *map(_validate_name, names)])


def refresh_views(spark: SparkSession) -> None:
    """Re-register the views whose stored source tables have changed since they were published."""
    sources_by_view = dict(_published.get(spark, {}))
    for tables in set(sources_by_view.values()):
        if tables.refresh():
            _publish(
                tables,
                [name for name, source in sources_by_view.items() if source is tables],
            )


def read_view(spark: SparkSession, name: str) -> DataFrame:
    refresh_views(spark)
    return spark.table(_validate_name(name))


def control_totals(spark: SparkSession) -> DataFrame:
    """Return one current-month control total per published view, for reconciliation against the ledger."""
    return union_all(
        read_view(spark, name)
        .filter(predicate)
        .agg(lit(name).alias("view_name"), sum_or_zero(column).alias("control_total"))
        for name, (column, predicate) in _CONTROL_TOTALS.items()
    )


def run_sql(
    spark: SparkSession, statement: str, values: Mapping[str, Any] | Sequence[Any] = ()
) -> DataFrame:
    """Run a parameterized statement, binding ``values`` to ``:name`` or ``?`` markers to prevent SQL injection."""
    refresh_views(spark)
    return spark.sql(
        statement, args=dict(values) if isinstance(values, Mapping) else list(values)
    )


def _publish(tables: Tables, names: Iterable[str]) -> None:
    # Use a separate copy so that changes are still detected if the caller refreshes its own tables first.
    tables_copy = tables.copy()
    for name in names:
        if name in VIEWS:
            periods = ReportPeriods.following(tables_copy.control).with_days_recorded(
                tables_copy.fact, tables_copy.selling_days()
            )
            relation = VIEWS[name](tables_copy.fact, periods)
        else:
            relation = tables_copy.read(name)
        relation.createOrReplaceTempView(name)
        _published.setdefault(tables_copy.spark, {})[name] = tables_copy


def _validate_name(name: str) -> str:
    if name not in VIEWS:
        raise ValueError(f"unknown view {name!r}; choose one of {', '.join(VIEWS)}")
    return name
