"""Current and comparison reporting periods."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    create_map,
    explode,
    lit,
    when,
)

from marginscope.sources import Tables
from marginscope.sources.schemas import REPORT_CONTROL
from marginscope.sources.scratch import stage

CURRENT = "CURRENT"
COMPARISON = "COMPARISON"


class AmbiguousControlError(ValueError):
    """Raised when the control table has multiple rows, making the report months ambiguous."""


def report_config(control: DataFrame) -> DataFrame:
    """Return all stored report settings, including inactive rows, without validating the row count."""
    return control.select(*REPORT_CONTROL.names)


def read_control_settings(control: DataFrame) -> Row | None:
    """Return the control table's single row, or ``None`` if the table is empty."""
    rows = control.take(2)
    if len(rows) > 1:
        raise AmbiguousControlError(
            "report_control must hold one row, but it holds several"
        )
    return rows[0] if rows else None


@dataclass(frozen=True, eq=False)
class ReportPeriods:
    """The current and comparison months. They need not be adjacent, and they may be equal.

    Both resolve to constants before the margin table is scanned, so files for other months are pruned.
    """

    current: Column
    comparison: Column
    known_frame: DataFrame | None = None

    @classmethod
    def fixed(cls, current: str | None, comparison: str | None) -> ReportPeriods:
        return cls(lit(current).cast("string"), lit(comparison).cast("string"))

    @classmethod
    def from_control(cls, control: DataFrame) -> ReportPeriods:
        """Read the periods eagerly from the control table. If it is empty, the periods match no rows."""
        settings = read_control_settings(control)
        return (
            cls.fixed(settings.current_period, settings.comparison_period)
            if settings
            else cls.fixed(None, None)
        )

    @classmethod
    def following(cls, control: DataFrame) -> ReportPeriods:
        """Resolve the periods at query time with scalar subqueries, which fail if ``control`` has multiple rows."""
        return cls(
            control.select("current_period").scalar(),
            control.select("comparison_period").scalar(),
        )

    @classmethod
    def of(cls, tables: Tables) -> ReportPeriods:
        """Read the periods eagerly from ``tables.control`` and attach selling days for reports on ``tables.fact``."""
        return cls.from_control(tables.control).with_days_recorded(
            tables.fact, tables.selling_days()
        )

    def with_days_recorded(
        self, fact: DataFrame, days_by_month: Mapping[str, int]
    ) -> ReportPeriods:
        """Attach precomputed selling-day counts, scanning ``fact`` only for months missing from ``days_by_month``."""
        if not days_by_month:
            return self
        days_map = create_map(
            *(lit(value) for entry in days_by_month.items() for value in entry)
        )
        precomputed_df = fact.sparkSession.range(1, numPartitions=1).select(
            explode(days_map)
        )
        # With fixed months this is constant-folded, so the optimiser can eliminate the scan.
        any_month_missing = ~self.current.isin(*days_by_month) | ~self.comparison.isin(
            *days_by_month
        )
        uncounted_df = fact.filter(
            any_month_missing
            & self.in_either()
            & ~col("period_month").isin(*days_by_month)
        )
        day_counts = (
            uncounted_df.groupBy("period_month")
            .agg(selling_days())
            .union(precomputed_df)
        )
        return replace(
            self, known_frame=self.label(day_counts.filter(self.in_either()))
        )

    def with_days_counted(self, fact: DataFrame) -> ReportPeriods:
        """Return a copy with selling-day counts materialized once for reuse across reports on ``fact``."""
        return replace(
            self, known_frame=stage(period_frame(fact, self), "period-frame")
        )

    def in_current(self) -> Column:
        return col("period_month") == self.current

    def in_comparison(self) -> Column:
        return col("period_month") == self.comparison

    def in_either(self) -> Column:
        return self.in_current() | self.in_comparison()

    def label(self, monthly_df: DataFrame) -> DataFrame:
        """Add ``period_label`` to aggregated rows. If both periods are the same month, rows appear once per label."""
        labels = array(
            when(self.in_comparison(), COMPARISON), when(self.in_current(), CURRENT)
        )
        return monthly_df.select(explode(labels).alias("period_label"), "*").filter(
            "period_label IS NOT NULL"
        )


def filter_to_month(
    fact: DataFrame, period_month: str | None, periods: ReportPeriods | None
) -> DataFrame:
    """Filter to rows that match ``period_month`` exactly, defaulting to the current report month."""
    if period_month:
        return fact.filter(col("period_month") == period_month)
    if periods is None:
        raise ValueError("give a month or the report periods")
    return fact.filter(periods.in_current())


def selling_days() -> Column:
    """Count distinct transaction dates, the denominator for all daily rates."""
    return count_distinct("txn_date").alias("period_days_calc")


def period_frame(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return the label, month and selling-day count of each non-empty period (at most two rows)."""
    if periods.known_frame is not None:
        return periods.known_frame
    return periods.label(
        fact.filter(periods.in_either()).groupBy("period_month").agg(selling_days())
    )


def with_period_metadata(
    monthly_df: DataFrame, fact: DataFrame, periods: ReportPeriods
) -> DataFrame:
    """Add period labels and selling days to aggregated rows. Days cover all of a month's rows, regardless of scope."""
    return monthly_df.join(broadcast(period_frame(fact, periods)), "period_month")
