"""The margin bridge: a waterfall from the comparison month's blended margin (suffix 0) to the current one's (suffix 1).

A channel's weight ``w`` is its share of core revenue and ``m`` is its core margin in percent. The mix effect isolates
the change in weights, and the rate effect isolates the change in margins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from marginscope.functions import measures
from marginscope.functions.arithmetic import (
    from_scaled,
    or_zero,
    pct,
    safe_divide,
    ratio,
    scaled_ratio,
)
from marginscope.functions.measures import GP, SALES, amount_sum
from marginscope.functions.scopes import is_core
from marginscope.reports.periods import ReportPeriods

# Weights, margins and TFA drag are rounded to this many decimal places. They are stored as scaled integers because
# multiplying two high-precision decimals would lose precision.
DECIMAL_PLACES = 9
_PRODUCT_SCALE_FACTOR = str(10 ** (2 * DECIMAL_PLACES))

# The steps of the waterfall, in order: source column, name and category.
STEPS = (
    ("opening", "Comparison margin", "TOTAL"),
    ("mix", "Channel mix", "DRIVER"),
    ("rate", "Within-channel rate", "DRIVER"),
    ("tfa", "TFA impact change", "DRIVER"),
    ("other", "Interaction / other", "DRIVER"),
    ("closing", "Current margin", "TOTAL"),
)


def bridge_channel_effects(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return each channel's contribution to the mix and rate effects, in percentage points."""
    return _channel_effects(fact.filter(is_core()), periods).select(
        col("customer_type").alias("channel"),
        *(
            from_scaled(name, DECIMAL_PLACES).alias(name)
            for name in ("w0", "w1", "m0", "m1")
        ),
        safe_divide("mix", expr(_PRODUCT_SCALE_FACTOR)).alias("mix_pp"),
        safe_divide("rate", expr(_PRODUCT_SCALE_FACTOR)).alias("rate_pp"),
    )


def margin_bridge(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Return the six bridge steps in order. The fifth is the residual, so the rounded steps always reconcile.

    If either month has no blended margin, its total and the four driver steps are null.
    """
    totals = _channel_effects(fact, periods).agg(
        *measures.sum_columns(
            "revenue0", "revenue1", "gp0", "gp1", "tfa_gp0", "tfa_gp1", "mix", "rate"
        )
    )
    tfa_drag0, tfa_drag1 = (
        scaled_ratio(
            f"coalesce(tfa_gp{suffix}, 0)", f"revenue{suffix}", DECIMAL_PLACES + 2
        )
        for suffix in "01"
    )
    step_values = totals.select(
        pct("gp0", "revenue0").alias("opening"),
        ratio("mix", _PRODUCT_SCALE_FACTOR).alias("mix"),
        ratio("rate", _PRODUCT_SCALE_FACTOR).alias("rate"),
        F.round(from_scaled(tfa_drag1 - tfa_drag0, DECIMAL_PLACES), 2).alias("tfa"),
        pct("gp1", "revenue1").alias("closing"),
    ).withColumn("other", expr("closing - opening - mix - rate - tfa"))

    def build_step(number: int, column: str, component: str, category: str) -> Column:
        value = (
            col(column)
            if category == "TOTAL"
            else when(col("other").isNotNull(), col(column))
        )
        return struct(
            lit(number).cast("bigint").alias("step"),
            lit(component).alias("bridge_component"),
            value.alias("bridge_value_pp"),
            lit(category).alias("bridge_category"),
        )

    steps = array(
        *(
            build_step(number, *definition)
            for number, definition in enumerate(STEPS, start=1)
        )
    )
    return step_values.select(inline(steps)).orderBy("step")


def fill_absent_channels(channels: DataFrame) -> DataFrame:
    """Fill a channel's missing month with zero weight and the other month's margin, so its entire effect is mix."""
    return channels.withColumns(
        {
            "w0": or_zero("w0"),
            "w1": or_zero("w1"),
            "m0": coalesce("m0", "m1"),
            "m1": coalesce("m1", "m0"),
        }
    )


def _channel_effects(fact: DataFrame, periods: ReportPeriods) -> DataFrame:
    """Pivot both months' totals, weights and margins to one row per channel and add its mix and rate effects."""
    month_core_revenue = F.sum("core_revenue").over(Window.partitionBy("period_month"))
    monthly = (
        fact.filter(periods.in_either())
        .groupBy("period_month", "customer_type")
        .agg(
            measures.revenue(),
            measures.gross_profit(),
            amount_sum(GP, col("is_tfa")).alias("tfa_gp"),
            amount_sum(SALES, is_core()).alias("core_revenue"),
            amount_sum(GP, is_core()).alias("core_gp"),
        )
        .withColumn("month_core_revenue", month_core_revenue)
        .withColumns(
            {
                "w": scaled_ratio("core_revenue", "month_core_revenue", DECIMAL_PLACES),
                "m": scaled_ratio("core_gp", "core_revenue", DECIMAL_PLACES + 2),
            }
        )
    )
    period_filters = {"0": periods.in_comparison(), "1": periods.in_current()}
    pivoted = monthly.groupBy("customer_type").agg(
        *(
            F.max(when(in_month, col(name))).alias(name + suffix)
            for suffix, in_month in period_filters.items()
            for name in ("revenue", "gp", "tfa_gp", "w", "m")
        )
    )
    filled = fill_absent_channels(pivoted)
    return filled.withColumns(
        {
            "mix": or_zero(expr("(w1 - w0) * m0")),
            "rate": or_zero(expr("w0 * (m1 - m0)")),
        }
    )
