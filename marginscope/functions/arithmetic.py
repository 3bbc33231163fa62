"""Monetary arithmetic. A zero or null divisor always returns null, even in ANSI mode.

``ratio`` and ``pct`` take column names or SQL expressions and return exact decimals, rounded half away from zero.
``safe_divide`` and ``raw_pct`` return unrounded doubles, for measures that are only compared or plotted.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from marginscope.functions.columns import ColumnOrName, as_column


def ratio(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return the exact quotient, rounded to ``scale`` decimal places (at most 10)."""
    return from_scaled(scaled_ratio(numerator, denominator, scale), scale)


def pct(part: str, total: str, scale: int = 2) -> Column:
    """Return the exact percentage, rounded to ``scale`` decimal places (at most 10)."""
    return from_scaled(scaled_ratio(part, total, scale + 2), scale)


def scaled_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return the quotient multiplied by ``10**scale`` and rounded to an integer.

    Spark keeps as few as six decimal places when dividing sums, so double rounding can turn 0.4999996 into 1.
    Multiplying back by the denominator is exact and detects whether the true quotient was below the midpoint.
    """
    scaled_numerator = f"({numerator}) * {10**scale}BD"
    rounded = (
        f"CAST(round(try_divide({scaled_numerator}, {denominator})) AS DECIMAL(27, 0))"
    )
    needs_correction = (
        f"abs({scaled_numerator}) * 2 < (abs({rounded}) * 2 - 1) * abs({denominator})"
    )
    return expr(
        f"CAST({rounded} - if({needs_correction}, int(sign({rounded})), 0) AS DECIMAL(27, 0))"
    )


def from_scaled(scaled_value: ColumnOrName, scale: int) -> Column:
    """Convert a ``scaled_ratio`` result to a decimal with ``scale`` decimal places."""
    if not 0 <= scale <= 10:
        raise ValueError(f"places must be between 0 and 10, not {scale}")
    return as_column(scaled_value) * Decimal(1).scaleb(-scale)


def per_selling_day(
    amount: str, scale: int = 2, days_col: str = "period_days_calc"
) -> Column:
    """Divide an amount by the number of selling days so that months of different lengths are comparable."""
    return ratio(amount, days_col, scale)


def round_to_whole(amount: ColumnOrName) -> Column:
    """Round an amount to a whole number, half away from zero."""
    return F.round(amount)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def raw_pct(part: ColumnOrName, total: ColumnOrName) -> Column:
    return safe_divide(as_column(part) * 100, total)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def snap_to_zero(value: ColumnOrName, tolerance: float = 1e-6) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to remove floating-point error."""
    value = as_column(value)
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)
