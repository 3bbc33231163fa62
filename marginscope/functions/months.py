"""Helpers for accounting months, which are stored as ``yyyy-MM`` strings and may be null or malformed."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    current_date,
    floor,
    format_string,
    lit,
    trunc,
    when,
)

from marginscope.functions.columns import ColumnOrName, as_column

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def is_valid_month(month: ColumnOrName = "period_month") -> Column:
    """Check for an exact ``yyyy-MM`` match with a month of 01 to 12 and no whitespace or trailing newline."""
    return as_column(month).rlike(rf"\A{MONTH_PATTERN}\z")


def month_number(month: ColumnOrName = "period_month") -> Column:
    """Return the number of months since January of year 0, for month arithmetic, or null if malformed."""
    month_col = as_column(month)
    year = month_col.substr(1, 4).try_cast("int")
    month_of_year = month_col.substr(6, 2).try_cast("int")
    return when(is_valid_month(month_col), year * 12 + month_of_year - 1)


def format_month(number: ColumnOrName) -> Column:
    """Format a month number as ``yyyy-MM``. Inverse of ``month_number``."""
    number = as_column(number)
    return when(
        number >= 0, format_string("%04d-%02d", floor(number / 12), number % 12 + 1)
    )


def parse_month(text: str) -> int:
    """Parse a Python ``yyyy-MM`` string into its ``month_number``. Raises ``ValueError`` if malformed."""
    if not re.fullmatch(MONTH_PATTERN, text):
        raise ValueError(f"{text!r} is not a month of the form yyyy-MM")
    return int(text[:4]) * 12 + int(text[5:]) - 1


def month_of(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``, independent of the session time zone."""
    return as_column(day).cast("string").substr(1, 7)


def day_or_today(day: date | None) -> Column:
    return current_date() if day is None else lit(day.isoformat()).cast("date")


def month_cutoff(months: int | Column, today: date | None = None) -> Column:
    """Return the current month minus ``months``. A literal offset is constant-folded, which enables scan pruning."""
    return month_of(add_months(trunc(day_or_today(today), "month"), -months))
