"""Parameterized filters. Optional arguments are ignored when they are ``None`` or an empty string."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when

from marginscope.functions.columns import evaluate_once
from marginscope.functions.months import is_valid_month, month_cutoff, month_number
from marginscope.functions.text import (
    matches_known_spellings,
    contains_search,
    equals_ignoring_case,
)

PRODUCT_SEARCH_COLUMNS = ("item_sn2", "item_name", "master2")

# Maps selected columns to all of their distinct values, as returned by ``Tables.spellings``.
SpellingVariants = Mapping[str, Collection[str]]


def filter_trailing_months(
    fact: DataFrame, months: int, today: date | None = None
) -> DataFrame:
    """Filter to the current month and the preceding ``months``. Months are compared as strings, with no upper bound."""
    return fact.filter(col("period_month") >= month_cutoff(months, today))


def calendar_months(monthly: DataFrame) -> DataFrame:
    """Filter aggregated rows to valid months and add their ``month_number`` as ``month``.

    The predicate is not pushed below the aggregation, so it runs once per group instead of once per input row.
    """
    return monthly.withColumn("month", evaluate_once(month_number())).filter(
        "month IS NOT NULL"
    )


def search_accounts(fact: DataFrame, search: str) -> DataFrame:
    """Return rows whose account name contains the search text. An empty string matches every name."""
    return fact.filter(contains_search("parentname", search))


def search_products(fact: DataFrame, search: str) -> DataFrame:
    """Return rows whose item code, name or group contains the search text."""
    return fact.filter(
        reduce(
            operator.or_,
            (contains_search(name, search) for name in PRODUCT_SEARCH_COLUMNS),
        )
    )


def apply_filters(
    rows: DataFrame,
    region: str | None = None,
    channel: str | None = None,
    product_search: str | None = None,
    spellings: SpellingVariants | None = None,
) -> DataFrame:
    """Apply the provided filters. Region and channel are matched case-insensitively, without trimming whitespace."""
    for column, value in (("price_branch_region", region), ("customer_type", channel)):
        if value and column in (spellings or ()):
            rows = rows.filter(
                matches_known_spellings(column, value, spellings[column])
            )
        elif value:
            rows = rows.filter(equals_ignoring_case(column, value))
    return search_products(rows, product_search) if product_search else rows


def build_month_filter(months: DataFrame) -> Column:
    """Build a ``period_month`` predicate that prunes a scan to the months in a single-column DataFrame of any size.

    Only valid months are listed, which bounds the IN list. Requesting any invalid month lets all malformed months pass.
    """
    valid_or_null = (
        months.toDF("period_month")
        .select(when(is_valid_month(), col("period_month")))
        .distinct()
    )
    requested_months = {row[0] for row in valid_or_null.collect()}
    is_requested = col("period_month").isin(sorted(requested_months - {None}))
    return (
        is_requested | ~is_valid_month() if None in requested_months else is_requested
    )


def build_id_range_filter(
    ids_df: DataFrame, column: str, num_ranges: int = 32
) -> Column:
    """Build a predicate that covers all given ids with a few tight ranges, so a scan can skip most files."""
    min_id, max_id = ids_df.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return lit(False)
    buckets = ids_df.groupBy(
        shiftright(column, ((max_id - min_id) // num_ranges).bit_length())
    )
    bounds = sorted(
        row[1:] for row in buckets.agg(F.min(column), F.max(column)).dropna().collect()
    )
    return reduce(
        operator.or_, (col(column).between(low, high) for low, high in bounds)
    )


def build_id_filter(ids_df: DataFrame, column: str, most_listed: int = 200) -> Column:
    """Like ``build_id_range_filter``, but use IN lists for small id sets so Bloom filters can skip all other files."""
    ids = [
        row[0]
        for row in ids_df.select(column).dropna().distinct().take(most_listed + 1)
    ]
    if len(ids) > most_listed:
        return build_id_range_filter(ids_df, column)
    # For IN lists of more than ten values, Parquet checks only the list's min and max against file statistics.
    return reduce(
        operator.or_,
        (col(column).isin(*batch) for batch in batched(sorted(ids), 10)),
        lit(False),
    )
