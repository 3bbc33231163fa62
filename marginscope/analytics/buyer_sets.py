"""A bitmap index of buyers that answers exact distinct-buyer queries without scanning the sales lines.

Distinct counts are not additive, so every new month range or grouping would otherwise rescan its lines. Instead, each
account is assigned a surrogate key once, and each month stores a bitmap of its buyers per channel, region and item
group. A month is rebuilt when it changes. Counts, comparisons between ranges and account lists are then computed from
the index alone.
"""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bit_or, col, when

from marginscope.functions.months import parse_month
from marginscope.functions.scopes import all_not_null, is_order
from marginscope.operators import bitmaps
from marginscope.operators.filters import calendar_months
from marginscope.operators.ranking import rank_all
from marginscope.operators.shaping import with_report_names
from marginscope.sources import MonthlyTable, StoredTable
from marginscope.sources.schemas import ID, TEXT, build_schema
from marginscope.sources.scratch import staged_briefly
from marginscope.sources.stored import unpartitioned

DIMENSIONS = ("channel", "region", "master2")

# The first and last month, inclusive.
MonthRange = Sequence[str]

_ACCOUNTS_SCHEMA = build_schema(parentname=TEXT, number=ID)
_SETS_SCHEMA = build_schema(
    period_month=TEXT, **dict.fromkeys(DIMENSIONS, TEXT), word=ID, bits=ID
)

_MOVEMENT_EXPRS = {
    "earlier_buyers": "earlier",
    "later_buyers": "later",
    "kept_buyers": "earlier & later",
    "gained_buyers": "later & ~earlier",
    "lost_buyers": "earlier & ~later",
}


class BuyerSets:
    """Buyer bitmaps stored in one directory. A buyer is a non-null account with a core order in a valid month.

    Results can be grouped ``by`` any of the ``DIMENSIONS``, with null treated as a regular value.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Open the tables in reverse write order, so that every key in a bitmap resolves to an account.
        self._sets = MonthlyTable(spark, f"{path}/sets", _SETS_SCHEMA)
        self._accounts = StoredTable(
            spark, f"{path}/accounts", _ACCOUNTS_SCHEMA, unpartitioned(), ["number"]
        )

    def update(self, fact: DataFrame, months: Collection[str] | None = None) -> None:
        """Rebuild the given months, or all months by default. An interrupted run leaves at most some unused keys."""
        orders = with_report_names(fact, "channel", "region").filter(
            is_order() & all_not_null("parentname")
        )
        if months is not None:
            orders = orders.filter(
                col("period_month").isin(sorted(months, key=parse_month))
            )
        distinct_buyers = calendar_months(
            orders.select("parentname", "period_month", *DIMENSIONS).distinct()
        )
        with staged_briefly(distinct_buyers, "buyers") as buyers:
            self._number_new_accounts(buyers)
            buyer_bits = buyers.join(self._accounts.read(), "parentname").withColumns(
                bitmaps.singleton_bitmap("number")
            )
            buyer_sets = buyer_bits.groupBy("period_month", *DIMENSIONS, "word").agg(
                bitmaps.bitmap_union()
            )
            self._sets.replace(
                self._sets.partitions if months is None else months, buyer_sets
            )

    def count(self, month_range: MonthRange, by: Sequence[str] = ()) -> DataFrame:
        """Count the distinct ``buyers`` in a month range."""
        return (
            self._united(by, bits=month_range)
            .groupBy(*by)
            .agg(bitmaps.cardinality("buyers"))
        )

    def movement(
        self, earlier: MonthRange, later: MonthRange, by: Sequence[str] = ()
    ) -> DataFrame:
        """Count the buyers in two month ranges, and those retained, gained and lost between them."""
        words = self._united(by, earlier=earlier, later=later)
        return words.groupBy(*by).agg(
            *(
                bitmaps.cardinality(*named_expr)
                for named_expr in _MOVEMENT_EXPRS.items()
            )
        )

    def lost(
        self, earlier: MonthRange, later: MonthRange, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``parentname`` of every account that ordered in the earlier range but not in the later one."""
        words = self._united(by, earlier=earlier, later=later)
        lost_keys = words.select(
            *by, bitmaps.members(_MOVEMENT_EXPRS["lost_buyers"]).alias("number")
        )
        return lost_keys.join(self._accounts.read(), "number").select(*by, "parentname")

    def _number_new_accounts(self, buyers: DataFrame) -> None:
        """Assign surrogate keys to new accounts, ordered by channel, region and activity to keep the bitmaps dense."""
        agg_exprs = (
            F.min("channel").alias("channel"),
            F.min("region").alias("region"),
            F.count("*").alias("cells"),
        )
        new_accounts = (
            buyers.groupBy("parentname")
            .agg(*agg_exprs)
            .join(self._accounts.read(), "parentname", "left_anti")
        )
        sort_order = [
            asc(name) for name in ("channel", "region", "cells", "parentname")
        ]
        ranked = rank_all(new_accounts, [], sort_order, "place")
        self._accounts.append(
            ranked.withColumn(
                "number", col("place") - 1 + self._accounts.read().count()
            )
        )
        self._accounts.compact()

    def _united(self, by: Sequence[str], **month_ranges: MonthRange) -> DataFrame:
        """Union the bitmaps per group and ``word``, with one column per named range. Reads only the months in range."""
        if unknown := sorted(set(by) - set(DIMENSIONS)):
            raise ValueError(f"buyers cannot be grouped by {', '.join(unknown)}")
        filters = {
            name: _in_month_range(*month_range)
            for name, month_range in month_ranges.items()
        }
        buyer_sets = self._sets.read().filter(reduce(operator.or_, filters.values()))
        union_exprs = (
            bit_or(when(in_range, col("bits")).otherwise(0)).alias(name)
            for name, in_range in filters.items()
        )
        return buyer_sets.groupBy(*by, "word").agg(*union_exprs)


def _in_month_range(start: str, end: str) -> Column:
    if parse_month(start) > parse_month(end):
        raise ValueError(f"the span from {start} to {end} ends before it begins")
    return col("period_month").between(start, end)
