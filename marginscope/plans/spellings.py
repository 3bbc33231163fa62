"""Standardization of month, account, channel, region and ledger category spellings in the margin fact table.

Reports group by raw strings and use some exact-match filters, so spelling variants split groups or get filtered out.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    regexp_replace,
    struct,
    trim,
)

from marginscope.functions import measures
from marginscope.functions.measures import SALES, amount_or_zero
from marginscope.functions.months import is_valid_month
from marginscope.functions.scopes import (
    CHANNELS,
    CORPORATE_REGION,
    TOOL_CATEGORY,
    all_not_null,
)
from marginscope.functions.text import normalize_text
from marginscope.operators import joins
from marginscope.operators.joins import hash_bucket, lookup_join
from marginscope.operators.shaping import union_all
from marginscope.sources import MonthlyTable
from marginscope.sources.locality import IN_PLACE, mark_in_place
from marginscope.sources.scratch import stage, stage_with_metrics

# Name columns to standardize, mapped to the canonical spellings that reports depend on.
PRESCRIBED = {
    "parentname": (),
    "customer_type": CHANNELS,
    "price_branch_region": (CORPORATE_REGION,),
    "gl_code": (TOOL_CATEGORY,),
}
COLUMNS = ("period_month", *PRESCRIBED)

# Limits the number of hash buckets for changed values so the occupied buckets can always be broadcast.
_SLOT_BITS = 20


def standardize_spellings(fact: DataFrame, target: MonthlyTable) -> DataFrame:
    """Write the fact table with ``respellings`` applied and return the mappings with ``rows_after`` per standard value.

    The operation is idempotent and neither adds nor drops rows. Rows that need no change and are already partitioned
    by month are written as is; only the remaining rows are joined and shuffled.
    """
    mappings, metrics = stage_with_metrics(
        respellings(fact), "respellings", size=joins.estimate_size_bytes()
    )
    flagged_fact = mark_in_place(fact)
    can_skip_shuffle = reduce(
        operator.and_,
        (~_may_need_respelling(name, mappings) for name in COLUMNS),
        col(IN_PLACE),
    )
    rows = flagged_fact.filter(~can_skip_shuffle).drop(IN_PLACE)
    for name in COLUMNS:
        lookup = mappings.filter(col("column_name") == name).select(
            col("stored_value").alias(name), "standard_value"
        )
        # Even if the full mapping is too large to broadcast, most per-column lookups are small enough.
        lookup = (
            broadcast(lookup)
            if metrics["size"] <= joins.BROADCAST_BYTES
            else joins.broadcast_if_small(lookup)
        )
        rows = (
            rows.join(lookup, name, "left")
            .withColumn(name, coalesce("standard_value", name))
            .drop("standard_value")
        )
    target.overwrite(
        union_all(
            [
                flagged_fact.filter(can_skip_shuffle).withColumn(IN_PLACE, lit(True)),
                rows,
            ]
        )
    )

    output_counts = _aggregate_spellings(target.read()).selectExpr(
        "column_name", "stored_value AS standard_value", "row_count AS rows"
    )
    mappings_with_counts = lookup_join(
        mappings, output_counts, ["column_name", "standard_value"]
    )
    return mappings_with_counts.select(
        *mappings.columns, col("rows").alias("rows_after")
    )


def respellings(fact: DataFrame) -> DataFrame:
    """Map each nonstandard ``stored_value`` to its ``standard_value`` per column, with its row count and revenue.

    Names that differ only in ASCII case and spaces map to the canonical spelling if one is defined, otherwise to the
    most frequent variant, with ties going to the first in sort order. Months are trimmed and zero-padded if that makes
    them valid. Nulls are left unchanged.
    """
    spellings = stage(
        _aggregate_spellings(fact).withColumn("form", normalize_text("stored_value")),
        "spellings",
    )
    is_month = col("column_name") == "period_month"
    normalized_month = regexp_replace(
        trim("stored_value"), r"\A([0-9]{4})-(?=[0-9]\z)", "$1-0"
    )
    months = spellings.filter(is_month & is_valid_month(normalized_month)).withColumn(
        "standard_value", normalized_month
    )

    most_frequent = F.min(struct(-col("row_count"), "stored_value"))["stored_value"]
    names = spellings.filter(~is_month)
    group_keys = ["column_name", "form"]
    standard_values = names.groupBy(*group_keys).agg(
        coalesce(_canonical_spelling(), most_frequent).alias("standard_value")
    )
    mappings = months.unionByName(
        lookup_join(names, standard_values, group_keys)
    ).filter("stored_value != standard_value")
    return mappings.select(
        "column_name", "stored_value", "standard_value", "row_count", "revenue"
    )


def _may_need_respelling(name: str, mappings: DataFrame) -> Column:
    """Test by hash bucket whether the column's value is in ``mappings``. Allows false positives only; never null."""
    buckets = (
        mappings.filter(col("column_name") == name)
        .select(hash_bucket(["stored_value"], _SLOT_BITS))
        .distinct()
    )
    return hash_bucket([name], _SLOT_BITS).isin(broadcast(buckets))


def _aggregate_spellings(fact: DataFrame) -> DataFrame:
    unpivoted = fact.unpivot(
        SALES, list(COLUMNS), "column_name", "stored_value"
    ).filter(all_not_null("stored_value"))
    by_spelling = unpivoted.groupBy("column_name", "stored_value")
    return by_spelling.agg(measures.row_count(), amount_or_zero(SALES).alias("revenue"))


def _canonical_spelling() -> Column:
    """Look up the canonical spelling of a normalized value, which takes precedence even if no row uses it."""
    entries = [
        (f"{name}={value.lower()}", value)
        for name, values in PRESCRIBED.items()
        for value in values
    ]
    return create_map(*(lit(part) for entry in entries for part in entry))[
        concat_ws("=", "column_name", "form")
    ]
