"""Skew-tolerant joins and per-key deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    last,
    lit,
    octet_length,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from marginscope.functions.scopes import all_not_null

BROADCAST_BYTES = 32 * 2**20


def estimate_size_bytes() -> Column:
    """Return an aggregate that estimates total size from the rows' JSON length. It tends to overestimate."""
    return coalesce(F.sum(octet_length(to_json(struct("*")))), lit(0))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is within ``BROADCAST_BYTES``. This scans the lookup once."""
    return (
        broadcast(lookup)
        if lookup.agg(estimate_size_bytes()).first()[0] <= BROADCAST_BYTES
        else lookup
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to a lookup with few rows per key, preserving Spark's skew join optimization.

    Adaptive query execution only splits a skewed partition when both sides read directly from a shuffle. This is
    silently disabled if the lookup was just grouped by the join keys and needs no further shuffle, or if a downstream
    step reuses the join's partitioning. Packing the join keys into a struct prevents both. Spark still broadcasts
    the lookup if runtime statistics show that it is small.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )
    # Structs are slow to sort; a leading hash column resolves nearly every comparison.
    join_cols = {"_hash": xxhash64(*keys), "_key": struct(*keys)}
    return (
        rows.withColumns(join_cols)
        .join(lookup.withColumns(join_cols).drop(*keys), list(join_cols), how)
        .drop(*join_cols)
    )


def hash_bucket(keys: Sequence[str], slot_bits: int) -> Column:
    """Hash the keys into one of ``2**slot_bits`` buckets."""
    return xxhash64(*keys).bitwiseAND(2**slot_bits - 1)


def prefilter_by_join_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], slot_bits: int = 21
) -> DataFrame:
    """Filter to rows whose join keys appear in ``other`` before shuffling them, allowing some false positives.

    Keys are hashed into a fixed number of buckets, so the occupied buckets can be broadcast without a size check.
    High key cardinality only increases the false positive rate.
    """
    bucket = hash_bucket(keys, slot_bits)
    occupied_buckets = other.select(bucket.alias("_slot")).distinct()
    return (
        rows.withColumn("_slot", bucket)
        .join(broadcast(occupied_buckets), "_slot", "left_semi")
        .drop("_slot")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in descending ``order_by`` order, with nulls last.

    Spark also applies the limit within each input task, so a heavily duplicated key shuffles only a few rows.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc_nulls_last, order_by))
    return (
        rows.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def asof_join(
    rows: DataFrame, history: DataFrame, keys: Sequence[str], day: str, since: str
) -> DataFrame:
    """Join each row to the latest ``history`` record with the same keys that took effect on or before its ``day``.

    ``history`` must have at most one row per key and ``since`` date. Unmatched rows, including those with a null key or
    day, get nulls. Only a key's distinct dates are sorted with its history, so the work per key is bounded by the
    number of dates rather than the number of rows.
    """
    value_cols = [name for name in history.columns if name not in (*keys, since)]
    changes = history.filter(all_not_null(*keys, since)).select(
        *keys,
        col(since).alias(day),
        lit(False).alias("_asked"),
        struct(*value_cols).alias("_values"),
    )
    lookup_dates = (
        rows.filter(all_not_null(*keys, day))
        .select(*keys, day)
        .distinct()
        .withColumn("_asked", lit(True))
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(day, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    asof_values = (
        changes.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_values", last("_values", ignorenulls=True).over(fill_window))
        .filter("_asked AND _values IS NOT NULL")
        .select(*keys, day, "_values.*")
    )
    return lookup_join(rows, asof_values, [*keys, day])
