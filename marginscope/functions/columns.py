"""Helpers for building column expressions, sort keys and grouping keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def ascending(names: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort keys, which every report uses to order names and break ties."""
    return [asc_nulls_last(name) for name in names]


def ranking_order(measure: str, tie_breakers: Iterable[str] = ()) -> list[Column]:
    """Return sort keys for a ranking: the measure descending, then the tie-breakers ascending, nulls always last."""
    return [desc_nulls_last(measure), *ascending(tie_breakers)]


def with_hash_prefix(*keys: str) -> list[ColumnOrName]:
    """Prepend a hash of the grouping keys to speed up a window or aggregate that sorts by several string columns.

    Spark sorts on an eight-byte prefix of the first key and falls back to comparing full rows on a tie. With a hash
    as the first key, prefixes tie only within a group.
    """
    return [xxhash64(*keys), *keys]


def evaluate_once(expr: Column) -> Column:
    """Force a column to be evaluated once per row instead of being inlined into every filter and join condition."""
    return explode(array(expr))
