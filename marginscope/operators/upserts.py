"""Idempotent keyed writes to a stored table. Only the partitions affected by the incoming rows are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from marginscope.operators.joins import lookup_join
from marginscope.sources import StoredTable


def upsert(
    table: StoredTable,
    rows: DataFrame,
    keys: Sequence[str],
    keep_condition: Column | None = None,
) -> None:
    """Upsert rows by key. A row that fails ``keep_condition`` is treated as a delete.

    The keys must determine the partition.
    """
    if partitions := table.partitions_of(rows):
        unmatched = lookup_join(
            table.read(partitions), rows.select(*keys), keys, "left_anti"
        )
        table.replace(
            partitions,
            unmatched.unionByName(
                rows if keep_condition is None else rows.filter(keep_condition)
            ),
        )


def insert_if_absent(
    table: StoredTable, rows: DataFrame, keys: list[str], scan_filter: Column
) -> set[str]:
    """Append rows whose keys are not yet in the table, and return the partitions of all input rows.

    The keys must be unique within ``rows`` and determine the partition. Only stored rows matching ``scan_filter`` are
    checked, so it must match every row that has one of the incoming keys.
    """
    if partitions := table.partitions_of(rows):
        table.append(
            rows.join(table.read(partitions).filter(scan_filter), keys, "left_anti")
        )
        table.compact()
    return partitions
