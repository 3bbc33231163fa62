"""Ledger audit trail: the version history of each changed line, with revenue and gross profit deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.measures import GP, SALES, amount_or_zero
from marginscope.operators.filters import build_id_filter
from marginscope.operators.ranking import rank_all
from marginscope.sources import StoredTable, Tables
from marginscope.sources.ledger import is_upsert
from marginscope.sources.scratch import stage
from marginscope.sources.stored import partition_by_id_range

_VERSION_KEYS = ["line_id", "version"]


def build_line_history(changes: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each distinct change with its ``version``, validity interval, ``action``, and revenue and GP deltas.

    Versions are ordered by ``change_id``. The first is compared with the total of the line's rows in ``fact``, so the
    deltas sum to the net effect of merging the feed. Adjacent versions are self-joined on version number to avoid
    sorting a line's whole history in one task.
    """
    versions = stage(
        rank_all(changes.distinct(), ["line_id"], [col("change_id")], "version"),
        "line-versions",
    )
    baseline = (
        fact.filter(build_id_filter(versions, "line_id"))
        .groupBy("line_id")
        .agg(
            amount_or_zero(SALES).alias("old_revenue"),
            amount_or_zero(GP).alias("old_gp"),
        )
        .selectExpr("*", "1L AS version", "true AS existed")
    )
    revenue, gp = (or_zero(when(is_upsert(), expr(amount))) for amount in (SALES, GP))
    previous = versions.select(
        "line_id",
        expr("version + 1 AS version"),
        is_upsert().alias("existed"),
        revenue.alias("old_revenue"),
        gp.alias("old_gp"),
    )
    following = versions.selectExpr(
        "line_id", "version - 1 AS version", "changed_at AS valid_to"
    )
    action = (
        when(is_upsert() & col("existed"), "CORRECTED")
        .when(is_upsert(), "CREATED")
        .when(col("existed"), "DELETED")
        .otherwise("IGNORED")
    )
    history = versions.join(previous.unionByName(baseline), _VERSION_KEYS, "left").join(
        following, _VERSION_KEYS, "left"
    )
    return history.select(
        *changes.columns,
        "version",
        col("changed_at").alias("valid_from"),
        "valid_to",
        action.alias("action"),
        (revenue - or_zero("old_revenue")).alias("revenue_change"),
        (gp - or_zero("old_gp")).alias("gp_change"),
    )


def store_line_history(tables: Tables, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the change feed's line history, and return the stored rows."""
    history = build_line_history(tables.changes, tables.fact)
    table = StoredTable(
        tables.spark,
        path,
        history.schema,
        partition_by_id_range("line_id"),
        cluster_by=_VERSION_KEYS,
    )
    table.overwrite(history)
    return table.read()
