"""Build the denormalised margin fact table from ledger lines and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from marginscope.analytics.firms import resolve_top_parents
from marginscope.functions.months import month_of
from marginscope.operators.joins import lookup_join
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.ledger import is_upsert, latest_changes, with_unit_price
from marginscope.sources.schemas import AMOUNT, ID, MARGIN_FACT, build_schema
from marginscope.sources.scratch import staged_briefly
from marginscope.sources.stored import StoredTable, partition_by_id_range


def to_fact_rows(lines: DataFrame, tables: Tables) -> DataFrame:
    """Build one fact row per ledger line. Lines with a null or unmatched key are kept, with null dimension columns."""
    accounts = tables.accounts.join(
        resolve_top_parents(tables.accounts), "account_id"
    ).select(
        "account_id", "parentname", "customer_type", "customer_subtype", "customer_tier"
    )
    # Join the narrowest dimensions first so that long name columns go through as few shuffles as possible.
    enriched = with_unit_price(lines, tables.prices).join(
        tables.products, "product_id", "left"
    )
    enriched = lookup_join(enriched, accounts, ["account_id"]).join(
        tables.branches, "branch_id", "left"
    )
    return enriched.withColumns(
        {
            "suggested_amt": F.round(expr("sales_qty * unit_price"), 2).cast(AMOUNT),
            "is_tfa": isnotnull("agreement_id"),
            "is_period_crossover": month_of("txn_date") != col("period_month"),
            "loaded_at": col("changed_at"),
        }
    ).select(*MARGIN_FACT.names)


def get_applied_changes_table(table: MonthlyTable) -> StoredTable:
    """Return the margin table's companion table of applied changes per line, used to detect late-arriving changes."""
    schema = build_schema(line_id=ID, change_id=ID)
    return StoredTable(
        table.spark,
        f"{table.path}/applied-changes",
        schema,
        partition_by_id_range("line_id"),
        ["line_id"],
    )


def materialize(tables: Tables, target: MonthlyTable) -> None:
    """Overwrite the stored margin table with the current ledger lines."""
    with staged_briefly(latest_changes(tables.changes), "latest-changes") as changes:
        get_applied_changes_table(target).overwrite(changes)
        target.overwrite(to_fact_rows(changes.filter(is_upsert()), tables))
