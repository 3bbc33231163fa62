"""Margin table maintenance: deduplication, and refreshes and CDC merges that rewrite only the affected months."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from marginscope.functions import measures
from marginscope.functions.measures import sum_or_zero
from marginscope.operators import bitmaps, joins
from marginscope.operators.filters import build_id_filter
from marginscope.operators.joins import latest_per_key, lookup_join
from marginscope.operators.shaping import union_all
from marginscope.plans.fact_build import get_applied_changes_table, to_fact_rows
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.ledger import is_upsert, latest_changes
from marginscope.sources.locality import IN_PLACE
from marginscope.sources.scratch import stage, stage_with_metrics, staged_briefly

# Each bitmap word takes two longs, so the broadcast is at most 16 MiB.
_MAX_BROADCAST_WORDS = 2**20


def loaded_since(timestamp: datetime) -> Column:
    return col("loaded_at") >= lit(timestamp.isoformat()).cast("timestamp_ntz")


def refresh_months(
    source: DataFrame, table: MonthlyTable, last_refresh: datetime
) -> DataFrame:
    """Fully reload each month that has source rows loaded since ``last_refresh``.

    Returns row counts, totals and a ``replaced`` flag for each month of the refreshed table.
    """
    is_new = loaded_since(last_refresh)
    with staged_briefly(
        source.filter(is_new).select("period_month").distinct(), "new-months"
    ) as months:
        if partitions := table.partitions_of(months):
            updates = lookup_join(
                source.filter(table.belongs_in(partitions)),
                months,
                ["period_month"],
                "left_semi",
            )
            # Malformed months can share a partition, so preserve those that have no new rows.
            shared = table.read(table.shared_partitions(partitions))
            table.replace(
                partitions,
                updates.unionByName(
                    lookup_join(shared, months, ["period_month"], "left_anti")
                ),
            )
    return (
        table.read()
        .groupBy("period_month")
        .agg(
            measures.row_count(),
            count_if(is_new).alias("new_rows"),
            (count_if(is_new) > 0).alias("replaced"),
            measures.revenue(),
            measures.gross_profit(),
        )
    )


def find_lines(table: MonthlyTable, ids: DataFrame) -> DataFrame:
    """Return all stored rows for the given ``line_id`` values, skipping files whose filters rule them out."""
    return (
        table.read()
        .filter(build_id_filter(ids, "line_id"))
        .join(ids.select("line_id"), "line_id", "left_semi")
    )


def apply_changes(tables: Tables, table: MonthlyTable) -> DataFrame:
    """Apply the ledger's change feed: each line's latest change replaces or deletes all its stored rows.

    The merge is idempotent and ignores changes older than one already applied. Only files that may contain the changed
    ids are scanned. For a month loaded in several batches, only batches containing a changed line are rewritten, and
    inserts need no rewrite. Returns partial ``rows_removed`` and ``rows_added`` counts, to be summed by
    ``period_month``.
    """
    applied_table = get_applied_changes_table(table)
    feed = tables.changes
    id_filter = build_id_filter(feed, "line_id")
    applied = applied_table.read(applied_table.partitions_of(feed)).filter(id_filter)
    applied = applied.groupBy("line_id").agg(F.max("change_id").alias("applied_id"))
    pending = (
        latest_changes(feed)
        .join(applied, "line_id", "left")
        .filter("coalesce(change_id >= applied_id, true)")
    )
    with staged_briefly(pending, "latest-changes") as changes:
        # Record the change ids first. If the run stops here, a retry still applies them, as equal ids pass the filter.
        applied_table.append(changes.filter("change_id IS DISTINCT FROM applied_id"))
        applied_table.compact(condense=latest_changes)
        changed_ids = changes.select("line_id")
        upserts = changes.filter(is_upsert())
        matched = (
            table.read_folders(table.folders())
            .filter(id_filter)
            .join(changed_ids, "line_id", "left_semi")
        )
        matched = stage(
            matched.select("line_id", "period_month", "_folder"), "leaving-lines"
        )
        removed_counts = matched.groupBy("period_month", "_folder").agg(
            measures.row_count("rows_removed")
        )
        added_counts = upserts.groupBy("period_month").agg(
            measures.row_count("rows_added")
        )
        counts = stage(union_all([removed_counts, added_counts]), "merge-counts")
        if affected_folders := {
            row[0] for row in counts.select("_folder").distinct().collect()
        }:
            folders_to_rewrite = affected_folders - {None}
            unchanged = _exclude_lines(
                table.read_to_rewrite(folders_to_rewrite), matched
            )
            table.replace(
                (),
                union_all([unchanged, to_fact_rows(upserts, tables)]),
                folders_to_rewrite,
            )
            table.compact()
    return counts.drop("_folder")


def _exclude_lines(rows: DataFrame, excluded_lines: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``excluded_lines`` on ``line_id``.

    Encoded as a bitmap, even millions of ids can be broadcast, which avoids shuffling the wide rows.
    """
    row_bitmap = bitmaps.singleton_bitmap("line_id")
    bitmap_words = (
        excluded_lines.withColumns(row_bitmap)
        .groupBy("word")
        .agg(bitmaps.bitmap_union())
    )
    bitmap_words, metrics = stage_with_metrics(
        bitmap_words, "leaving-ids", words=count("*")
    )
    if metrics["words"] > _MAX_BROADCAST_WORDS:
        # This join shuffles each month's rows across tasks, which invalidates the IN_PLACE marker.
        return rows.drop(IN_PLACE).join(
            excluded_lines.select("line_id"), "line_id", "left_anti"
        )
    is_excluded = (col("word") == row_bitmap["word"]) & (
        col("bits").bitwiseAND(row_bitmap["bits"]) != 0
    )
    return rows.join(broadcast(bitmap_words), is_excluded, "left_anti")


def merge_changes(tables: Tables, table: MonthlyTable) -> DataFrame:
    """Run ``apply_changes`` and return monthly row counts (before, removed, added, after) and post-merge totals."""
    before = table.read().groupBy("period_month").agg(measures.row_count("rows_before"))
    counts = union_all([before, apply_changes(tables, table)])
    by_month = table.read().groupBy("period_month")
    after = by_month.agg(
        measures.row_count("rows_after"), measures.revenue(), measures.gross_profit()
    )
    row_counts = (
        sum_or_zero(name).alias(name)
        for name in ("rows_before", "rows_removed", "rows_added", "rows_after")
    )
    return (
        union_all([counts, after])
        .groupBy("period_month")
        .agg(*row_counts, *measures.sum_columns("revenue", "gp"))
    )


def remove_repeats(fact: DataFrame, target: MonthlyTable) -> DataFrame:
    """Deduplicate ``fact`` by ``line_id`` and overwrite ``target``, keeping the most recently loaded row.

    Ties are broken by latest month, then highest amount. Returns kept and removed row counts and revenue per month.
    """
    order_cols = ["loaded_at", "period_month", "sales_amt"]
    before = stage(_monthly_totals(fact, "rows", "revenue"), "rows-before")
    duplicate_ids, metrics = stage_with_metrics(
        fact.groupBy("line_id").count().filter("count > 1").drop("count"),
        "repeated-lines",
        size=joins.estimate_size_bytes(),
    )
    if metrics["size"] <= joins.BROADCAST_BYTES:
        # The duplicate ids are small enough to broadcast, so unique rows can skip the shuffle and sort.
        unique, duplicates = (
            fact.join(broadcast(duplicate_ids), "line_id", how)
            for how in ("left_anti", "left_semi")
        )
        target.overwrite(
            unique.unionByName(latest_per_key(duplicates, ["line_id"], order_cols))
        )
    else:
        target.overwrite(latest_per_key(fact, ["line_id"], order_cols))

    totals = union_all(
        [before, _monthly_totals(target.read(), "kept_rows", "kept_revenue")]
    )
    return totals.groupBy("period_month").agg(
        sum_or_zero("kept_rows").alias("kept_rows"),
        (F.sum("rows") - sum_or_zero("kept_rows")).alias("removed_rows"),
        sum_or_zero("kept_revenue").alias("kept_revenue"),
        (sum_or_zero("revenue") - sum_or_zero("kept_revenue")).alias("removed_revenue"),
    )


def _monthly_totals(fact: DataFrame, rows: str, revenue: str) -> DataFrame:
    return fact.groupBy("period_month").agg(
        measures.row_count(rows), measures.revenue(revenue)
    )
