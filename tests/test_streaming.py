"""Streaming results must match batch results regardless of input order, micro-batch boundaries or restarts."""

from __future__ import annotations

import random
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marginscope.sources import StoredTable, Tables
from marginscope.streaming import queries, sql
from marginscope.streaming.job import StreamJob
from marginscope.streaming.registry import build_job
from tests.hostile import make_adversarial_tables
from tests.support import (
    SimulatedCrash,
    create_arrow_table,
    assert_matches_sql,
    change,
    rows_of,
    count_rows_on_disk,
    make_sale,
    tool,
)

STREAMED_TABLE = {
    "stream_monthly_margin": "margin_fact",
    "stream_daily_sales_once": "margin_fact",
    "stream_rolling_channel_margin": "margin_fact",
    "stream_large_placement_watch": "margin_fact",
    "stream_placement_followup": "margin_fact",
    "stream_line_upserts": "ledger_changes",
    "stream_discount_alerts": "ledger_changes",
}

STATE_STORES = "org.apache.spark.sql.execution.streaming.state"


class StreamHarness:
    """Write files to an input directory and restart the streaming job for each batch sent."""

    def __init__(self, spark, base_dir: Path, name: str):
        self.spark = spark
        self.home = base_dir
        self.name = name

    def add(self, table_name: str, rows) -> None:
        table_dir = self.home / "input" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename, so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(table_name, rows), table_dir / "_arriving")
        (table_dir / "_arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def send(self, *rows):
        self.add(STREAMED_TABLE[self.name], rows)
        return getattr(queries, self.name)(
            self.spark, str(self.home / "input"), output=str(self.home / "output")
        )


@pytest.mark.parametrize("name", STREAMED_TABLE)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, tmp_path, hostile_dir, monkeypatch, name
):
    tables = make_adversarial_tables(seed=1)
    rows = tables[STREAMED_TABLE[name]]
    random.Random(2).shuffle(rows)
    harness = StreamHarness(spark, tmp_path, name)
    for static_table in ("price_list", "customer_accounts"):
        harness.add(static_table, tables[static_table])
    original_process = StreamJob._process

    def crash_after_write(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        raise SimulatedCrash

    harness.send(*rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "_process", crash_after_write)
        harness.send(*rows[1::3])
    assert_matches_sql(
        harness.send(*rows[2::3]), hostile_dir, getattr(sql, name.upper())
    )


@pytest.mark.parametrize(
    "store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_large_placement_is_removed_by_credit_and_restored_by_added_cost(
    spark, tmp_path, configure, store
):
    configure(
        {"spark.sql.streaming.stateStore.providerClass": f"{STATE_STORES}.{store}"}
    )
    harness = StreamHarness(spark, tmp_path, "stream_large_placement_watch")
    assert rows_of(
        harness.send(tool("2026-02-02", 600, parentname=None)), "tfa_gp"
    ) == [(-600,)]
    assert rows_of(harness.send(tool("2026-02-03", -100, parentname=None))) == []
    assert rows_of(
        harness.send(tool("2026-02-01", 0.01, parentname=None)), "row_count", "tfa_gp"
    ) == [(3, -500.01)]


def test_only_newer_change_restores_deleted_line(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_line_upserts")
    assert rows_of(harness.send(change(5, 1, "D"))) == []
    assert rows_of(harness.send(change(4, 1, "U"))) == []
    assert rows_of(
        harness.send(change(6, 1, "U", sales_amt=None)), "change_id", "sales_amt"
    ) == [(6, None)]


def test_deduplicates_reloaded_lines_but_keeps_changed_lines(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_daily_sales_once")
    harness.send(make_sale(master2=None, gl_code="A"))
    result_df = harness.send(
        make_sale(master2=None, gl_code="A", loaded_at="2030-01-01T00:00"),
        make_sale(master2="A", gl_code=None),
    )
    assert rows_of(result_df, "line_count", "revenue") == [(2, 200)]


def test_order_matches_placement_two_months_earlier_without_affecting_others(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "stream_placement_followup")
    harness.send(
        tool("2026-01-29", 1),
        tool("2026-01-30", 1),
        tool("2026-03-31", 1),
        make_sale("2026-04-02"),
    )
    followup_df = harness.send(make_sale("2026-03-01")).orderBy("placed_on")
    assert rows_of(followup_df, "order_rows") == [(0,), (1,), (1,)]


def test_job_starts_on_empty_directory_and_updates_after_each_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_monthly_margin")
    (tmp_path / "input" / "margin_fact.parquet").mkdir(parents=True)
    job = build_job(
        "monthly_margin", Tables(spark, tmp_path / "input"), str(tmp_path / "output")
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        for line_count in (1, 2):
            harness.add("margin_fact", [make_sale()])
            query.processAllAvailable()
            assert rows_of(job.result(), "row_count", "revenue") == [
                (line_count, 100 * line_count)
            ]
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("stream_line_upserts", 1),
        ("stream_placement_followup", 1),
        ("stream_daily_sales_once", 2),
    ],
)
def test_single_row_batch_writes_incrementally_to_large_table(
    spark, tmp_path, name, written
):
    def make_row(index: int) -> dict:
        is_change = STREAMED_TABLE[name] == "ledger_changes"
        return (
            change(index, index % 1000)
            if is_change
            else make_sale(line_id=index, parentname=str(index % 1000))
        )

    harness = StreamHarness(spark, tmp_path, name)
    harness.send(*map(make_row, range(1000)))
    initial_count = count_rows_on_disk(tmp_path / "output")
    harness.send(make_row(1000))
    assert count_rows_on_disk(tmp_path / "output") - initial_count == written


@pytest.mark.parametrize("name", ["stream_line_upserts", "stream_placement_followup"])
def test_compaction_preserves_result(spark, tmp_path, hostile_dir, monkeypatch, name):
    monkeypatch.setattr(
        StoredTable, "compact", partialmethod(StoredTable.compact, max_writes=1)
    )
    rows = make_adversarial_tables(seed=1)[STREAMED_TABLE[name]]
    harness = StreamHarness(spark, tmp_path, name)
    harness.send(*rows[1::2])
    assert_matches_sql(
        harness.send(*rows[::2]), hostile_dir, getattr(sql, name.upper())
    )


def test_invalid_file_fails_job_and_is_processed_once_fixed(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_monthly_margin")
    late_file = tmp_path / "input/margin_fact.parquet/late.parquet"
    harness.add("margin_fact", [make_sale()])
    job = build_job(
        "monthly_margin", Tables(spark, tmp_path / "input"), str(tmp_path / "output")
    )
    pq.write_table(
        create_arrow_table("margin_fact", [make_sale()]).drop_columns("cogs_amt"),
        late_file,
    )
    with pytest.raises(StreamingQueryException, match="cogs_amt is missing"):
        job.catch_up()
    assert job.result().isEmpty()
    pq.write_table(create_arrow_table("margin_fact", [make_sale()]), late_file)
    assert rows_of(job.catch_up(), "row_count", "gp") == [(2, 80)]
