"""Rows already clustered by month are written without a shuffle, and none are lost or duplicated."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from marginscope.operators import joins
from marginscope.plans import spellings
from marginscope.plans.maintenance import apply_changes
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.locality import IN_PLACE, mark_in_place
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    change,
    fact_of,
    create_input_df,
    rows_of,
    count_shuffled_rows,
    make_sale,
)

EDGE_CASE_LINES = 2 * [
    make_sale(period_month=month) for month in ("2025-06", "2026-2", "", None)
]


@pytest.fixture
def shuffled(monkeypatch, configure) -> list[int]:
    """Record the shuffled row count of each margin table write and assert that it scans the input at most twice."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        if {"part", "sales_amt"} <= set(writer._df.columns):
            assert (
                writer._df._jdf.queryExecution().sparkPlan().toString().count("/input]")
                <= 2
            )
            counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return counts


def make_month_lines(month: str | None, first_id: int = 0) -> list[dict]:
    """Build 50 sales lines for the given month, in descending line_id order."""
    return [
        make_sale(period_month=month, line_id=first_id + 50 - offset)
        for offset in range(50)
    ]


def write_and_read_parquet(
    spark, directory: Path, *lines_per_file: list[dict], **options
) -> DataFrame:
    directory.mkdir()
    for index, lines in enumerate(lines_per_file):
        pq.write_table(
            create_arrow_table("margin_fact", lines),
            directory / f"{index}.parquet",
            **options,
        )
    return spark.read.parquet(str(directory))


def test_shuffles_only_rows_outside_dominant_month_of_task(spark, tmp_path, shuffled):
    months = ("2026-01", "2026-02", "2026-02", None)
    lines_per_file = (
        2 * make_month_lines(month) + [{"period_month": month}] + EDGE_CASE_LINES
        for month in months
    )
    fact_df = write_and_read_parquet(spark, tmp_path / "input", *lines_per_file)
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.overwrite(fact_df)
    assert_same_rows(table.read().collect(), fact_df.collect())
    assert shuffled == [4 * len(EDGE_CASE_LINES) - 2]
    assert [
        len(table.read([month]).inputFiles())
        for month in ("2025-06", "2026-01", "2026-02")
    ] == [1, 1, 2]
    assert table.selling_days() == {"2025-06": 1, "2026-01": 1, "2026-02": 1}
    for part_file in (tmp_path / "table").rglob("part-*.parquet"):
        line_ids = pq.ParquetFile(part_file).read()["line_id"].drop_null().to_pylist()
        assert line_ids == sorted(line_ids)


def test_writes_one_file_per_month_when_input_has_no_dominant_month(spark, tmp_path):
    lines = [make_sale(period_month=f"2025-0{month}") for month in range(1, 7)]
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.overwrite(
        write_and_read_parquet(spark, tmp_path / "input", lines, lines, lines)
    )
    assert (table.read().count(), len(table.read().inputFiles())) == (18, 6)
    table.overwrite(write_and_read_parquet(spark, tmp_path / "empty", []))
    assert table.partitions == []


def test_in_place_flags_are_stable_when_file_splits_change(spark, tmp_path, configure):
    lines = (
        make_month_lines("2026-01")
        + make_month_lines("2026-02")[1:]
        + [make_sale("2026-01-05", line_id=99)]
    )
    fact_df = write_and_read_parquet(
        spark, tmp_path / "input", lines, row_group_size=50
    )
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    flagged_df = mark_in_place(fact_df)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert rows_of(flagged_df.filter(~flagged_df[IN_PLACE]), "line_id") == [(99,)]
    assert flagged_df.count() == len(lines)


def test_rows_not_read_directly_from_files_are_not_flagged(spark, tmp_path):
    fact_df = write_and_read_parquet(
        spark, tmp_path / "input", make_month_lines("2026-01")
    )
    for df in (
        fact_df.repartition(3),
        fact_df.distinct(),
        fact_df.filter("rand() < 0.9"),
        fact_of(spark, EDGE_CASE_LINES),
    ):
        assert mark_in_place(df).filter(IN_PLACE).isEmpty()


def test_merge_does_not_shuffle_rows_retained_in_month_partition(
    spark, empty_dir, tmp_path, shuffled
):
    lines = 2 * make_month_lines("2026-01", first_id=100)
    lines += [
        make_sale("2026-01-05", line_id=None),
        make_sale(None),
        make_sale(None, line_id=2),
    ]
    table = MonthlyTable(spark, str(tmp_path))
    table.overwrite(fact_of(spark, lines))
    changes_df = create_input_df(
        spark, "ledger_changes", [change(1, 101, "D"), change(2, 2, "D")]
    )
    apply_changes(Tables(spark, empty_dir, ledger_changes=changes_df), table)
    retained_lines = [line for line in lines if line["line_id"] not in (101, 2)]
    assert_same_rows(table.read().collect(), fact_of(spark, retained_lines).collect())
    assert shuffled[1:] == [1]


@pytest.mark.parametrize(
    ("broadcast_bytes", "slot_bits", "most_shuffled"),
    [(joins.BROADCAST_BYTES, 20, 11), (-1, 20, 51), (joins.BROADCAST_BYTES, 0, 112)],
    ids=["few changes", "too many to broadcast", "all in one slot"],
)
def test_standardize_spellings_shuffles_only_changed_and_unclustered_rows(
    spark,
    tmp_path,
    shuffled,
    monkeypatch,
    configure,
    broadcast_bytes,
    slot_bits,
    most_shuffled,
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(spellings, "_SLOT_BITS", slot_bits, raising=False)
    unchanged = 2 * make_month_lines("2026-02") + [
        {"period_month": "2026-02"},
        make_sale(None),
        make_sale(period_month=""),
    ]
    misspelled = 2 * [
        make_sale(parentname="alder "),
        make_sale(period_month="2026-2"),
        make_sale(customer_type="dealer"),
    ]
    standardized = 2 * [make_sale(), make_sale(), make_sale(customer_type="DEALER")]
    table = MonthlyTable(spark, str(tmp_path / "table"))
    spellings.standardize_spellings(
        write_and_read_parquet(spark, tmp_path / "input", unchanged + misspelled), table
    )
    assert_same_rows(
        table.read().collect(), fact_of(spark, unchanged + standardized).collect()
    )
    # Eight of the 109 rows must be shuffled, either once or per shuffle join, as must the hash slots of three changes.
    assert shuffled[0] <= most_shuffled
