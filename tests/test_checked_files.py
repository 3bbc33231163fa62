"""Each input file is validated and indexed once, at a cost that is independent of the number of files."""

from __future__ import annotations

import os
import uuid
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from marginscope.reports import REPORT_NAMES, ReportArguments, run_report
from marginscope.sources import SchemaMismatch, Tables, footers, layouts, records
from marginscope.sources.schemas import MARGIN_FACT
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    control,
    fact_of,
    create_input_df,
    count_spark_jobs,
    count_exploded_rows,
    rows_of,
    make_sale,
    tool,
)

LINES = create_arrow_table("margin_fact", [make_sale(), {}])


@pytest.fixture
def folder(tmp_path) -> Path:
    (table_dir := tmp_path / "sales + 100% é").mkdir()
    return table_dir


@pytest.fixture(params=["pyarrow can open it", "only Spark can open it"])
def location(request, spark, folder) -> str:
    if request.param == "pyarrow can open it":
        return str(folder)
    cluster = f"c{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster}.link./mount", folder.parent.as_uri()
    )
    return f"viewfs://{cluster}/mount/{folder.name}"


def write_parquet_files(folder: Path, num_files: int) -> None:
    for _ in range(num_files):
        pq.write_table(LINES, folder / f"{uuid.uuid4().hex}.parquet")


def test_validating_many_files_uses_few_jobs_and_is_cached(
    spark, folder, location, monkeypatch
):
    write_parquet_files(folder, 200)
    assert (
        count_spark_jobs(spark, lambda: Tables(spark, margin_fact=location).fact) < 30
    )
    monkeypatch.delattr(layouts, "with_layouts")
    assert (
        count_spark_jobs(
            spark, lambda: Tables(spark.newSession(), margin_fact=location).fact
        )
        < 8
    )


def test_late_arriving_invalid_file_is_rejected_until_fixed(spark, folder, location):
    write_parquet_files(folder, 3)
    Tables(spark, margin_fact=location).read("margin_fact")
    pq.write_table(LINES.drop_columns("cogs_amt"), folder / "late.parquet")
    os.utime(folder / "late.parquet", (1e9, 1e9))
    for _ in range(2):
        with pytest.raises(
            SchemaMismatch, match="late.parquet.*: cogs_amt is missing$"
        ):
            Tables(spark, margin_fact=location).read("margin_fact")
    pq.write_table(LINES, folder / "late.parquet")
    assert Tables(spark, margin_fact=location).fact.count() == 8


def test_type_mismatch_error_names_the_column(spark, folder, location):
    write_parquet_files(folder, 2)
    as_doubles = LINES.drop_columns("sales_amt").append_column(
        "sales_amt", [[1.0, None]]
    )
    pq.write_table(as_doubles, folder / "rounded.parquet")
    with pytest.raises(
        SchemaMismatch,
        match=r"rounded.parquet.*sales_amt is double, not decimal\(18,2\)",
    ):
        Tables(spark, margin_fact=location).read("margin_fact")


def test_audit_lists_all_errors_and_validates_only_new_files(spark, folder, location):
    (partition_dir := folder / "period_month=2026-02").mkdir()
    valid_table = LINES.drop_columns("period_month")
    pq.write_table(valid_table, partition_dir / "first.parquet")
    Tables(spark, margin_fact=location).read("margin_fact")
    pq.write_table(valid_table.slice(1), partition_dir / "nulls.parquet")
    pq.write_table(
        valid_table.drop_columns(["is_tfa", "loaded_at"]),
        partition_dir / "unflagged.parquet",
    )
    pq.write_table(
        valid_table.drop_columns(["line_id", "master2"]),
        partition_dir / "unnamed.parquet",
    )
    files = rows_of(
        Tables(spark, margin_fact=location).audit_files("margin_fact"),
        "path",
        "is_new",
        "fault",
    )
    assert sorted((Path(path).stem, *rest) for path, *rest in files) == [
        ("first", False, None),
        ("nulls", True, None),
        ("unflagged", True, "is_tfa is missing; loaded_at is missing"),
        ("unnamed", True, "line_id is missing; master2 is missing"),
    ]


def test_missing_columns_are_reported_once_per_file_regardless_of_row_count(
    spark, folder
):
    lines = create_arrow_table(
        "margin_fact", [*(make_sale(line_id=line_id) for line_id in range(500)), {}]
    )
    pq.write_table(lines, folder / "sound.parquet")
    pq.write_table(
        lines.drop_columns(["is_tfa", "suggested_amt"]), folder / "faulty.parquet"
    )
    files = layouts.ValidatedFiles(spark, str(folder), MARGIN_FACT).listing
    invalid_df = footers.find_files_missing_columns(
        spark, str(folder), MARGIN_FACT, footers.collect_fingerprints(files)
    )
    assert rows_of(invalid_df) == [
        (f"file:{folder}/faulty.parquet", "is_tfa is missing; suggested_amt is missing")
    ]
    assert 0 < count_exploded_rows(invalid_df) < 2 * len(MARGIN_FACT)


def test_truncated_file_is_rejected(spark, folder):
    write_parquet_files(folder, 1)
    # Truncate the file to simulate an interrupted transfer.
    (folder / "torn.parquet").write_bytes(next(folder.iterdir()).read_bytes()[:-20])
    with pytest.raises(SchemaMismatch, match="torn.parquet.*no complete Parquet file"):
        Tables(spark, margin_fact=str(folder)).read("margin_fact")


def test_validation_cache_is_optional_and_uses_configured_path(
    spark, folder, tmp_path, configure, monkeypatch
):
    write_parquet_files(folder, 2)
    pq.write_table(LINES.drop_columns("cogs_amt"), folder / "uncosted.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        SchemaMismatch, match="cogs_amt"
    ):
        for module in (layouts, records):
            patch.setattr(module, "can_stage", lambda _: False)
        Tables(spark, margin_fact=str(folder)).read("margin_fact")

    configure({records.RECORD_SETTING: str(tmp_path / "record")})
    Tables(spark, absent=["cogs_amt"], margin_fact=str(folder)).read("margin_fact")
    assert pq.read_table(tmp_path / "record")["fault"].to_pylist() == [""] * 3
    assert len(list(folder.iterdir())) == 3


def load(folder: Path, name: str, *lines: dict) -> None:
    """Write a Parquet file with a unique modification time, earlier than that of any existing file."""
    pq.write_table(
        create_arrow_table("margin_fact", lines), file := folder / f"{name}.parquet"
    )
    mtime = 1e9 - 10 * len(list(folder.iterdir())) - len(lines)
    os.utime(file, (mtime, mtime))


def corrupt_file(file: Path) -> None:
    """Zero out a file, preserving its size and modification time, so that any query that opens it fails."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_month_index_skips_files_outside_requested_months(spark, folder, location):
    load(
        folder,
        "old",
        make_sale("2024-01-05"),
        make_sale(period_month=""),
        make_sale(period_month="2026-2"),
        {},
    )
    load(
        folder,
        "recent",
        make_sale("2026-01-30"),
        make_sale("2026-02-02"),
        make_sale("2026-02-02"),
    )
    load(folder, "empty")
    open_tables = partial(Tables, spark, absent=["txn_id"], margin_fact=location)
    assert open_tables().index_months().count() == 6
    corrupt_file(folder / "old.parquet")

    def get_february_counts() -> tuple[int, int | None]:
        tables = open_tables()
        return tables.fact_of(
            col("period_month") == "2026-02"
        ).count(), tables.selling_days().get("2026-02")

    assert get_february_counts() == (2, 1)
    load(folder, "late", make_sale("2026-02-03"))
    load(
        folder,
        "empty",
        make_sale("2026-02-03"),
        make_sale(None, period_month="2026-02"),
    )
    assert get_february_counts() == (5, None)
    index_df = open_tables().index_months().filter("period_month >= '2026'")
    assert sorted(rows_of(index_df)) == [
        ("2026-01", 1, 0, 1, 1),
        ("2026-02", 3, 2, 5, 2),
        ("2026-2", 1, 0, 1, 1),
    ]
    (folder / "recent.parquet").unlink()
    assert get_february_counts() == (3, 1)
    assert open_tables().fact_of(col("period_month") == "1999-01").isEmpty()


def test_all_reports_return_same_rows_with_and_without_index(spark, folder):
    days = ("2023-05-02", "2025-11-03", "2026-01-05", "2026-02-02", "2026-02-03")
    lines_by_day = {
        day: [make_sale(day), tool(day, 900), make_sale(day, period_month="")]
        for day in days
    }
    for day, lines in lines_by_day.items():
        load(folder, day, *lines)
    control_df = create_input_df(spark, "report_control", [control()])
    indexed = Tables(spark, margin_fact=str(folder), report_control=control_df)
    unindexed = Tables(
        spark,
        margin_fact=fact_of(spark, sum(lines_by_day.values(), [])),
        report_control=control_df,
    )
    indexed.index_months()
    corrupt_file(folder / "2023-05-02.parquet")

    arguments = ReportArguments(account_name="alder", today=date(2026, 3, 10))
    for name in REPORT_NAMES:
        actual, expected = (
            run_report(name, tables, arguments).collect()
            for tables in (indexed, unindexed)
        )
        assert actual
        assert_same_rows(actual, expected)
    placements_df = run_report("tfa_analysis", indexed).filter(
        "record_type = 'LARGE_PLACEMENT'"
    )
    assert rows_of(placements_df, "is_new_customer") == [(False,), (False,)]


def test_indexing_requires_a_directory(spark, folder):
    load(folder, "single", make_sale())
    with pytest.raises(ValueError, match="not a folder"):
        Tables(spark, margin_fact=str(folder / "single.parquet")).index_months()
