"""Jobs and views must not use stale or incomplete inputs, and a small change must cause only a small write."""

from __future__ import annotations

from datetime import date

import pytest

from marginscope.plans import fact_build, maintenance, queries, sql
from marginscope.plans.month_close import close_month
from marginscope.plans.requests import process_requests
from marginscope.plans.resuming import OutputConflictError
from marginscope.reports import catalog
from marginscope.sources import MonthlyTable, StoredTable, Tables
from marginscope.sources.schemas import REPORT_CONTROL
from marginscope.sources.stored import unpartitioned
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    change,
    control,
    fact_of,
    create_input_df,
    rows_of,
    count_rows_on_disk,
    make_sale,
    stop,
    write_input_tables,
)


def test_views_reflect_stored_table_updates(spark, tmp_path):
    spark = spark.newSession()
    fact_table = MonthlyTable(spark, str(tmp_path / "fact"))
    control_table = StoredTable(
        spark, str(tmp_path / "control"), REPORT_CONTROL, unpartitioned()
    )
    fact_table.overwrite(fact_of(spark, [make_sale()]))
    control_table.overwrite(create_input_df(spark, "report_control", [control()]))
    tables = Tables(
        spark, margin_fact=fact_table.path, report_control=control_table.path
    )
    catalog.publish_views(tables, ["v_margin_summary"])

    fact_table.replace(
        ["2026-02"], fact_of(spark, [make_sale(sales_amt=777), make_sale("2026-03-02")])
    )
    assert rows_of(
        catalog.run_sql(spark, "SELECT sum(sales_amt) FROM margin_fact")
    ) == [(877,)]
    control_table.overwrite(
        create_input_df(spark, "report_control", [control("2026-03", "2026-02")])
    )
    tables.refresh()
    summary = rows_of(
        catalog.read_view(spark, "v_margin_summary"), "period_label", "blended_revenue"
    )
    assert sorted(summary) == [("COMPARISON", 777), ("CURRENT", 100)]


def test_output_directory_rejects_rerun_with_different_requests_month_or_day(
    spark, tmp_path
):
    def run_requests(ids, month="2026-02", day=10):
        requests_df = create_input_df(
            spark,
            "report_requests",
            [{"request_id": n, "report_name": "report_config"} for n in ids],
        )
        control_df = create_input_df(spark, "report_control", [control(month)])
        tables = Tables(
            spark,
            margin_fact=fact_of(spark, []),
            report_control=control_df,
            report_requests=requests_df,
        )
        return sorted(
            rows_of(
                process_requests(tables, str(tmp_path), date(2026, 3, day)),
                "request_id",
                "answer_rows",
            )
        )

    assert run_requests([1, 2]) == run_requests([2, 1]) == [(1, 1), (2, 1)]
    for overrides in ({"ids": [2, 3]}, {"month": "2026-03"}, {"day": 11}):
        with pytest.raises(OutputConflictError):
            run_requests(**{"ids": [1, 2], **overrides})


def test_month_close_resumes_after_each_stage_without_duplicate_ingestion(
    spark, tmp_path, monkeypatch
):
    # The last payload is intentionally truncated.
    payloads = [
        '{"PERIOD_MONTH": "2026-03", "SALES_AMT": "7", "MASTER2": "FROM A FILE"}'
    ] * 2 + ['{"PERIOD']
    folder = write_input_tables(
        tmp_path / "input",
        margin_fact=[
            make_sale(),
            make_sale(line_id=2),
            make_sale("2026-01-05", line_id=3),
        ],
        report_control=[control()],
        ledger_changes=[change(1, 2, "D"), change(2, 4, period_month="2026-03")],
        fact_extract=[
            {"record_id": n, "file_name": "a", "payload": text}
            for n, text in enumerate(payloads)
        ],
    )
    spark = spark.newSession()
    output = str(tmp_path / "closed")
    read_view = catalog.read_view
    for reads_before_crash in (0, 1, 1, 1):
        reads = iter([read_view] * reads_before_crash)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(
                catalog,
                "read_view",
                lambda *args, reads=reads: next(reads, stop)(*args),
            )
            queries.month_close_run(spark, folder, output=output)
    for _ in range(2):
        assert_matches_sql(
            queries.month_close_run(spark, folder, output=output),
            folder,
            sql.MONTH_CLOSE_RUN,
        )

    assert (
        rows_of(spark.table("margin_fact").filter("line_id < 0"), "master2")
        == [("FROM A FILE",)] * 2
    )
    assert sorted(rows_of(spark.table("v_margin_summary"), "period_month")) == [
        ("2026-02",),
        ("2026-03",),
    ]
    with pytest.raises(OutputConflictError):
        close_month(Tables(spark, folder), output, "2026-04", "2026-03")


def test_merging_one_change_writes_only_its_month_and_one_metadata_row(spark, tmp_path):
    initial_changes = [
        change(n, n, period_month="2026-01" if n < 3 else "2026-02") for n in range(500)
    ]
    table = MonthlyTable(spark, str(tmp_path / "table"))
    fact_build.materialize(
        Tables(
            spark,
            write_input_tables(tmp_path / "first", ledger_changes=initial_changes),
        ),
        table,
    )
    rows_before = count_rows_on_disk(tmp_path / "table")
    changes = [change(900, 1, "U", period_month="2026-01")]
    maintenance.apply_changes(
        Tables(spark, write_input_tables(tmp_path / "second", ledger_changes=changes)),
        table,
    )
    assert count_rows_on_disk(tmp_path / "table") - rows_before == 3 + 1


def test_merge_rewrites_only_batches_containing_changed_lines(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.append(
        fact_of(spark, [make_sale("2026-02-02", line_id=n) for n in range(300)])
    )
    table.append(
        fact_of(
            spark,
            [
                make_sale("2026-02-03", line_id=300),
                make_sale("2026-02-04", line_id=301),
            ],
        )
    )

    def merge_and_count_written_rows(*changes: dict) -> int:
        rows_before = count_rows_on_disk(tmp_path / "table/data")
        maintenance.apply_changes(
            Tables(
                spark,
                write_input_tables(
                    tmp_path / f"feed{rows_before}", ledger_changes=changes
                ),
            ),
            table,
        )
        return count_rows_on_disk(tmp_path / "table/data") - rows_before

    assert merge_and_count_written_rows(change(1, 400), change(2, 401)) == 2
    assert (
        merge_and_count_written_rows(
            change(3, 301, "U", sales_amt=7), change(4, 400, "D")
        )
        == 3
    )
    recent_df = table.read().filter("line_id >= 299")
    assert sorted(rows_of(recent_df, "line_id", "sales_amt")) == [
        (299, 100),
        (300, 100),
        (301, 7),
        (401, 100),
    ]
    assert table.read().count() == 303 and table.selling_days() == {"2026-02": 3}
