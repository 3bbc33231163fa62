"""Requests for additive reports share one scan of the margin table and match the standalone results."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from marginscope.plans.requests import process_requests
from marginscope.reports import ReportArguments, run_report
from marginscope.sources import Tables
from marginscope.sources.json_records import to_json_lines
from tests.support import control, make_sale, tool, write_input_tables

TODAY = date(2026, 3, 10)

REPORTS = (
    "margin_summary",
    "margin_history",
    "margin_bridge",
    "channel_performance",
    "subgroup_performance",
    "regional_performance",
    "tfa_analysis",
)

EDGE_CASE_LINES = [
    *(
        {**line, column: None}
        for line in (
            make_sale(),
            make_sale("2026-01-05", customer_type="DEALER"),
            make_sale("2024-03-04"),
            tool("2026-02-03", 900),
        )
        for column in line
    ),
    *2
    * [
        make_sale("2026-02-04", is_service=True),
        make_sale("2026-01-30", period_month="2026-02", is_period_crossover=True),
    ],
    *(
        make_sale(period_month=month, sales_amt=-7.25)
        for month in ("", "2026-2", "2024-02", "2027-01")
    ),
    *(tool("2026-02-05", 2500, parentname=name) for name in ("Birch", "Cedar")),
    tool("2025-02-03", 5, parentname="Birch"),
    tool("2025-06-02", 5, parentname="Cedar", gl_code="PARTS"),
]


def make_tables_with_requests(spark, path, reports, lines, settings) -> Tables:
    requests = [
        {"request_id": request_id, "report_name": name, "month_count": 24}
        for request_id, name in enumerate(reports)
    ]
    return Tables(
        spark,
        write_input_tables(
            path, margin_fact=lines, report_requests=requests, report_control=settings
        ),
    )


def test_seven_reports_scan_the_margin_table_once(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = []

    def track_scans(original_write):
        def record_and_write(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            scans.extend(re.findall(r"FileScan.*margin_fact\.parquet", plan))
            original_write(writer, *args, **kwargs)

        return record_and_write

    for file_format in ("parquet", "json"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            track_scans(getattr(DataFrameWriter, file_format)),
        )
    tables = make_tables_with_requests(
        spark, tmp_path / "input", REPORTS, EDGE_CASE_LINES, [control()]
    )
    assert process_requests(tables, str(tmp_path / "out"), TODAY).filter(
        "answer_rows > 0"
    ).count() == len(REPORTS)
    assert len(scans) == 1


@pytest.mark.parametrize(
    ("reports", "lines", "settings"),
    [
        (REPORTS, EDGE_CASE_LINES, [control()]),
        (REPORTS[-2:], EDGE_CASE_LINES, [control("2026-02", "2026-2")]),
        (REPORTS[:2], EDGE_CASE_LINES, []),
        (REPORTS[1:3], [], [control()]),
        (REPORTS[:2], 20 * [make_sale(sales_amt="9999999999999999.99")], [control()]),
    ],
    ids=[
        "odd lines",
        "malformed month and no history",
        "no settings",
        "no lines",
        "huge amounts",
    ],
)
def test_shared_scan_results_match_standalone_reports(
    spark, tmp_path, reports, lines, settings
):
    tables = make_tables_with_requests(
        spark, tmp_path / "input", reports, lines, settings
    )
    process_requests(tables, str(tmp_path / "out"), TODAY)
    for request_id, name in enumerate(reports):
        expected_df = to_json_lines(
            run_report(name, tables, ReportArguments(months=24, today=TODAY))
        )
        part_files = sorted((tmp_path / "out" / "answers" / name).glob("part-*"))
        actual_records = [
            json.loads(json_line)
            for part_file in part_files
            for json_line in part_file.read_bytes().splitlines()
        ]
        assert actual_records == [
            {"REQUEST_ID": request_id, **json.loads(row.value)}
            for row in expected_df.collect()
        ]
