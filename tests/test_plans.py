"""Test batch job output, crash recovery and idempotency."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginscope.operators import joins
from marginscope.plans import fact_build, maintenance, nightly
from marginscope.plans.extract_load import ExtractStore
from marginscope.plans.requests import process_requests
from marginscope.reports import ReportArguments, run_report
from marginscope.reports.periods import AmbiguousControlError
from marginscope.reports.registry import PERIOD_REPORTS
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.files import SharedPath
from marginscope.sources.json_records import to_json_lines
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    change,
    control,
    fact_of,
    get_final_plan,
    create_input_df,
    rows_of,
    make_sale,
    stop,
    tool,
    write_input_tables,
)

TUESDAY = date(2026, 3, 10)
SATURDAY = date(2026, 3, 14)

MASTER_DATA = {
    "customer_accounts": [
        {
            "account_id": 1,
            "parent_account_id": 2,
            "account_name": "Alder Yard",
            "customer_type": "DEALER",
        },
        {"account_id": 2, "account_name": "Alder", "customer_type": "INDUSTRIAL"},
    ],
    "product_catalog": [{"product_id": 1, "item_sn2": "N1", "is_service": False}],
    "price_list": [
        {
            "price_id": 1,
            "product_id": 1,
            "effective_from": "2026-02-10",
            "unit_price": 9,
        },
        {
            "price_id": 2,
            "product_id": 1,
            "effective_from": "2026-02-10",
            "unit_price": "10.01",
        },
        {
            "price_id": 3,
            "product_id": 1,
            "effective_from": "2026-02-11",
            "unit_price": 99,
        },
    ],
    "branches": [{"branch_id": 1, "price_branch_region": "Lakes"}],
}


def read_output_records(output_dir: Path) -> list[dict]:
    return [
        json.loads(line)
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_bytes().splitlines()
    ]


def get_part_file_mtimes(output_dir: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")}


def test_materialize_overwrites_existing_table(spark, tmp_path):
    def build_fact(name, *changes):
        input_dir = write_input_tables(
            tmp_path / name, ledger_changes=changes, **MASTER_DATA
        )
        table = MonthlyTable(spark, str(tmp_path / "table"))
        fact_build.materialize(Tables(spark, input_dir), table)
        return table.read()

    build_fact("first", change(1, 7), change(2, 8, period_month="2025-01"))
    rebuilt_df = build_fact(
        "second",
        change(3, 7, "U", period_month="2026-03", sales_qty="-0.5", agreement_id=5),
        change(1, 7),
    )
    columns = (
        "line_id",
        "parentname",
        "customer_type",
        "suggested_amt",
        "is_tfa",
        "is_period_crossover",
        "loaded_at",
    )
    assert rows_of(rebuilt_df, *columns) == [
        (7, "Alder", "DEALER", -5.01, True, True, datetime(2026, 3, 10, 8))
    ]


def test_refresh_replaces_only_months_with_new_rows(spark, tmp_path, monkeypatch):
    last_refresh = datetime(2026, 3, 1)
    old_rows = [
        make_sale(period_month=month, loaded_at="2026-02-28T23:59:59")
        for month in ("2026-01", "2026-02", "", None)
    ]
    new_rows = [
        make_sale(period_month=month, loaded_at=last_refresh)
        for month in ("2026-02", "2026-02", "2026-03", None)
    ]
    source_df = fact_of(spark, old_rows + new_rows)
    table = MonthlyTable(spark, str(tmp_path))
    table.overwrite(fact_of(spark, old_rows))
    unchanged_partitions = table.partitions_of(
        source_df.filter("period_month IN ('2026-01', '')")
    )
    files_before = set(table.read(unchanged_partitions).inputFiles())

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "create_json", stop)
        maintenance.refresh_months(source_df, table, last_refresh)
    for _ in range(2):
        table = MonthlyTable(spark, str(tmp_path))
        summary_df = maintenance.refresh_months(source_df, table, last_refresh)
        assert_same_rows(table.read().collect(), source_df.collect())
    assert set(table.read(unchanged_partitions).inputFiles()) == files_before
    assert_same_rows(
        rows_of(summary_df, "period_month", "row_count", "new_rows", "replaced"),
        [
            ("2026-01", 1, 0, False),
            ("2026-02", 3, 2, True),
            ("2026-03", 1, 1, True),
            ("", 1, 0, False),
            (None, 2, 1, True),
        ],
    )


def test_merge_applies_upserts_and_deletes_to_affected_partitions_only(
    spark, tmp_path, monkeypatch
):
    dates_and_ids = [("2025-11-03", 1), ("2025-12-03", 2), ("2026-01-03", 3), (None, 3)]
    existing_rows = [make_sale(day, line_id=line_id) for day, line_id in dates_and_ids]
    changes = [
        change(12, 2, "D"),
        change(11, 2, "U"),
        change(13, 3, "U", sales_amt=5),
        change(14, 4),
        change(14, 4),
    ]
    tables = Tables(
        spark,
        write_input_tables(tmp_path / "input", ledger_changes=changes, **MASTER_DATA),
    )
    table = MonthlyTable(spark, str(tmp_path / "table"))
    table.overwrite(fact_of(spark, existing_rows))
    november_files = table.read(["2025-11"]).inputFiles()

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SharedPath, "create_json", stop)
        maintenance.merge_changes(tables, table)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "replace", stop)
        maintenance.merge_changes(tables, table)
    for _ in range(2):
        table = MonthlyTable(spark, str(tmp_path / "table"))
        maintenance.merge_changes(tables, table)
        merged_rows = rows_of(
            table.read(), "line_id", "period_month", "sales_amt", "price_branch_region"
        )
        assert sorted(merged_rows) == [
            (1, "2025-11", 100, "East"),
            (3, "2026-02", 5, "Lakes"),
            (4, "2026-02", 100, "Lakes"),
        ]
    assert table.partitions == ["2025-11", "2026-02"]
    assert table.read(["2025-11"]).inputFiles() == november_files


def test_late_arriving_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, tmp_path
):
    def create_inputs(name, *changes):
        return Tables(
            spark,
            write_input_tables(tmp_path / name, ledger_changes=changes, **MASTER_DATA),
        )

    table = MonthlyTable(spark, str(tmp_path / "table"))
    fact_build.materialize(
        create_inputs(
            "monday", change(20, 1, sales_amt=20), change(21, 2), change(22, 3)
        ),
        table,
    )
    maintenance.merge_changes(create_inputs("tuesday", change(31, 2, "D")), table)
    late_inputs = create_inputs(
        "wednesday",
        change(19, 1, sales_amt=19),
        change(30, 2, "U"),
        change(32, 3, "U", sales_amt=32),
    )
    maintenance.merge_changes(late_inputs, table)
    assert sorted(rows_of(table.read(), "line_id", "sales_amt")) == [(1, 20), (3, 32)]


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.BROADCAST_BYTES, -1], ids=["few repeats", "many repeats"]
)
def test_deduplication_keeps_complete_rows_and_is_idempotent(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    latest_row = make_sale(
        "2026-01-05", parentname="Newest", loaded_at="2026-03-09T02:00"
    )
    table = MonthlyTable(spark, str(tmp_path))
    table.overwrite(
        fact_of(spark, [make_sale(), make_sale(), latest_row, make_sale(line_id=2)])
    )
    assert sorted(rows_of(maintenance.remove_repeats(table.read(), table))) == [
        ("2026-01", 1, 0, 100, 0),
        ("2026-02", 1, 2, 100, 200),
    ]
    assert_same_rows(
        table.read().collect(),
        fact_of(spark, [latest_row, make_sale(line_id=2)]).collect(),
    )
    assert (
        maintenance.remove_repeats(table.read(), table)
        .filter("removed_rows > 0")
        .isEmpty()
    )


def test_interrupted_extract_load_resumes_without_duplicates(
    spark, tmp_path, monkeypatch
):
    # The last payload is intentionally truncated.
    payloads = [
        '{"PERIOD_MONTH": "2026-02"}',
        '{"PERIOD_MONTH": "2026-02"}',
        "{}",
        '{"PERIOD',
    ]
    records = [
        {"record_id": record_id, "file_name": "a", "payload": payload}
        for record_id, payload in enumerate(payloads)
    ]
    extract_df = create_input_df(spark, "fact_extract", records)
    store = ExtractStore(spark, str(tmp_path))
    monkeypatch.setattr(store.quarantine, "append", stop)
    with pytest.raises(SimulatedCrash):
        store.load(extract_df)
    for _ in range(2):
        store = ExtractStore(spark, str(tmp_path))
        store.load(extract_df)
        assert sorted(rows_of(store.loaded.read(), "record_id")) == [(0,), (1,), (2,)]
        assert rows_of(store.quarantine.read()) == [(3, "a", '{"PERIOD', "BAD_JSON")]


@pytest.mark.parametrize(
    ("settings", "run_date"),
    [
        ([], TUESDAY),
        ([control(is_active=False)], TUESDAY),
        ([control(is_active=None)], TUESDAY),
        ([control()], SATURDAY),
    ],
)
def test_nightly_run_writes_nothing_when_not_scheduled(
    spark, tmp_path, settings, run_date
):
    input_dir = write_input_tables(
        tmp_path / "input", report_control=settings, margin_fact=[make_sale()]
    )
    manifest_df = nightly.run_nightly(spark, input_dir, str(tmp_path / "out"), run_date)
    assert (manifest_df.collect(), manifest_df.columns) == (
        [],
        nightly.MANIFEST_SCHEMA.names,
    )
    assert not (tmp_path / "out").exists()


def test_nightly_run_rejects_multiple_control_rows(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, report_control=[control(), control("2026-03")]
    )
    with pytest.raises(AmbiguousControlError):
        nightly.run_nightly(spark, input_dir, str(tmp_path / "out"), TUESDAY)


def test_restarted_nightly_run_builds_only_missing_reports(
    spark, tmp_path, monkeypatch
):
    def run_job(name, current_month):
        settings = control(current_month, send_on_weekends=True)
        lines = [make_sale(), make_sale("2026-01-05"), tool(None, 9)]
        input_dir = write_input_tables(
            tmp_path / name, report_control=[settings], margin_fact=lines
        )
        return nightly.run_nightly(spark, input_dir, str(tmp_path / "out"), SATURDAY)

    run_dir = tmp_path / "out" / "run_date=2026-03-14"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setitem(PERIOD_REPORTS, "margin_summary", stop)
        run_job("first", "2026-02")
    mtimes_after_crash = get_part_file_mtimes(run_dir)
    assert (
        mtimes_after_crash
        and not (run_dir / "manifest").exists()
        and not (run_dir / "margin_summary").exists()
    )

    manifest = run_job("changed settings", "2026-03").collect()
    assert mtimes_after_crash.items() <= get_part_file_mtimes(run_dir).items()
    assert [
        record["PERIOD_MONTH"]
        for record in read_output_records(run_dir / "margin_summary")
    ] == ["2026-01", "2026-02"]
    row_counts = {
        name: len(read_output_records(run_dir / name)) for name in PERIOD_REPORTS
    }
    assert {row.report_name: row.row_count for row in manifest} == row_counts
    assert {tuple(row)[1:-1] for row in manifest} == {
        (SATURDAY, "2026-02", "2026-01", None, 2)
    }

    mtimes_after_restart = get_part_file_mtimes(run_dir)
    assert run_job("again", "2026-02").collect() == manifest
    assert get_part_file_mtimes(run_dir) == mtimes_after_restart


def test_batch_request_output_matches_individual_reports(spark, data_dir, tmp_path):
    cases = {
        1: (
            "top_customers",
            {"region_name": "lakes", "row_limit": 3},
            ReportArguments(region="lakes", limit=3),
        ),
        2: (
            "product_performance",
            {"product_search": "n_il", "month_count": 9},
            ReportArguments(product_search="n_il"),
        ),
        3: (
            "account_history",
            {"account_name": "lumber"},
            ReportArguments(account_name="lumber", today=TUESDAY),
        ),
        4: (
            "margin_history",
            {"month_count": -2},
            ReportArguments(months=-2, today=TUESDAY),
        ),
        5: (
            "subgroup_performance",
            {"channel_name": "Dealer"},
            ReportArguments(channel="Dealer"),
        ),
        6: ("margin_bridge", {}, ReportArguments()),
        7: ("margin_bridge", {"row_limit": 1}, ReportArguments()),
    }
    requests = [
        {"request_id": request_id, "report_name": name, **params}
        for request_id, (name, params, _) in cases.items()
    ]
    requests += [
        {"request_id": 8, "report_name": "account_history"},
        {"request_id": 9, "report_name": "stock"},
    ]
    tables = Tables(
        spark,
        data_dir / "sf0.001",
        report_requests=create_input_df(spark, "report_requests", requests),
    )
    request_log = {
        row.request_id: row
        for row in process_requests(tables, str(tmp_path), TUESDAY).collect()
    }

    for request_id, (name, _, arguments) in cases.items():
        expected = [
            json.loads(row.value)
            for row in to_json_lines(run_report(name, tables, arguments)).collect()
        ]
        actual = [
            record
            for record in read_output_records(tmp_path / "answers" / name)
            if record.pop("REQUEST_ID") == request_id
        ]
        assert actual == expected
        assert request_log[request_id].answer_rows == len(expected) > 0
    assert [
        (request_log[request_id].accepted, request_log[request_id].answer_rows)
        for request_id in (8, 9)
    ] == [(False, 0), (False, 0)]


def test_monthly_table_uses_zstd_compression(spark, tmp_path):
    MonthlyTable(spark, str(tmp_path)).overwrite(fact_of(spark, [make_sale()]))
    [part_file] = tmp_path.rglob("part-*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("most_words", [100, 0])
def test_anti_join_shuffles_retained_rows_only_above_broadcast_threshold(
    spark, empty_dir, tmp_path, monkeypatch, configure, most_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(maintenance, "_MAX_BROADCAST_WORDS", most_words, raising=False)
    retained_ids = [-65, -2, 1, 62, 64, 2**63 - 2]
    deleted_ids = [-(2**63), -64, -1, 0, 63, 2**63 - 1]
    table = MonthlyTable(spark, str(tmp_path))
    table.overwrite(
        fact_of(
            spark,
            [
                make_sale(line_id=line_id)
                for line_id in 2 * (retained_ids + deleted_ids)
            ],
        )
    )
    changes_df = create_input_df(
        spark,
        "ledger_changes",
        [change(seq, line_id, "D") for seq, line_id in enumerate(deleted_ids)],
    )
    plans, original_replace = [], table.replace

    def replace_spy(partitions, rows, folders):
        plans.append(get_final_plan(rows).partition("== Initial Plan ==")[2])
        original_replace(partitions, rows, folders)

    monkeypatch.setattr(table, "replace", replace_spy)
    maintenance.apply_changes(
        Tables(spark, empty_dir, ledger_changes=changes_df), table
    )
    assert sorted(rows_of(table.read(), "line_id")) == [
        (line_id,) for line_id in sorted(2 * retained_ids)
    ]
    assert {
        "Broadcast" in plan_node
        for plan_node in plans[0].splitlines()
        if "LeftAnti" in plan_node
    } == {most_words > 0}
