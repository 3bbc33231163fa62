"""A stored table is synced with its source by copying only the months that differ."""

from __future__ import annotations

import json
import uuid
from contextlib import closing

import pytest

from marginscope import cli
from marginscope.plans.mirror import (
    FrameSource,
    WarehouseSource,
    compare_months,
    sync_months,
)
from marginscope.sources import MonthlyTable
from marginscope.sources.jdbc import WarehouseSettings, read_warehouse_fact
from marginscope.sources.schemas import MARGIN_FACT
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    fact_of,
    rows_of,
    count_rows_on_disk,
    make_sale,
    stop,
    write_input_tables,
)

LINES = [make_sale(f"2025-{month:02d}-03", line_id=month) for month in range(1, 8)]


@pytest.fixture
def table(spark, tmp_path) -> MonthlyTable:
    return MonthlyTable(spark, str(tmp_path / "table"))


@pytest.fixture
def warehouse(spark):
    """Yield connection settings and a SQL execute function for an embedded database with an empty margin table."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    columns = (
        MARGIN_FACT.toDDL()
        .replace("STRING", "VARCHAR(40)")
        .replace("TIMESTAMP_NTZ", "TIMESTAMP")
    )
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        execute = connection.createStatement().execute
        execute(f"CREATE TABLE margins ({columns})")
        yield WarehouseSettings(url), execute


def get_changed_months(result_df) -> dict[str | None, str]:
    rows = result_df.collect()
    assert all(row.asDict().get("agrees", True) for row in rows)
    return {row.period_month: row.status for row in rows if row.status != "UNCHANGED"}


def test_sync_copies_months_with_any_row_difference(spark, tmp_path, table):
    january, february, march, april, may, june, july = LINES
    target = [
        january,
        february,
        {**march, "cogs_amt": None},
        april,
        april,
        may,
        july,
        make_sale(period_month="2025-13"),
    ]
    source = [
        january,
        {**february, "item_name": "Nail"},
        {**march, "sales_amt": None, "cogs_amt": 100},
        april,
    ]
    source += [june, july, make_sale(period_month=None)]
    table.overwrite(fact_of(spark, target))
    assert get_changed_months(
        sync_months(FrameSource(fact_of(spark, source[::-1])), table)
    ) == {
        **dict.fromkeys(["2025-02", "2025-03", "2025-04", None], "CHANGED"),
        "2025-05": "REMOVED",
        "2025-06": "ADDED",
    }
    assert_same_rows(table.read().collect(), fact_of(spark, source).collect())
    assert count_rows_on_disk(tmp_path / "table") == len(target) + 5


def test_interrupted_sync_resumes_with_remaining_months(
    spark, tmp_path, table, monkeypatch
):
    source = FrameSource(fact_of(spark, LINES))
    commits = iter([table.replace])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "replace", lambda *args: next(commits, stop)(*args))
        sync_months(source, table, months_per_commit=5)
    assert get_changed_months(sync_months(source, table)) == {
        "2025-01": "ADDED",
        "2025-02": "ADDED",
    }
    assert count_rows_on_disk(tmp_path / "table") == len(LINES)


def test_month_modified_during_sync_fails_reconciliation(spark, table, monkeypatch):
    source, modified_source = (
        FrameSource(fact_of(spark, lines))
        for lines in (LINES[:2], LINES[:2] + LINES[:1])
    )
    monkeypatch.setattr(source, "rows_of", modified_source.rows_of)
    assert dict(rows_of(sync_months(source, table), "period_month", "agrees")) == {
        "2025-01": False,
        "2025-02": True,
    }


def test_warehouse_sync_fetches_only_months_with_different_totals(
    spark, tmp_path, table, warehouse
):
    settings, execute = warehouse
    months = [f"'2025-0{month}'" for month in range(1, 6)] + [
        "'2025-01 '",
        "''",
        "NULL",
    ]
    values = ", ".join(
        f"({2 * index + offset}, {month}, '2025-01-0{offset + 1}', 9999999999999999.99, false, '2026-03-01 02:00:00.123456')"
        for index, month in enumerate(months)
        for offset in (0, 1, 1)
    )
    execute(
        f"INSERT INTO margins (line_id, period_month, txn_date, sales_amt, is_tfa, loaded_at) VALUES {values}"
    )
    source = WarehouseSource(spark, "margins", settings)
    assert set(get_changed_months(sync_months(source, table)).values()) == {"ADDED"}
    assert get_changed_months(compare_months(source, table)) == {}
    assert source.rows_besides([month.strip("'") for month in months[:5]]).count() == 9

    execute("UPDATE margins SET sales_amt = sales_amt - 0.01 WHERE line_id = 2")
    execute("UPDATE margins SET is_tfa = NULL WHERE line_id = 4")
    execute("DELETE FROM margins WHERE line_id IN (8, 9, 10)")
    assert get_changed_months(sync_months(source, table, since="2025-03")) == {
        "2025-03": "CHANGED",
        "2025-05": "REMOVED",
    }
    assert get_changed_months(sync_months(source, table)) == {
        "2025-02": "CHANGED",
        None: "CHANGED",
    }
    assert_same_rows(
        table.read().collect(),
        read_warehouse_fact(spark, "margins", settings).collect(),
    )
    assert count_rows_on_disk(tmp_path / "table") == 24 + 3 + 3 + 8
    # Simulate a SQL injection attempt.
    with pytest.raises(ValueError, match="not a month"):
        source.cells("2025-01' OR '1' = '1")


def test_cli_dry_run_does_not_modify_table(spark, tmp_path, table, capsys):
    command = [
        "sync",
        "--input",
        write_input_tables(tmp_path / "input", margin_fact=LINES[:1]),
        "--output",
        table.path,
    ]
    for options in (["--dry-run"], [], ["--dry-run"]):
        cli.execute([*command, *options], spark)
    output_records = map(json.loads, capsys.readouterr().out.splitlines())
    assert [record["STATUS"] for record in output_records] == [
        "ADDED",
        "ADDED",
        "UNCHANGED",
    ]
