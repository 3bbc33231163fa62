from __future__ import annotations

import json
import uuid
from contextlib import closing

import pytest

from marginscope.cli import main
from marginscope.saved import get_saved_queries
from marginscope.sources import MonthlyTable
from marginscope.sources.schemas import MARGIN_FACT
from tests.support import change, control, rows_of, make_sale, write_input_tables


@pytest.fixture
def folder(tmp_path) -> str:
    lines = [
        make_sale(),
        make_sale(line_id=2, parentname="Birch", sales_amt=300),
        make_sale("2026-01-05", line_id=3),
    ]
    changes = [change(1, 2, "D")]
    return write_input_tables(
        tmp_path / "input",
        margin_fact=lines,
        report_control=[control()],
        ledger_changes=changes,
    )


@pytest.fixture
def run(spark, folder, capsys):
    def run_cli(*args: str) -> list[dict]:
        assert main([*args, "--input", folder]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_report_prints_json_lines(run):
    (record,) = run("report", "top_customers", "--limit", "1", "--region", "EAST")
    assert (record["PARENTNAME"], record["REVENUE"], record["DISTINCT_PRODUCTS"]) == (
        "Birch",
        "300.00",
        1,
    )


def test_sql_queries_views_and_binds_parameters(run):
    statement = (
        "SELECT blended_revenue FROM v_margin_summary WHERE period_label = :label"
    )
    assert run("sql", statement, "--value", "label=CURRENT") == [
        {"BLENDED_REVENUE": "400.00"}
    ]


def test_reports_run_on_refreshed_and_merged_table(run, tmp_path):
    table_path = str(tmp_path / "table")
    assert len(run("refresh", "--output", table_path)) == 2
    assert (
        sum(month["ROWS_REMOVED"] for month in run("merge", "--output", table_path))
        == 1
    )
    customers = run("report", "top_customers", "--table", f"margin_fact={table_path}")
    assert [record["PARENTNAME"] for record in customers] == ["Alder"]


def test_standardized_table_supports_line_lookup_and_catalog_registration(
    spark, run, tmp_path
):
    table_path = str(tmp_path / "table")
    table_name = f"margins_{uuid.uuid4().hex}"
    assert run("audit-files", "margin_fact") == []
    run("standardize", "--output", table_path)
    assert [
        record["LINE_ID"]
        for record in run("find-lines", "3", "77", "--output", table_path)
    ] == [3]
    run("register", table_name, "--output", table_path)
    assert spark.table(table_name).count() == 3


def test_warehouse_import_overwrites_stored_months(spark, run, tmp_path, monkeypatch):
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    table_path = str(tmp_path / "table")
    columns = (
        MARGIN_FACT.toDDL()
        .replace("STRING", "VARCHAR(99)")
        .replace("TIMESTAMP_NTZ", "TIMESTAMP")
    )
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        statement = connection.createStatement()
        statement.execute(f"CREATE TABLE lines ({columns})")
        statement.execute(
            "INSERT INTO lines (line_id, period_month) VALUES (8, '2026-01'), (9, '2026-02')"
        )
    monkeypatch.setenv("MARGINSCOPE_JDBC_URL", url)

    run("refresh", "--output", table_path)
    run("import-warehouse", "lines", "--month", "2026-02", "--output", table_path)
    assert sorted(rows_of(MonthlyTable(spark, table_path).read(), "line_id")) == [
        (3,),
        (9,),
    ]
    run("import-warehouse", "lines", "--output", table_path)
    assert sorted(rows_of(MonthlyTable(spark, table_path).read(), "line_id")) == [
        (8,),
        (9,),
    ]


def test_result_can_be_saved_instead_of_printed(run, tmp_path):
    assert run("query", "fact_quality_audit", "--save", str(tmp_path / "audit")) == []
    assert (
        sum(
            len(part.read_text().splitlines())
            for part in (tmp_path / "audit").glob("part-*")
        )
        == 2
    )


def test_usage_error_is_reported_without_traceback(spark, folder, capsys):
    assert main(["report", "account_history", "--input", folder]) == 2
    assert "needs an account name" in capsys.readouterr().err


def test_help_describes_each_saved_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in get_saved_queries().items()
    )


def test_bound_parameters_preserve_types(run):
    values = ["a:integer=-7", "b:decimal=0.10", "c:boolean=false", "d:date=2026-03-10"]
    values += ["e=04", "f:null", "g:text=x=':a"]
    statement = "SELECT :a + 1 AS a, :b AS b, NOT :c AS c, date_add(:d, 1) AS d, :e AS e, :f IS NULL AS f, :g AS g"
    assert run("sql", statement, *(f"--value={value}" for value in values)) == [
        {
            "A": -6,
            "B": "0.10",
            "C": True,
            "D": "2026-03-11",
            "E": "04",
            "F": True,
            "G": "x=':a",
        }
    ]


@pytest.mark.parametrize(
    "value",
    [
        "n:integer=1.5",
        f"n:integer={2**63}",
        "n:decimal=NaN",
        "n:boolean=no",
        "n:date=2026-02-30",
        "n:real=1",
        "n",
    ],
)
def test_invalid_bound_parameter_is_rejected_before_execution(spark, capsys, value):
    assert main(["sql", "SELECT raise_error('ran'), :n", "--value", value]) == 2
    assert repr(value.partition("=")[2] or value)[1:-1] in capsys.readouterr().err
