from __future__ import annotations

import json
import random
import re
import time
import uuid
from collections import Counter
from contextlib import closing
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, raise_error, spark_partition_id

from marginscope.reports import REPORT_NAMES, ReportArguments, run_report
from marginscope.sources import MonthlyTable, SchemaMismatch, Tables, stored
from marginscope.sources.extracts import parse_extract
from marginscope.sources.jdbc import WarehouseSettings, read_warehouse_table
from marginscope.sources.json_records import (
    read_json_records,
    to_json_lines,
    write_json_records,
)
from marginscope.sources.scratch import IterationState, get_scratch_root, stage
from tests.hostile import INVALID_MONTHS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    control,
    fact_of,
    get_final_plan,
    create_input_df,
    rows_of,
    make_sale,
    create_df,
    tool,
)


def test_rejects_missing_column_or_type_mismatch(spark, tmp_path):
    invalid_df = (
        fact_of(spark, [make_sale()])
        .drop("is_tfa")
        .withColumn("sales_amt", col("sales_amt").cast("double"))
    )
    invalid_df.write.parquet(str(tmp_path / "margin_fact.parquet"))
    for read in (Tables.read, Tables.stream):
        with pytest.raises(
            SchemaMismatch,
            match=r"sales_amt is double, not decimal\(18,2\); is_tfa is missing",
        ):
            read(Tables(spark, tmp_path), "margin_fact")


@pytest.mark.parametrize("faulty", [0, 1, 2])
def test_rejects_column_missing_from_any_file(spark, tmp_path, faulty):
    table_dir = tmp_path / "margin_fact.parquet"
    lines = create_arrow_table("margin_fact", [make_sale()]).drop_columns(
        "period_month"
    )
    for index in range(3):
        (partition_dir := table_dir / f"period_month=2026-0{index + 1}").mkdir(
            parents=True
        )
        pq.write_table(
            lines.drop_columns(["cogs_amt"] * (index == faulty)),
            partition_dir / "lines.parquet",
        )
    with pytest.raises(SchemaMismatch, match="cogs_amt is missing"):
        Tables(spark, tmp_path).read("margin_fact")
    february_df = Tables(spark, tmp_path, absent=["cogs_amt"]).fact.filter(
        "period_month = '2026-02'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*2026-02", get_final_plan(february_df))


def test_rejects_column_missing_from_catalog_table_file(spark, tmp_path):
    name = f"fact_{uuid.uuid4().hex}"
    table_dir = tmp_path / "sales lines"
    lines = create_arrow_table("margin_fact", [make_sale()])
    table_dir.mkdir()
    spark.catalog.createTable(
        name, str(table_dir), "parquet", fact_of(spark, [make_sale()]).schema
    )
    assert Tables(spark, margin_fact=f"table:{name}").fact.isEmpty()

    pq.write_table(lines, table_dir / "whole.parquet")
    pq.write_table(lines.drop_columns("cogs_amt"), table_dir / "uncosted.parquet")
    spark.catalog.refreshTable(name)
    for read in (Tables.read, Tables.stream):
        with pytest.raises(
            SchemaMismatch, match="uncosted.parquet.*cogs_amt is missing"
        ):
            read(Tables(spark, margin_fact=f"table:{name}"), "margin_fact")
    assert (
        Tables(spark, absent=["cogs_amt"], margin_fact=f"table:{name}").fact.count()
        == 2
    )
    spark.sql(f"DROP TABLE {name}")


def test_accepts_extra_columns_and_different_column_case(spark):
    fact_df = fact_of(spark, [make_sale()])
    fact_df.select("*", lit(1)).toDF(
        *map(str.upper, fact_df.columns), "extra"
    ).createOrReplaceTempView("shouting")
    actual_df = Tables(spark, margin_fact="table:shouting").fact
    assert actual_df.columns == fact_df.columns
    assert actual_df.collect() == fact_df.collect()


def test_columns_declared_absent_are_read_as_null(spark, tmp_path):
    fact_of(spark, [make_sale()]).drop("line_id", "txn_date").write.parquet(
        str(tmp_path / "margin_fact.parquet")
    )
    fact_df = Tables(spark, tmp_path, absent=["line_id", "txn_date"]).fact
    assert rows_of(fact_df, "line_id", "txn_date", "sales_amt") == [(None, None, 100)]


def test_scratch_data_is_written_to_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path
        for path in stage(session.range(3), "numbers").inputFiles()
    )

    state = IterationState("passes")
    first_df, _ = state.save(session.range(3))
    second_df, metrics = state.save(
        first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
    )
    assert (metrics, second_df.count(), len(list(tmp_path.glob("*/passes-*")))) == (
        {"total": 6},
        3,
        1,
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_monthly_table_round_trip_preserves_partition_values(spark, tmp_path):
    months = (None, "2026-01", "__HIVE_DEFAULT_PARTITION__", *INVALID_MONTHS)
    fact_df = fact_of(spark, [make_sale(period_month=month) for month in months])
    MonthlyTable(spark, str(tmp_path)).overwrite(fact_df)
    assert_same_rows(
        Tables(spark, margin_fact=str(tmp_path)).fact.collect(), fact_df.collect()
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    table.overwrite(fact_of(spark, [make_sale("2026-01-05"), make_sale("2026-02-05")]))
    failing_df = table.read().withColumn(
        "txn_id", expr("if(period_month = '2026-02', raise_error('stop'), 7L)")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.overwrite(failing_df)
    assert rows_of(MonthlyTable(spark, str(tmp_path)).read(), "txn_id") == [(1,), (1,)]


def test_append_rejects_missing_column(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="cogs_amt is missing"):
        MonthlyTable(spark, str(tmp_path)).append(
            fact_of(spark, [make_sale()]).drop("cogs_amt")
        )


def test_rejects_commit_based_on_stale_version(spark, tmp_path):
    first_writer = MonthlyTable(spark, str(tmp_path))
    stale_writer = MonthlyTable(spark, str(tmp_path))
    first_writer.append(fact_of(spark, [make_sale(line_id=1)]))
    with pytest.raises(FileExistsError):
        stale_writer.append(fact_of(spark, [make_sale(line_id=2)]))
    assert rows_of(MonthlyTable(spark, str(tmp_path)).read(), "line_id") == [(1,)]


def test_cleanup_only_removes_directories_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "GRACE_VERSIONS", 1)
    MonthlyTable(spark, str(tmp_path)).overwrite(fact_of(spark, [make_sale()]))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = MonthlyTable(spark, str(tmp_path))
    for _ in range(4):
        table.overwrite(table.read())
    assert len(list((tmp_path / "data").iterdir())) == 3
    assert previous_run_dir.exists() and str(previous_run_dir) in table.unused_folders()
    assert table.read().count() == 1


def test_compaction_preserves_rows(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    for line_id in range(3):
        table.append(fact_of(spark, [make_sale(line_id=line_id)]))
    table.compact(max_writes=2)
    assert len(table.read().inputFiles()) == 1
    assert sorted(rows_of(table.read(), "line_id")) == [(0,), (1,), (2,)]


def test_json_records_preserve_nulls_and_exact_values(spark, tmp_path):
    report_df = spark.sql(
        """SELECT :text AS name, CAST(NULL AS STRING) AS nothing, CAST('-12345678901234567.50' AS DECIMAL(38,2)) AS big,
                  CAST(0 AS DECIMAL(20,9)) AS zero, DATE '2026-02-01' AS day, 3L AS `a.count`, true AS flag""",
        {"text": 'a "b" \\ \n\u2028 木'},
    )
    expected = {
        "NAME": 'a "b" \\ \n\u2028 木',
        "NOTHING": None,
        "BIG": "-12345678901234567.50",
        "ZERO": "0.000000000",
        "DAY": "2026-02-01",
        "A.COUNT": 3,
        "FLAG": True,
    }
    write_json_records(report_df, str(tmp_path / "out"))
    (part_file,) = Path(tmp_path / "out").glob("part-*")
    assert (
        json.loads(part_file.read_text())
        == json.loads(to_json_lines(report_df).first().value)
        == expected
    )
    assert rows_of(
        read_json_records(spark, str(tmp_path / "out"), report_df.schema)
    ) == [(*expected.values(), 7)]


# Synthetic payloads keyed by expected status. Most are deliberately malformed.
PAYLOADS = {
    "BAD_JSON": [
        None,
        "",
        " ",
        "null",
        "12",
        '"text"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'A': 1}",
        "{1: 2}",
        '{"A": 1,}',
        '{"A": 01}',
        '{"A": 1.}',
        '{"A": NaN}',
        '{"A": -}',
        '{"A": "\n"}',
        '{}, {"ITEM_NAME": "x"}] ',
    ],
    "BAD_PERIOD": [
        '{"PERIOD_MONTH": "2026-13", "TXN_DATE": "x"}',
        '{"PERIOD_MONTH": "2026-01\\n"}',
        '{"PERIOD_MONTH": 5}',
    ],
    "BAD_DATE": [
        '{"TXN_DATE": "2025-02-29", "IS_TFA": 1}',
        '{"TXN_DATE": "2026-2-1"}',
        '{"TXN_DATE": " 2026-02-01"}',
    ],
    "BAD_AMOUNT": [
        '{"SALES_AMT": 1e2}',
        '{"COGS_AMT": 1.500}',
        '{"SALES_QTY": "+1"}',
        '{"SUGGESTED_AMT": ""}',
        '{"SALES_AMT": 12345678901234567}',
        '{"SALES_AMT": [1]}',
        '{"SALES_AMT": true, "IS_TFA": 1}',
    ],
    "BAD_FLAG": [
        '{"IS_TFA": "TRUE"}',
        '{"IS_SERVICE": 0}',
        '{"IS_PERIOD_CROSSOVER": "true "}',
    ],
    "LOADED": [
        "{}",
        ' {"SALES_AMT": null}\r\n',
        '{"IS_TFA": "true"}',
        '{"sales_amt": "ignored"}',
        '{"TXN_DATE": "2024-02-29"}',
        '{"' + "k\\n" * 60_000 + '": 1, "SALES_AMT": 1.10}',
        '{"OTHER": [1, -2.5e3, {"deep": 3}], "NOTE": "' + '\\"1, ' * 20_000 + '"}',
    ],
}


def test_each_record_gets_first_matching_status(spark):
    cases = [
        (payload, status)
        for status, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    parsed_df = parse_extract(
        create_df(spark, cases, "payload string, expected string")
    )
    assert rows_of(parsed_df.filter("status != expected"), "payload", "status") == []


def test_status_is_independent_of_payload_size_and_nesting_depth(spark):
    cases = []
    for size in (10, 100, 10_001, 100_000):
        for suffix, status in (
            ("", "LOADED"),
            ('\\u00e9\\"', "LOADED"),
            ("\\x", "BAD_JSON"),
            ("\n", "BAD_JSON"),
        ):
            member = f'"{"k" * size}{suffix}": 1'
            cases += [
                (f'{{{member}, "SALES_AMT": 1}}', status),
                (f'{{"OTHER": {{{member}}}}}', status),
            ]
    for depth in (1, 900, 1100, 5000):
        for inner_value, status in (
            ("1", "LOADED"),
            ("1,", "BAD_JSON"),
            ("[}", "BAD_JSON"),
        ):
            cases.append(
                (
                    '{"OTHER": ' + '[{"a":' * depth + inner_value + "}]" * depth + "}",
                    status,
                )
            )
    parsed_df = parse_extract(
        create_df(spark, cases, "payload string, expected string")
    )
    assert (
        rows_of(
            parsed_df.filter("status != expected").selectExpr(
                "length(payload)", "status"
            )
        )
        == []
    )


def test_wide_and_deeply_nested_payloads_parse_within_time_limit(spark):
    # Synthetic worst-case payloads: one very wide, one very deeply nested.
    size = 100_000
    payloads = [
        "{" + '"a":[],' * size + '"SALES_AMT":1}',
        '{"a":' + "[" * size + "]" * size + ',"SALES_AMT":1}',
    ]
    start_time = time.monotonic()
    parsed_df = parse_extract(
        create_df(spark, [(payload,) for payload in payloads], "payload string")
    )
    assert rows_of(parsed_df, "status", "sales_amt") == [("LOADED", 1)] * 2
    assert time.monotonic() - start_time < 120


def test_fuzzed_payloads_load_iff_they_are_valid_json_objects(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, payloads = random.Random(1), []
    for valid in (
        '{"a": [1, {"b": null, "c": []}, "]\\""], "d":{}}',
        '{"a key longer than any known": -1.5, "e":"["}',
    ):
        for _ in range(600):
            pos = rng.randrange(len(valid))
            payloads.append(
                valid[:pos]
                + rng.choice(["", *'{}[]",:\\ 0e-\x0c'])
                + valid[pos + rng.randint(0, 2) :]
            )
    parsed_df = parse_extract(
        create_df(
            spark,
            zip(payloads, map(is_json_object, payloads)),
            "payload string, ok boolean",
        )
    )
    assert rows_of(parsed_df.filter("ok != (status = 'LOADED')"), "payload") == []


def test_nested_values_preserve_raw_json_text(spark):
    payload = (
        '{"ITEM_SN2": [1, 2.50] , "SALES_AMT": 1.10, "MASTER2": {"a": "\\u00e9\\n"}}'
    )
    parsed_df = parse_extract(create_df(spark, [(payload,)], "payload string"))
    assert rows_of(parsed_df, "item_sn2", "sales_amt", "master2") == [
        ("[1, 2.50]", 1.1, '{"a": "\\u00e9\\n"}')
    ]


def test_loaded_values_are_exact_and_decoded(spark):
    payload = r'{"PARENTNAME": " 木 \"1,\" 2] \\", "ITEM_SN2": 1.10, "SALES_AMT": 9007199254740993.01, "COGS_AMT": -0.5}'
    parsed_df = parse_extract(create_df(spark, [(payload,)], "payload string"))
    assert rows_of(
        parsed_df.selectExpr("parentname", "item_sn2", "string(sales_amt)", "cogs_amt")
    ) == [(' 木 "1," 2] \\', "1.10", "9007199254740993.01", -0.5)]


@pytest.fixture(scope="module")
def warehouse(spark):
    """Create an embedded Derby database in the Spark JVM, seeded with rows for valid and malformed months."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    months = [
        "NULL",
        "''",
        "'2025-13'",
        "'2026-01 '",
        "'2026-01'",
        "'2026-02'",
        "'2026-2'",
        "'it''s'",
    ]
    days = ["NULL", "'2025-06-01'", "'2026-01-08'", "'2026-01-31'", "'2026-02-15'"]
    values = ", ".join(
        f"({month}, {day}, 1234567890123456.78)" for month in months for day in days
    )
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        statement = connection.createStatement()
        statement.execute(
            "CREATE TABLE lines (period_month VARCHAR(20), txn_date DATE, amount DECIMAL(18, 2))"
        )
        statement.execute(f"INSERT INTO lines VALUES {values}")
    return WarehouseSettings.from_environment({"MARGINSCOPE_JDBC_URL": url})


@pytest.mark.parametrize(("slices_per_month", "tasks"), [(1, 4), (4, 15)])
def test_jdbc_partitions_cover_each_row_exactly_once(
    spark, warehouse, slices_per_month, tasks
):
    partitioned_df = read_warehouse_table(
        spark, "lines", warehouse, slices_per_month=slices_per_month
    )
    assert partitioned_df.rdd.getNumPartitions() == tasks
    assert_same_rows(
        partitioned_df.collect(), spark.read.jdbc(warehouse.url, "lines").collect()
    )


def test_jdbc_partitions_are_balanced_with_skewed_dates_and_malformed_months(
    spark, warehouse
):
    lines_df = spark.range(-3000, 3000).selectExpr(
        "if(id % 100 = 0, NULL, id) AS LINE_ID",
        "CASE WHEN id < -1000 THEN '2026-01' WHEN id < 1000 THEN '2026-02' ELSE '2025-13' END AS PERIOD_MONTH",
        """CASE WHEN id < -1000 THEN DATE '2026-01-24' + int(pmod(id, 8)) WHEN id < -980 THEN DATE '2026-02-01'
                WHEN id < 1000 THEN DATE '2026-02-27' END AS TXN_DATE""",
    )
    lines_df.write.option("createTableColumnTypes", "PERIOD_MONTH VARCHAR(9)").jdbc(
        warehouse.url, "crowded"
    )
    for partition_options, target_size in (({}, 500), ({"max_slice_rows": 80}, 80)):
        partitioned_df = read_warehouse_table(
            spark, "crowded", warehouse, **partition_options
        )
        rows = partitioned_df.select("*", spark_partition_id()).collect()
        assert_same_rows([row[:-1] for row in rows], lines_df.collect())
        partition_sizes = Counter(row[-1] for row in rows)
        assert (
            max(partition_sizes.values()) < 1.3 * target_size
            and len(partition_sizes) < 1.2 * 6000 / target_size
        )


def test_jdbc_read_respects_connection_limit(spark, warehouse):
    environment = {
        "MARGINSCOPE_JDBC_URL": warehouse.url,
        "MARGINSCOPE_JDBC_CONNECTIONS": "3",
    }
    lines_df = read_warehouse_table(
        spark, "lines", WarehouseSettings.from_environment(environment)
    )
    rows = rows_of(lines_df.select("period_month", spark_partition_id()))
    assert len(rows) == 40 and lines_df.rdd.getNumPartitions() == 3
    assert {partition_id for month, partition_id in rows if month == "2026-02"} == {
        0,
        1,
        2,
    }


def test_jdbc_partitions_cover_rows_inserted_after_planning(spark, warehouse):
    lines_df = spark.range(200).selectExpr(
        "id AS LINE_ID",
        "if(id < 150, '2026-01', '2026-02') AS PERIOD_MONTH",
        "DATE '2026-01-20' - int(id) AS TXN_DATE",
    )
    lines_df.limit(50).write.option(
        "createTableColumnTypes", "PERIOD_MONTH VARCHAR(9)"
    ).jdbc(warehouse.url, "growing")
    partitioned_df = read_warehouse_table(spark, "growing", warehouse)
    lines_df.offset(50).write.jdbc(warehouse.url, "growing", "append")
    assert_same_rows(partitioned_df.collect(), lines_df.collect())


def test_jdbc_read_filters_by_month(spark, warehouse):
    filtered_df = read_warehouse_table(spark, "lines", warehouse, months=["2026-01"])
    assert rows_of(filtered_df, "period_month") == [("2026-01",)] * 5


def test_jdbc_connections_are_released_after_error(spark, warehouse):
    lines_df = read_warehouse_table(
        spark, "lines", warehouse, months=["2026-02"], slices_per_month=1
    )
    with pytest.raises(PySparkException):
        lines_df.select(raise_error("period_month")).collect()
    sessions_query = "(SELECT xid FROM syscs_diag.transaction_table WHERE type = 'UserTransaction') sessions"
    assert spark.read.jdbc(warehouse.url, sessions_query).count() == 1


@pytest.fixture(scope="module")
def same_tables_twice(spark, warehouse):
    """Return the same rows as DataFrames and as JDBC tables. Derby ignores trailing spaces in comparisons."""
    lines = [
        make_sale(),
        make_sale("2026-01-05"),
        make_sale(period_month="2026-02 "),
        make_sale(None),
        make_sale("2024-05-05", parentname="木"),
    ]
    lines += [
        tool("2026-02-03", 600),
        tool("2026-02-03", 700, gl_code="FASTENER TOOLS "),
        tool("2025-06-01", 1),
    ]
    input_dfs = {
        "margin_fact": fact_of(spark, lines),
        "report_control": create_input_df(spark, "report_control", [control()]),
    }
    for name, df in input_dfs.items():
        df = df.withColumnRenamed("period_month", "long_text")
        df.toDF(*map(str.upper, df.columns)).write.jdbc(warehouse.url, name)
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(warehouse.url)
    ) as connection:
        connection.createStatement().execute(
            "ALTER TABLE margin_fact ADD COLUMN period_month VARCHAR(20)"
        )
        connection.createStatement().execute(
            "UPDATE margin_fact SET period_month = long_text"
        )
    return Tables(spark, **input_dfs), Tables(spark, "warehouse:", warehouse=warehouse)


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_match_across_jdbc_and_dataframe_sources(same_tables_twice, name):
    arguments = ReportArguments(account_name="alder", today=date(2026, 3, 10))
    expected, actual = (
        rows_of(run_report(name, tables, arguments)) for tables in same_tables_twice
    )
    assert expected and actual == expected


def test_report_month_filter_is_pushed_down_to_jdbc(same_tables_twice, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    scans = re.findall(
        r"Scan JDBCRelation.*",
        get_final_plan(run_report("tfa_conversion_status", same_tables_twice[1])),
    )
    assert scans and all("EqualTo(PERIOD_MONTH,2026-02)" in scan for scan in scans)


def test_jdbc_arguments_are_validated(spark, warehouse):
    # Simulated SQL injection attempts and dummy credentials.
    with pytest.raises(ValueError):
        read_warehouse_table(spark, "lines; DROP TABLE lines", warehouse)
    with pytest.raises(ValueError):
        read_warehouse_table(spark, "lines", warehouse, months=["2026-01' OR '1'='1"])
    with pytest.raises(ValueError, match="MARGINSCOPE_JDBC_URL"):
        WarehouseSettings.from_environment({})
    environment = {
        "MARGINSCOPE_JDBC_URL": "jdbc:x",
        "MARGINSCOPE_JDBC_PASSWORD": "made-up",
    }
    settings = WarehouseSettings.from_environment(environment)
    assert settings.properties()["password"] == "made-up"
    assert "made-up" not in repr(settings)
