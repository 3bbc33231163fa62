"""Metadata that a stored table records at write time reduces read cost without changing query results."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql.functions import explode, expr

from marginscope.operators.filters import build_id_filter, apply_filters
from marginscope.operators.joins import prefilter_by_join_keys
from marginscope.reports import ReportArguments, catalog, run_report
from marginscope.sources import MonthlyTable, StoredTable, Tables
from marginscope.sources.schemas import MARGIN_FACT
from marginscope.sources.stored import partition_by_month
from tests.support import (
    assert_same_rows,
    control,
    fact_of,
    get_final_plan,
    create_input_df,
    rows_of,
    count_scanned_rows,
    make_sale,
)

LINES = [
    make_sale("2026-01-05"),
    make_sale("2026-02-02", price_branch_region="Straße"),
    make_sale("2026-02-03", price_branch_region="STRASSE", customer_type="industrial"),
    make_sale(
        "2026-01-30",
        period_month="2026-02",
        is_period_crossover=True,
        price_branch_region=None,
    ),
    make_sale(None, period_month="2026-03"),
    make_sale("2026-02-09", period_month="2026-2", price_branch_region="strasse "),
]


@pytest.fixture
def table(spark, tmp_path, configure) -> MonthlyTable:
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    monthly_table = MonthlyTable(spark, str(tmp_path / "it's stored"))
    monthly_table.overwrite(fact_of(spark, LINES))
    return monthly_table


def get_file_scans(df) -> list[str]:
    return re.findall(
        "FileScan.*", get_final_plan(df).partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    ("months", "scans"), [(("2026-02", "2026-03"), 1), (("2026-2", "2026-01"), 2)]
)
def test_selling_days_metadata_does_not_change_report(spark, table, months, scans):
    table.append(fact_of(spark, [make_sale("2026-02-03"), make_sale("2026-02-04")]))
    control_df = create_input_df(spark, "report_control", [control(*months)])
    with_metadata_df, without_metadata_df = (
        run_report(
            "regional_performance",
            Tables(spark, margin_fact=source, report_control=control_df),
        )
        for source in (table.path, table.read())
    )
    assert rows_of(with_metadata_df) == rows_of(without_metadata_df) != []
    assert (
        len({"txn_date" in scan for scan in get_file_scans(with_metadata_df)}) == scans
    )


def test_metadata_tracks_writes_and_omits_incomplete_entries(spark, table):
    assert table.selling_days() == {"2026-01": 1, "2026-02": 3, "2026-03": 0}
    table.replace(
        ["2026-02", "2026-03"], fact_of(spark, [make_sale(customer_type="x" * 500)])
    )
    assert table.selling_days() == {"2026-01": 1, "2026-02": 1}
    assert table.spellings() == {"price_branch_region": {"East", "strasse "}}

    StoredTable(spark, table.path, MARGIN_FACT, partition_by_month()).append(
        fact_of(spark, [make_sale("2026-01-06")])
    )
    tables = Tables(spark, margin_fact=table.path)
    assert (tables.selling_days(), tables.spellings()) == ({"2026-02": 1}, {})


def test_case_insensitive_filter_is_pushed_down_as_in_predicate(spark, table):
    for region, expected_count in (("strasse", 2), ("nowhere", 0)):
        filtered_df = apply_filters(
            table.read(), region, "Industrial", spellings=table.spellings()
        )
        assert_same_rows(
            filtered_df.collect(),
            apply_filters(table.read(), region, "Industrial").collect(),
        )
        assert filtered_df.count() == expected_count
    arguments = ReportArguments(period_month="2026-02", region="strasse")
    scans = get_file_scans(
        run_report("top_customers", Tables(spark, margin_fact=table.path), arguments)
    )
    assert scans and all(
        "In(price_branch_region, [STRASSE,Straße,strasse])" in scan for scan in scans
    )


def test_line_id_lookup_skips_other_files_in_partition(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    template_df = fact_of(spark, [make_sale()]).drop("line_id")
    for offset in range(4):
        table.append(
            template_df.withColumn(
                "line_id", explode(expr(f"sequence({offset}L, 7999, 4)"))
            )
        )
    matched_df = table.read().filter(
        build_id_filter(spark.range(4001, 4002).toDF("line_id"), "line_id")
    )
    assert (
        rows_of(matched_df, "line_id") == [(4001,)]
        and count_scanned_rows(matched_df) == 2000
    )
    assert (
        table.read()
        .filter(
            build_id_filter(
                spark.range(10, 20).toDF("line_id"), "line_id", most_listed=3
            )
        )
        .count()
        == 10
    )


def test_region_filter_skips_parquet_pages_of_other_regions(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path))
    fact_df = fact_of(spark, [make_sale()]).withColumn(
        "line_id", expr("explode(sequence(1L, 160000))")
    )
    table.overwrite(
        fact_df.withColumn(
            "price_branch_region", expr("concat('Region ', line_id % 8)")
        )
    )
    assert (
        count_scanned_rows(
            apply_filters(table.read(), "REGION 3", spellings=table.spellings()).select(
                "line_id"
            )
        )
        <= 41_000
    )


def test_join_key_prefilter_is_selective_and_has_no_false_negatives(spark):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 100)
    assert prefilter_by_join_keys(df, keys_df, ["id"]).count() < 105
    assert keys_df.exceptAll(
        prefilter_by_join_keys(df, keys_df, ["id"], slot_bits=4)
    ).isEmpty()


def test_registered_table_reflects_commits_across_sessions(spark, table):
    name = f"margins_{uuid.uuid4().hex}"
    reader_session = spark.newSession()
    table.register(name)
    control_df = create_input_df(
        reader_session, "report_control", [control("2026-04", "2026-02")]
    )
    catalog.publish_views(
        Tables(reader_session, margin_fact=f"table:{name}", report_control=control_df),
        ["v_margin_summary"],
    )
    assert_same_rows(reader_session.table(name).collect(), table.read().collect())

    writer_table = MonthlyTable(spark.newSession(), table.path)
    for amount in (1, 2, 3):
        lines = [
            make_sale("2026-02-02", sales_amt=amount),
            make_sale("2026-04-01", sales_amt=7),
        ]
        writer_table.replace(["2026-02", "2026-03"], fact_of(spark, lines))
    summary = rows_of(
        reader_session.table("v_margin_summary"), "period_month", "blended_revenue"
    )
    assert sorted(summary) == [("2026-02", 3), ("2026-04", 21)]
    assert_same_rows(
        reader_session.table(name).collect(), writer_table.read().collect()
    )

    assert (
        sum(
            "2026-02" in row[0]
            for row in spark.sql(f"SHOW PARTITIONS {name}__folders").collect()
        )
        == 2
    )
    assert table.read().count() == len(LINES)
    april_df = spark.table(name).filter("period_month = '2026-04'")
    assert re.search(
        r"PartitionFilters: .*part#\d+ = 2026-04", get_final_plan(april_df)
    )


def test_register_rejects_conflicting_or_invalid_names(spark, table, tmp_path):
    name = f"margins_{uuid.uuid4().hex}"
    other_table = MonthlyTable(spark, str(tmp_path / "other"))
    other_table.register(name)
    other_table.register(name)
    with pytest.raises(ValueError, match="already uses"):
        table.register(name)
    # Simulate a SQL injection attempt.
    with pytest.raises(ValueError, match="not a table name"):
        table.register("x; DROP TABLE y")
    assert spark.table(name).isEmpty()
