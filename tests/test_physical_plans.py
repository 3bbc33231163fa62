"""Test the physical plan properties that the jobs depend on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from marginscope import reports
from marginscope.analytics.cube import margin_cube
from marginscope.analytics.firms import find_similar_names
from marginscope.operators import cooccurrence
from marginscope.operators.filters import build_month_filter, build_id_range_filter
from marginscope.operators.joins import latest_per_key, lookup_join
from marginscope.reports import ReportPeriods
from marginscope.saved import get_saved_queries
from marginscope.sources import MonthlyTable, Tables
from marginscope.sources.scratch import stage
from tests.support import get_final_plan, rows_of, create_df


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, data_dir / "sf0.001")


@pytest.fixture(scope="module")
def periods(tables):
    return ReportPeriods.from_control(tables.control)


@pytest.fixture(scope="module")
def stored(spark, tables, tmp_path_factory):
    table = MonthlyTable(spark, str(tmp_path_factory.mktemp("stored")))
    table.overwrite(tables.fact)
    return table.read()


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def test_report_month_filters_prune_partitions(stored, tables, periods):
    for report_df in (
        reports.margin_summary(stored, periods),
        reports.margin_summary(stored, ReportPeriods.following(tables.control)),
        reports.margin_history(stored, 3, date(2026, 3, 10)),
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*part#\d+ >?= ", get_final_plan(report_df)
        )


def test_parquet_scan_uses_predicate_pushdown_and_column_pruning(tables, periods):
    plan = get_final_plan(reports.product_performance(tables.fact, periods))
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*?)\], ReadSchema: (\S+)", plan
    ).groups()
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(period_month,2026-02)",
            "is_tfa",
            "GreaterThan(sales_amt,0",
        )
    )
    assert not any(
        column in read_schema
        for column in ("txn_date", "customer_type", "suggested_amt", "loaded_at")
    )


@pytest.mark.parametrize(
    "report", [reports.margin_summary, reports.price_realization, reports.margin_bridge]
)
def test_report_scans_fact_table_once(tables, periods, report):
    executed_plan = get_final_plan(report(tables.fact, periods)).partition(
        "== Initial Plan =="
    )[0]
    assert executed_plan.count("FileScan") == 1


def test_top_n_limits_are_applied_before_shuffle(tables, periods):
    assert "TakeOrderedAndProject" in get_final_plan(
        reports.top_customers(tables.fact, periods)
    )
    latest_df = latest_per_key(tables.fact, ["line_id"], ["loaded_at"])
    for top_n_df in (reports.price_realization(tables.fact, periods), latest_df):
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(top_n_df))


def test_lookup_join_splits_skewed_partition_when_joining_own_aggregate(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS text"
    )
    counts_df = skewed_df.groupBy("k").agg(count("*").alias("size"))
    assert "skew=true" not in get_final_plan(
        skewed_df.join(counts_df, "k", "left").agg(F.max("text"), F.max("size"))
    )
    assert "skew=true" in get_final_plan(
        lookup_join(skewed_df, counts_df, ["k"]).agg(F.max("text"), F.max("size"))
    )


def get_saved_query_plan(spark, data_dir, name: str) -> str:
    return get_final_plan(
        get_saved_queries()[name](spark, str(data_dir / "sf0.001"))
    ).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name", ["settings_with_row_counts", "tfa_gl_costs", "tfa_placement_segments"]
)
def test_scans_only_report_months(spark, data_dir, name):
    scans = re.findall(
        r"FileScan.*margin_fact.*PushedFilters: (.*)",
        get_saved_query_plan(spark, data_dir, name),
    )
    assert 0 < len(scans) <= 2
    assert all(
        "2026-01" in scan and "2026-02" in scan and "2025" not in scan for scan in scans
    )


def test_account_history_requests_avoid_pattern_matching_on_fact_rows(spark, data_dir):
    assert not re.search(
        "LIKE|Contains",
        get_saved_query_plan(spark, data_dir, "account_history_requests"),
    )


def test_margin_cube_plan_has_no_sort_or_window(tables):
    assert not re.search("Sort|Window", get_final_plan(margin_cube(tables.fact)))


def test_month_filter_prunes_with_thousands_of_requested_months(spark, stored):
    requested_months_df = spark.range(3000).selectExpr(
        "if(id < 2000, format_string('%04d-01', id + 27), string(id))"
    )
    months = rows_of(
        stored.filter(build_month_filter(requested_months_df))
        .select("period_month")
        .distinct()
    )
    assert {
        month for (month,) in months if re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month)
    } == {f"{year}-01" for year in (2024, 2025, 2026)}


def test_id_range_filter_stays_selective_with_outlier_id(spark):
    id_filter = build_id_range_filter(
        create_df(spark, [(3,), (9_990,), (9_999,), (None,)], "id long"), "id"
    )
    assert rows_of(spark.range(10_000).filter(id_filter)) == [
        (n,) for n in (3, *range(9_990, 10_000))
    ]


def test_large_basket_does_not_force_staging_of_unrelated_infrequent_pairs(
    spark, monkeypatch
):
    staged_dfs = {}

    def stage_spy(df, purpose):
        staged_dfs[purpose] = stage(df, purpose)
        return staged_dfs[purpose]

    monkeypatch.setattr(cooccurrence, "stage", stage_spy)
    cycle_rows = [
        (basket, item % 200) for basket in range(200) for item in (basket, basket + 1)
    ]
    basket_items_df = create_df(
        spark,
        [*cycle_rows, *((-1, item) for item in range(6))],
        "basket long, item long",
    )
    assert (
        cooccurrence.frequent_pairs(basket_items_df, min_shared=2, tile_size=4).count()
        == staged_dfs["candidates"].count()
        == 5
    )


def test_find_similar_names_does_not_broadcast(tables):
    assert "Broadcast" not in get_final_plan(find_similar_names(tables.fact))
