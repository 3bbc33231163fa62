"""Report tests on a small ledger with hand-calculated expected values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from marginscope import reports
from marginscope.reports import (
    REPORT_NAMES,
    ReportArguments,
    ReportPeriods,
    catalog,
    run_report,
)
from marginscope.reports.periods import AmbiguousControlError
from marginscope.reports.registry import PERIOD_REPORTS
from marginscope.reports.segments import channel_margin_view, regional_margin_view
from marginscope.sources import Tables
from tests.support import (
    control,
    fact_of,
    create_input_df,
    rows_of,
    make_sale,
    tool,
    write_input_tables,
)

TODAY = date(2026, 2, 15)
CURRENT = "period_label = 'CURRENT'"

ALDER = {
    "parentname": "Alder",
    "customer_type": "INDUSTRIAL",
    "price_branch_region": "East",
}
BIRCH = {
    "parentname": "Birch",
    "customer_type": "CONSTRUCTION",
    "price_branch_region": "South",
}
CEDAR = {
    "parentname": "Cedar",
    "customer_type": "DEALER",
    "price_branch_region": "East",
}
DUNE = {
    "parentname": "Dune",
    "customer_type": "OTHER",
    "price_branch_region": "Corporate",
}
ELM = CEDAR | {"parentname": "Elm"}
NULL_CUSTOMER = {
    "parentname": None,
    "customer_type": "OTHER",
    "price_branch_region": None,
}


def line(txn_date, account, item, sales, cost, quantity, suggested, **flags):
    product = {"item_sn2": item, "item_name": item, "master2": item}
    amounts = {
        "sales_amt": sales,
        "cogs_amt": cost,
        "sales_qty": quantity,
        "suggested_amt": suggested,
    }
    return make_sale(txn_date, **account, **product, **amounts, **flags)


LEDGER = {
    "alder in january": line("2026-01-05", ALDER, "N1", 1000, 600, 10, 1100),
    "birch in january": line("2026-01-05", BIRCH, "N2", 2000, 1500, 20, 2000),
    "channel that vanishes": line("2026-01-06", CEDAR, "N1", 500, 400, 5, 550),
    "earlier tool": tool("2026-01-06", 700, **BIRCH),
    "alder in february": line("2026-02-02", ALDER, "N1", 1600, 900, 16, 1800),
    "return": line("2026-02-02", ALDER, "N1", -100, -60, -1, -110),
    "birch in february": line("2026-02-03", BIRCH, "N2", 2000, 1400, 20, 2400),
    "margin on a half": line("2026-02-03", DUNE, "N3", 200, 197.99, 8, 150),
    "null keys": line("2026-02-03", NULL_CUSTOMER, None, 200.50, 100, 2, None),
    "crossover": line(
        "2026-02-02", ALDER, "N2", 300, 200, 3, 300, is_period_crossover=True
    ),
    "service": line("2026-02-04", ALDER, "S1", 400, 100, 1, None, is_service=True),
    "null flag": line("2026-02-04", ELM, "N1", 100, 50, 1, 100, is_tfa=None),
    "tool in one region": tool("2026-02-04", 900, **ALDER),
    "tool in another region": tool(
        "2026-02-04", 600, **ALDER | {"price_branch_region": "South"}
    ),
    "partly paid tool": tool("2026-02-04", 900, **BIRCH, sales_amt=100),
    "just large": tool("2026-02-04", 500.01, **CEDAR),
    "tool at head office": tool("2026-02-04", 1000, **DUNE),
    "just not large": tool("2026-02-04", 500, **ELM),
    "tool without account": tool(
        "2026-02-04", 700, **NULL_CUSTOMER | {"price_branch_region": "East"}
    ),
    "tool parts": tool("2026-02-04", 2000, **CEDAR, gl_code="TOOL PARTS"),
    "month without revenue": line("2025-12-10", ALDER, "N1", 0, 50, 1, None),
    "future month": line("2026-03-02", ALDER, "N1", 100, 70, 1, 100),
}


@pytest.fixture(scope="module")
def fact(spark):
    return fact_of(spark, LEDGER.values())


@pytest.fixture(scope="module")
def periods(spark):
    return ReportPeriods.fixed("2026-02", "2026-01")


def changed(spark, line_name, **overrides):
    return fact_of(
        spark, (LEDGER | {line_name: LEDGER[line_name] | overrides}).values()
    )


def test_history_includes_current_month_and_has_no_upper_bound(fact):
    assert rows_of(reports.margin_history(fact, 2, TODAY)) == [
        ("2026-03", 1, 100, 70, 30, 30, 30, 0),
        ("2026-02", 16, 4800.50, 9988, -5187.50, -108.06, 34.93, -145.82),
        ("2026-01", 4, 3500, 3200, 300, 8.57, 28.57, -20),
        ("2025-12", 1, 0, 50, -50, None, None, None),
    ]


def test_history_months_are_clamped(fact):
    assert reports.margin_history(fact, 0, TODAY).count() == 3
    assert reports.margin_history(fact, 500, date(2028, 1, 1)).count() == 3


def test_line_with_null_cost_only_adds_to_revenue(spark):
    history_df = reports.margin_history(
        changed(spark, "future month", cogs_amt=None), 1, TODAY
    )
    assert rows_of(history_df)[0] == ("2026-03", 1, 100, None, None, None, None, 0)


def test_margin_summary(fact, periods):
    summary = rows_of(reports.margin_summary(fact, periods))
    assert [row[:11] for row in summary] == [
        ("COMPARISON", "2026-01", 2, 3500, 300, 8.57, 3500, 1000, 28.57, -700, -20),
        (
            "CURRENT",
            "2026-02",
            3,
            4800.5,
            -5187.5,
            -108.06,
            3900.5,
            1362.51,
            34.93,
            -7000.01,
            -145.82,
        ),
    ]
    assert [row[11:] for row in summary] == [
        (1750, 150, 500),
        (1600.17, -1729.17, 454.17),
    ]


def test_channel_performance(fact, periods):
    channels_df = reports.channel_performance(fact, periods).filter(CURRENT)
    assert rows_of(
        channels_df, "channel", "revenue", "margin_pct", "revenue_share_pct"
    ) == [
        ("CONSTRUCTION", 2000, 30, 51.28),
        ("INDUSTRIAL", 1500, 44, 38.46),
        ("OTHER", 401, 25.60, 10.27),
    ]


def test_regional_performance_excludes_corporate_without_rescaling_shares(
    fact, periods
):
    regions_df = reports.regional_performance(fact, periods).filter(CURRENT)
    assert rows_of(regions_df, "region", "revenue_share_pct") == [
        ("South", 51.28),
        ("East", 38.46),
    ]


def test_channel_filter_ignores_case_but_grouping_is_case_sensitive(spark, periods):
    mixed_case_df = changed(spark, "return", customer_type="Industrial")
    subgroups_df = reports.subgroup_performance(mixed_case_df, periods, "industrial")
    assert rows_of(subgroups_df.filter(CURRENT), "channel", "revenue") == [
        ("INDUSTRIAL", 1600),
        ("Industrial", -100),
    ]


def test_tfa_conversion_status(fact, periods):
    assert rows_of(reports.tfa_conversion_status(fact, periods)) == [
        ("Dune", "Corporate", 1000, 200, 1.01, 0, "New Account"),
        ("Alder", "East", 900, 1500, 44, 1000, "Growing"),
        ("Birch", "South", 800, 2000, 30, 2000, "Flat / Declining"),
        (None, "East", 700, 0, 0, 0, "New Account"),
        ("Alder", "South", 600, 1500, 44, 1000, "Growing"),
        ("Cedar", "East", 500, 0, 0, 500, "No Revenue Yet"),
    ]


def test_tfa_analysis(fact, periods):
    report_df = reports.tfa_analysis(fact, periods).filter(CURRENT)
    assert rows_of(
        report_df.filter("record_type = 'GL_CATEGORY'"),
        "gl_code",
        "customer_count",
        "tfa_gp_per_day",
    ) == [
        ("FASTENER TOOLS", 5, -1666.67),
        ("TOOL PARTS", 1, -666.67),
    ]
    assert rows_of(
        report_df.filter("record_type = 'PLACEMENT_SEGMENT'"),
        "placement_segment",
        "tfa_gp",
    ) == [
        ("LARGE", -4500.01),
        ("SMALL", -500),
    ]
    assert rows_of(report_df.filter("NOT is_new_customer"), "customer") == [("Birch",)]


def test_repeat_customer_lookback_includes_twelfth_month(spark, periods):
    placement_months = {
        "Twelve": "2025-02",
        "Thirteen": "2025-01",
        "Malformed": "2025-13",
        "Later": "2026-03",
    }
    tools = [tool("2026-02-04", 900, parentname=name) for name in placement_months]
    tools += [
        tool("2025-06-01", 1, parentname=name, period_month=month)
        for name, month in placement_months.items()
    ]
    repeat_customers_df = reports.tfa_analysis(fact_of(spark, tools), periods).filter(
        "NOT is_new_customer"
    )
    assert rows_of(repeat_customers_df, "customer") == [("Twelve",)]


def test_price_realization(fact, periods):
    report_df = reports.price_realization(fact, periods).filter(CURRENT)
    assert rows_of(report_df)[-1][9:] == (
        3800,
        4350,
        1302.01,
        600,
        87.36,
        34.26,
        42.57,
        13.79,
        None,
    )
    ranked_df = report_df.select(
        coalesce("customer", "item_sn2"), "gp_opportunity", "rank_by_opportunity"
    )
    assert rows_of(ranked_df)[:-1] == [
        ("Birch", 400, 1),
        ("Alder", 200, 2),
        ("Dune", 0, 3),
        ("N2", 400, 1),
        ("N1", 200, 2),
        ("N3", 0, 3),
    ]


@pytest.mark.parametrize(
    ("comparison", "steps"),
    [
        ("2026-01", [8.57, 2.26, 4.00, -125.82, 2.93, -108.06]),
        ("2026-02", [-108.06, 0, 0, 0, 0, -108.06]),
        ("2025-12", [None, None, None, None, None, -108.06]),
        ("2020-01", [None, None, None, None, None, -108.06]),
    ],
)
def test_margin_bridge(fact, comparison, steps):
    bridge_df = reports.margin_bridge(fact, ReportPeriods.fixed("2026-02", comparison))
    assert rows_of(bridge_df, "step", "bridge_value_pp") == list(
        enumerate(steps, start=1)
    )


def test_identical_periods_return_both_period_labels(fact):
    summary = rows_of(
        reports.margin_summary(fact, ReportPeriods.fixed("2026-01", "2026-01"))
    )
    assert [row[0] for row in summary] == ["COMPARISON", "CURRENT"]
    assert summary[0][1:] == summary[1][1:]


def test_account_history_includes_crossovers_and_excludes_tool_cost(fact):
    february_df = reports.account_history(fact, "ald", today=TODAY).filter(
        "period_month = '2026-02'"
    )
    metrics = rows_of(
        february_df, "revenue", "margin_pct", "tfa_gp", "distinct_products", "total_qty"
    )
    assert metrics == [(1800, 42.22, 0, 2, 18)]


def test_returns_are_netted_for_customers_and_excluded_for_products(fact, periods):
    pruned_df = fact.drop("txn_date", "suggested_amt")
    assert rows_of(
        reports.top_customers(pruned_df, periods),
        "parentname",
        "revenue",
        "distinct_products",
    ) == [
        ("Birch", 2000, 1),
        ("Alder", 1500, 1),
        (None, 200.50, 0),
        ("Dune", 200, 1),
    ]
    assert rows_of(
        reports.product_performance(pruned_df, periods, ""),
        "item_sn2",
        "revenue",
        "customer_count",
    ) == [
        ("N2", 2000, 1),
        ("N1", 1600, 1),
        (None, 200.50, 0),
        ("N3", 200, 1),
    ]


def test_top_customers_lists_account_once_per_region(spark, periods):
    customers_df = reports.top_customers(
        changed(spark, "return", price_branch_region="South"), periods
    )
    assert customers_df.filter("parentname = 'Alder'").count() == 2


def test_limit_is_at_least_one_and_ties_are_broken_by_name(spark, periods):
    customers_df = reports.top_customers(
        changed(spark, "birch in february", sales_amt=1500), periods, limit=0
    )
    assert rows_of(customers_df, "parentname") == [("Alder",)]


def test_malformed_month_filter_returns_no_rows(fact):
    assert reports.top_customers(fact, period_month="bad").isEmpty()


def test_views_reconcile_with_summary(spark, data_dir):
    tables = Tables(spark, data_dir / "sf0.01")
    inputs = tables.fact, ReportPeriods.from_control(tables.control)
    summary = reports.margin_summary(*inputs).filter(CURRENT).first()
    for view in (channel_margin_view, regional_margin_view):
        revenue, share = (
            view(*inputs)
            .filter(CURRENT)
            .agg(F.sum("revenue"), F.sum("revenue_share_pct"))
            .first()
        )
        assert revenue == summary.core_revenue
        assert float(share) == pytest.approx(100, abs=1e-4)
    categories_df = reports.tfa_analysis(*inputs).filter(
        f"{CURRENT} AND record_type = 'GL_CATEGORY'"
    )
    assert categories_df.agg(F.sum("tfa_gp")).first()[0] == summary.tfa_gp


def test_multiple_control_rows_raise_except_in_report_config(spark, fact):
    tables = Tables(
        spark,
        margin_fact=fact,
        report_control=create_input_df(spark, "report_control", [control(), control()]),
    )
    for name in (*PERIOD_REPORTS, "top_customers", "product_performance"):
        with pytest.raises(AmbiguousControlError):
            run_report(name, tables)
    assert run_report("report_config", tables).count() == 2
    catalog.publish_views(tables, ["v_margin_summary"])
    with pytest.raises(Py4JJavaError, match="SCALAR_SUBQUERY_TOO_MANY_ROWS"):
        catalog.read_view(spark, "v_margin_summary").collect()


def test_empty_control_table_returns_empty_reports(spark, fact):
    tables = Tables(
        spark,
        margin_fact=fact,
        report_control=create_input_df(spark, "report_control", []),
    )
    assert all(
        run_report(name, tables).isEmpty()
        for name in ("margin_summary", "tfa_analysis", "top_customers")
    )


def test_report_config_timestamp_ignores_session_time_zone(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    input_dir = write_input_tables(
        tmp_path, report_control=[control(last_updated_at="2026-03-02T07:41:18.250001")]
    )
    settings = run_report("report_config", Tables(spark, input_dir)).first()
    assert settings.last_updated_at == datetime(2026, 3, 2, 7, 41, 18, 250001)


def test_all_reports_run_by_name_and_invalid_requests_are_rejected(spark, fact):
    tables = Tables(
        spark,
        margin_fact=fact,
        report_control=create_input_df(spark, "report_control", [control()]),
    )
    assert len(REPORT_NAMES) == 13
    assert all(
        run_report(name, tables, ReportArguments(account_name="", today=TODAY)).columns
        for name in REPORT_NAMES
    )
    for name in ("Top_Customers", "account_history"):
        with pytest.raises(ValueError):
            run_report(name, tables)


def test_published_views_reflect_control_table_updates(spark, fact, tmp_path):
    def write_control(month):
        create_input_df(spark, "report_control", [control(month)]).write.parquet(
            str(tmp_path / "control"), mode="overwrite"
        )

    statement = (
        f"SELECT period_month, blended_revenue FROM v_margin_summary WHERE {CURRENT}"
    )
    write_control("2026-02")
    tables = Tables(spark, margin_fact=fact, report_control=str(tmp_path / "control"))
    catalog.publish_views(tables, ["v_margin_summary"])
    assert rows_of(spark.sql(statement)) == [("2026-02", 4800.50)]
    write_control("2026-03")
    spark.sql("REFRESH TABLE report_control")
    assert rows_of(spark.sql(statement)) == [("2026-03", 100)]
    with pytest.raises(ValueError, match="unknown view"):
        catalog.read_view(spark, "margin_fact")


def test_bound_parameters_prevent_sql_injection(spark, fact):
    catalog.register_tables(Tables(spark, margin_fact=fact), ["margin_fact"])
    # The second value simulates a SQL injection attempt.
    for name, expected_count in (("Dune", 2), ("x' OR '1'='1", 0)):
        for placeholder, params in ((":name", {"name": name}), ("?", [name])):
            statement = f"SELECT * FROM margin_fact WHERE parentname = {placeholder}"
            assert catalog.run_sql(spark, statement, params).count() == expected_count
