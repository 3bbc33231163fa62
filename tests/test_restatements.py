"""Check spelling standardization, tool cost amortization and discount limits against hand-calculated values."""

from __future__ import annotations

from marginscope.analytics.amortization import amortize_tool_costs
from marginscope.analytics.reach import buyer_reach
from marginscope.models.discount_limits import simulate_discount_limits
from marginscope.plans.spellings import respellings, standardize_spellings
from marginscope.sources import MonthlyTable, Tables
from tests.support import (
    assert_same_rows,
    fact_of,
    create_input_df,
    rows_of,
    make_sale,
    tool,
)


def test_spelling_standardization_is_idempotent(spark, tmp_path):
    names = ("Birch  Co", "Birch  Co", "birch co ", "Élm", "élm", "ash", "Ash", None)
    lines = [make_sale(parentname=name) for name in names]
    lines += [
        make_sale(period_month=month) for month in (" 2026-2", "2026-0", "2025-13 ")
    ]
    lines += [
        make_sale(customer_type="dealer", sales_amt=None),
        make_sale(gl_code=" "),
        make_sale(gl_code=""),
    ]
    table = MonthlyTable(spark, str(tmp_path))
    expected = [
        ("parentname", "birch co ", "Birch  Co", 1, 100.0, 3),
        ("parentname", "ash", "Ash", 1, 100.0, 2),
        ("period_month", " 2026-2", "2026-02", 1, 100.0, 12),
        ("customer_type", "dealer", "DEALER", 1, 0.0, 1),
        ("gl_code", " ", "", 1, 100.0, 2),
    ]
    assert_same_rows(
        rows_of(standardize_spellings(fact_of(spark, lines), table)), expected
    )
    written_df = Tables(spark, margin_fact=table.path).fact
    assert written_df.count() == len(lines) and respellings(written_df).isEmpty()


def test_tool_costs_are_amortized_until_longest_active_agreement_ends(spark):
    terms = [
        ("2025-01-01", "2026-03-01"),
        ("2026-01-01", "2026-01-31"),
        ("2026-01-11", "2030-01-01"),
    ]
    terms += [("2020-01-01", None)]
    agreements = [
        {"parentname": "Alder", "start_date": start, "end_date": end}
        for start, end in terms
    ]
    lines = [
        tool("2026-01-10", 300),
        make_sale("2026-02-02", sales_amt=2000),
        tool("2026-01-10", 5, period_month="2026-1"),
    ]
    lines += [tool("2026-01-10", 50, period_month="2026-05")]
    lines += [tool("2026-01-10", 120, parentname="Birch", price_branch_region=None)]
    result_df = amortize_tool_costs(
        fact_of(spark, lines), create_input_df(spark, "tool_agreements", agreements)
    )
    charges = rows_of(result_df.orderBy("period_month"))
    assert [row for row in charges if row[1]] == [
        ("2026-01", "East", 300, 100, 200, None),
        ("2026-02", "East", 0, 100, 100, -5),
        ("2026-03", "East", 0, 100, 0, None),
        ("2026-05", "East", 50, 50, 0, None),
    ]
    assert [row[3:5] for row in charges if not row[1]] == [
        (10, balance) for balance in range(110, -1, -10)
    ]


def test_discount_limit_raises_prices_and_reduces_volume(spark):
    lines = [
        make_sale(sales_amt=amount, suggested_amt=100, cogs_amt=40, master2=None)
        for amount in (50, 90)
    ]
    result_df = simulate_discount_limits(
        fact_of(spark, [*lines, make_sale(cogs_amt=None)]), [0, 10, 50]
    )
    expected = [
        (0, 2, 140, 60, 120, 140.0, 84.0),
        (10, 1, 140, 60, 100, 140.0, 50 + 250 / 9),
        (50, 0, 140, 60, 60, 140.0, 60.0),
    ]
    assert_same_rows(
        rows_of(result_df.drop("channel", "customer_tier").orderBy("limit_pct")),
        expected,
        ordered=True,
    )


def test_buyer_counts_are_exact_across_bitmap_words_and_months(spark):
    ids_by_day = {
        "2025-01-05": range(100),
        "2025-12-05": range(90, 200),
        "2026-01-05": range(80, 95),
    }
    lines = [
        make_sale(day, parentname=f"account {buyer_id}")
        for day, ids in ids_by_day.items()
        for buyer_id in ids
    ]
    assert sorted(
        rows_of(
            buyer_reach(
                fact_of(spark, [*lines, *lines, make_sale(parentname=None)])
            ).drop("master2")
        )
    ) == [
        ("2025-01", 100, 100, 100),
        ("2025-12", 110, 200, 100),
        ("2026-01", 15, 120, 10),
    ]
