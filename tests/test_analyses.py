"""Boundary tests for the exact analytics queries, using small inputs and hand-calculated expected values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from marginscope.analytics import queries
from tests.support import (
    assert_same_rows,
    change,
    control,
    rows_of,
    make_sale,
    tool,
    write_input_tables,
)


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query,
        columns: str,
        expected: list[tuple],
        lines=(),
        where: str = "true",
        **tables,
    ) -> None:
        folder = write_input_tables(
            tmp_path, margin_fact=lines, report_control=[control()], **tables
        )
        assert_same_rows(
            rows_of(query(spark, folder).filter(where), *columns.split()), expected
        )

    return assert_query_result


def after(day: str, days: int) -> str:
    return (date.fromisoformat(day) + timedelta(days)).isoformat()


def make_agreement(
    agreement_id: int, start: str | None, end: str | None = None, **overrides
) -> dict:
    return {
        "agreement_id": agreement_id,
        "parentname": "Alder",
        "start_date": start,
        "end_date": end,
        **overrides,
    }


def test_conversion_history(check):
    lines = [
        tool("2026-01-05", 500, parentname="Small"),
        tool("2026-01-05", "500.50", parentname=None),
    ]
    sales = {
        "Gap": ("2025-11", 5),
        "Idle": ("2025-12", 0),
        "Flat": ("2025-12", 100),
        "Up": ("2025-12", "100.01"),
    }
    for name, (prior_month, current_amount) in sales.items():
        lines += [
            tool("2026-01-05", "500.01", parentname=name),
            make_sale(f"{prior_month}-05", parentname=name),
        ]
        lines.append(
            make_sale(
                "2026-01-20",
                parentname=name,
                sales_amt=current_amount,
                price_branch_region="West",
            )
        )
    expected = [
        (None, 501, "New Account"),
        ("Gap", 500, "New Account"),
        ("Idle", 500, "No Revenue Yet"),
        ("Flat", 500, "Flat / Declining"),
        ("Up", 500, "Growing"),
    ]
    expected = [(name, float(cost), status) for name, cost, status in expected]
    check(
        queries.tfa_conversion_history,
        "customer placement_cost revenue_status",
        expected,
        lines,
    )


def test_payback_occurs_at_break_even_and_is_not_reset_by_later_costs(check):
    lines = [
        make_sale("2025-10-01"),
        tool("2025-11-05", 80),
        make_sale("2025-11-01"),
        make_sale("2026-01-31"),
        tool("2026-02-01", 20),
    ]
    lines += [
        tool("2026-01-05", "40.01", parentname="Birch"),
        make_sale("2026-01-06", parentname="Birch"),
    ]
    expected = [
        ("Alder", 100.0, 80.0, "2026-01", 2),
        ("Birch", 40.01, 40.0, None, None),
    ]
    check(
        queries.tfa_payback,
        "parentname tfa_cost core_gp payback_month months_to_payback",
        expected,
        lines,
    )


def test_lift_covers_days_1_to_90_before_and_after_placement(check):
    amounts = {-91: 1, -90: 2, -1: 4, 0: 8, 1: 16, 90: 32, 91: 64}
    lines = [
        make_sale(after("2025-12-09", days), sales_amt=amount)
        for days, amount in amounts.items()
    ]
    lines += [tool("2025-12-09", 7), tool("2025-12-10", 9, parentname="Birch")]
    expected = [(7.0, 6.0, 48.0, True), (9.0, 0.0, 0.0, False)]
    check(
        queries.tfa_revenue_lift,
        "placement_cost revenue_before revenue_after is_complete",
        expected,
        lines,
    )


def test_attainment_range_is_inclusive_and_capped_at_as_of_date(check):
    amounts = {
        "2026-01-30": 1,
        "2026-01-31": 2,
        "2026-02-01": 4,
        "2026-03-10": 8,
        "2026-03-11": 16,
    }
    agreements = [
        make_agreement(1, "2026-01-31", "2026-02-01", monthly_commitment=6),
        make_agreement(2, "2026-02-01", monthly_commitment=0),
        make_agreement(3, "2026-03-11"),
        make_agreement(4, "2026-02-02", "2026-02-01"),
    ]
    check(
        queries.agreement_attainment,
        "agreement_id term_months core_revenue committed_amt attainment_pct",
        [(1, 2, 6.0, 12.0, 50.0), (2, 2, 12.0, 0.0, None)],
        [make_sale(day, sales_amt=amount) for day, amount in amounts.items()],
        tool_agreements=agreements,
    )


def test_trailing_window_includes_month_12_and_excludes_month_13(check):
    lines = [
        make_sale("2025-01-05", item_sn2="A"),
        make_sale("2025-12-05", item_sn2="B", cogs_amt=100),
    ]
    lines.append(make_sale("2026-01-05", item_sn2="B", sales_amt=300, cogs_amt=None))
    expected = [
        ("2025-01", 100.0, 40.0, 1),
        ("2025-12", 200.0, 20.0, 2),
        ("2026-01", 400.0, 0.0, 1),
    ]
    columns = "period_month trailing_revenue trailing_margin_pct trailing_products"
    check(queries.account_trailing_margin, columns, expected, lines)


def test_cube_counts_distinct_accounts_and_distinguishes_totals_from_nulls(check):
    lines = [
        make_sale(),
        make_sale(master2=None),
        make_sale(master2=None, parentname="Birch"),
        make_sale(parentname=None, cogs_amt=100),
    ]
    expected = [
        (14, "NAILS", 2, 20.0, 1),
        (14, None, 2, 40.0, 2),
        (15, None, 4, 30.0, 2),
    ]
    columns = "rolled_up master2 row_count blended_margin_pct customer_count"
    check(queries.margin_cube, columns, expected, lines, where="rolled_up >= 14")


def test_order_on_placement_date_counts_as_last_order_not_next(check):
    lines = [
        tool("2026-02-02", 1),
        make_sale("2026-02-02"),
        make_sale("2026-02-03", sales_amt=0),
        *[make_sale("2026-02-05")] * 2,
    ]
    columns = "last_order_on days_to_order next_order_revenue"
    check(
        queries.tfa_days_to_first_order, columns, [(date(2026, 2, 2), 3, 200.0)], lines
    )


def test_agreement_coverage_includes_start_and_end_dates(check):
    costs = {
        "2026-01-09": 1,
        "2026-01-10": 2,
        "2026-01-20": 4,
        "2026-01-21": 8,
        None: 16,
    }
    check(
        queries.tfa_cost_without_agreement,
        "row_count uncovered_cost first_date last_date has_agreement",
        [(3, 25.0, date(2026, 1, 9), date(2026, 1, 21), True)],
        [tool(day, cost) for day, cost in costs.items()],
        tool_agreements=[
            make_agreement(1, "2026-01-10", "2026-01-20"),
            make_agreement(2, None),
        ],
    )


def test_year_over_year_looks_exactly_twelve_months_back(check):
    lines = [
        make_sale("2025-01-05", sales_amt=-50),
        make_sale("2026-01-05"),
        make_sale("2026-02-05"),
    ]
    expected = [
        ("2025-01", None, None),
        ("2026-01", -50.0, 300.0),
        ("2026-02", None, None),
    ]
    check(
        queries.margin_year_over_year,
        "period_month prior_revenue revenue_growth_pct",
        expected,
        lines,
    )


def test_returns_match_latest_sale_on_or_before_return_date(check):
    amounts = [
        ("2026-01-01", -1),
        ("2026-01-02", 100),
        ("2026-01-02", -100),
        ("2026-01-09", "-100.01"),
    ]
    expected = [(1.0, None, True), (100.0, 0, False), (100.01, 7, True)]
    lines = [make_sale(day, sales_amt=amount) for day, amount in amounts]
    check(
        queries.return_matching, "returned_amt days_held exceeds_sale", expected, lines
    )


def test_reorder_is_overdue_beyond_twice_lower_median_interval(check):
    days_ago = {
        "late": (11, 12, 17, 37, 67),
        "on time": (10, 11, 16, 36, 66),
        "too few": (90, 91, 92, 92),
    }
    lines = [
        make_sale(after("2026-03-10", -days), item_sn2=item)
        for item, offsets in days_ago.items()
        for days in offsets
    ]
    check(
        queries.overdue_reorders,
        "item_sn2 purchase_days usual_gap_days days_since",
        [("late", 5, 5, 11)],
        lines,
    )


def test_revenue_movement_classifies_each_transition(check):
    amounts = {
        "2025-01": 100,
        "2025-02": 100,
        "2025-03": "100.01",
        "2025-04": 100,
        "2025-07": 1,
    }
    movements = ["NEW", "FLAT", "GROWING", "DECLINING", "LOST", None, "RETURNING"]
    expected = [
        (f"2025-0{month}", name) for month, name in enumerate(movements, 1) if name
    ]
    lines = [
        make_sale(f"{month}-05", sales_amt=amount) for month, amount in amounts.items()
    ]
    check(queries.account_revenue_movement, "period_month movement", expected, lines)


def test_row_is_late_from_start_of_fourth_day_after_month_end(check):
    lines = [
        make_sale(loaded_at="2026-03-03T23:59:59.999999"),
        make_sale(loaded_at="2026-03-04T00:00", cogs_amt=100),
    ]
    columns = "late_rows revenue_at_close margin_at_close_pct final_margin_pct"
    check(queries.late_row_restatement, columns, [(1, 100.0, 40.0, 20.0)], lines)


def test_cumulative_profit_share_exceeds_100_percent_before_losses(check):
    lines = [
        make_sale(parentname="a"),
        make_sale(parentname="B"),
        tool("2026-01-05", 30, parentname="A"),
        make_sale(parentname=None),
    ]
    expected = [("B", 1, 80.0), ("a", 2, 160.0), ("A", 3, 100.0)]
    check(
        queries.customer_profit_concentration,
        "parentname place cumulative_gp_pct",
        expected,
        lines,
    )


def test_pacing_extends_to_day_31_in_short_month(check):
    lines = [
        make_sale("2026-02-01", sales_amt=50),
        make_sale("2026-01-02"),
        make_sale("2026-01-31"),
    ]
    lines.append(make_sale("2026-03-01", period_month="2026-02"))
    expected = [(1, 50.0, None), (2, 50.0, 50.0), (30, 50.0, 50.0), (31, 50.0, 25.0)]
    columns = "day_of_month current_revenue pace_pct"
    check(
        queries.month_to_date_pacing,
        columns,
        expected,
        lines,
        where="day_of_month NOT BETWEEN 3 AND 29",
    )


def test_crossover_restatement_requires_flag_and_transaction_date(check):
    lines = [
        make_sale("2026-01-31", period_month="2026-02", is_period_crossover=flag)
        for flag in (True, False, None)
    ]
    lines.append(make_sale(None, period_month="2026-02", is_period_crossover=True))
    expected = [("2026-01", 0.0, 100.0, 0, 1), ("2026-02", 400.0, 300.0, 1, 0)]
    columns = "period_month booked_revenue restated_revenue rows_out rows_in"
    check(queries.crossover_restatement, columns, expected, lines)


def test_line_is_underpriced_strictly_below_cost_or_80_percent_of_peer_price(check):
    amounts = [
        ("79.99", 1),
        (80, 80),
        (100, "100.01"),
        (200, None),
        (300, 1),
        (400, 1),
        (100, 1),
        (90, 1),
    ]
    lines = [
        make_sale(line_id=line_id, sales_amt=price, cogs_amt=cost)
        for line_id, (price, cost) in enumerate(amounts)
    ]
    expected = [(0, 100.0, True, False), (2, 100.0, False, True)]
    check(
        queries.underpriced_lines,
        "line_id peer_price below_peers below_cost",
        expected,
        lines,
    )


def test_price_percentiles_are_interpolated(check):
    lines = [
        make_sale(sales_amt=10),
        make_sale(sales_amt=40, sales_qty=2),
        make_sale(sales_amt=70),
    ]
    check(
        queries.price_dispersion,
        "average_price p10 p50 p90",
        [(30.0, 12.0, 20.0, 60.0)],
        lines,
    )


def test_cost_allocation_assigns_leftover_cents_by_largest_remainder(check):
    lines = [
        tool("2026-01-05", "1.01"),
        *(make_sale(item_sn2=item) for item in (None, "b", "B")),
    ]
    lines += [
        tool("2026-01-05", "-0.10", parentname="Birch"),
        tool("2026-01-05", 3, parentname=None),
    ]
    lines += [
        make_sale(parentname="Birch", item_sn2=item, sales_amt=amount)
        for item, amount in (("A", 1), ("B", 2))
    ]
    lines += [make_sale(parentname="Cedar"), make_sale(parentname=None)]
    expected = [
        *[
            ("Alder", "B", "PRODUCT", 0.34),
            ("Alder", "b", "PRODUCT", 0.34),
            ("Alder", None, "PRODUCT", 0.33),
        ],
        *[("Birch", "A", "PRODUCT", -0.03), ("Birch", "B", "PRODUCT", -0.07)],
        *[("Cedar", "N1", "PRODUCT", 0.0), (None, None, "UNALLOCATED", 3.0)],
    ]
    check(
        queries.tfa_cost_allocation,
        "parentname item_sn2 kind allocated_cost",
        expected,
        lines,
    )


def test_ledger_audit_flags_invalid_agreement_references(check):
    agreements = [
        make_agreement(1, "2026-02-10", "2026-02-10"),
        make_agreement(2, "2026-01-01", parentname=None),
        make_agreement(4, None),
        make_agreement(8, "2026-02-11"),
    ]
    check(
        queries.ledger_fault_audit,
        "fault revenue",
        [
            ("AGREEMENT_OF_OTHER_ACCOUNT", 2.0),
            ("AGREEMENT_WITHOUT_START", 4.0),
            ("OUTSIDE_AGREEMENT_TERM", 8.0),
            ("UNKNOWN_AGREEMENT", 16.0),
        ],
        ledger_changes=[
            change(0, 0),
            *(change(n, n, agreement_id=n, sales_amt=n) for n in (1, 2, 4, 8, 16)),
        ],
        tool_agreements=agreements,
        customer_accounts=[{"account_id": 1, "account_name": "Alder"}],
        product_catalog=[{"product_id": 1}],
        branches=[{"branch_id": 1}],
    )


def account(
    account_id: int,
    parent_id: int | None = None,
    name: str | None = None,
    payer: str | None = None,
) -> dict:
    return {
        "account_id": account_id,
        "parent_account_id": parent_id,
        "account_name": name,
        "payer_ref": payer,
    }


def test_seasonality_uses_only_years_with_all_twelve_months(check):
    lines = [make_sale(f"2024-{month:02}-05") for month in range(1, 12)] + [
        make_sale("2024-12-05", master2=None, sales_amt=80)
    ]
    lines += [
        make_sale("2024-01-06"),
        *(make_sale(f"2025-{month:02}-05", master2="SCREWS") for month in range(1, 12)),
    ]
    lines.append(make_sale("2025-12-05", is_service=True))
    expected = [("NAILS", 1, 200.0, 2.0, 40.0), ("NAILS", 12, 0.0, 0.0, None)]
    expected += [(None, 1, 0.0, 0.0, None), (None, 12, 80.0, 12.0, 25.0)]
    columns = "master2 month_of_year revenue seasonal_index margin_pct"
    check(
        queries.revenue_seasonality,
        columns,
        expected,
        lines,
        where="month_of_year IN (1, 12)",
    )


def test_regional_share_denominator_includes_unlisted_regions(check):
    lines = [
        make_sale("2026-01-05", price_branch_region=region)
        for region in ("East", "Corporate", None)
    ]
    lines += [
        make_sale(sales_amt=200),
        make_sale(price_branch_region="corporate"),
        make_sale(master2=None),
    ]
    expected = [
        ("NAILS", "East", 33.33, 66.67, 33.34),
        ("NAILS", "corporate", 0.0, 33.33, 33.33),
    ]
    expected.append((None, "East", None, 100.0, None))
    check(
        queries.regional_share_shift,
        "master2 region prior_share_pct current_share_pct shift_pp",
        expected,
        lines,
    )


def test_margin_bridge_attributes_new_channel_to_mix_and_requires_consecutive_months(
    check,
):
    lines = [
        make_sale("2025-10-05"),
        make_sale("2025-12-05"),
        make_sale("2026-01-05", cogs_amt=50),
    ]
    lines += [
        make_sale("2026-01-05", customer_type=None, sales_amt=300, cogs_amt=240),
        make_sale("2026-02-05", sales_amt=-1),
    ]
    columns = "period_month prior_margin_pct margin_pct mix_pp rate_pp interaction_pp"
    check(
        queries.margin_bridge_history,
        columns,
        [("2026-01", 40.0, 27.5, -15.0, 10.0, -7.5)],
        lines,
    )


def test_alert_requires_deviation_over_ten_points_from_28_day_lower_median(check):
    costs = {0: 60, 1: 50, 28: "49.99", 29: 61, 58: 99}
    lines = [
        make_sale(after("2025-12-01", days), cogs_amt=cost)
        for days, cost in costs.items()
    ]
    expected = [
        (40.0, 0, None, False),
        (50.0, 1, 40.0, False),
        (50.01, 2, 40.0, True),
        (39.0, 2, 50.0, True),
    ]
    expected.append((1.0, 0, None, False))
    check(
        queries.daily_margin_alerts,
        "margin_pct baseline_days baseline_pct is_alert",
        expected,
        lines,
    )


def test_reconciliation_assigns_each_line_to_first_matching_scope(check):
    lines = [
        tool("2026-02-02", 20, is_service=True),
        make_sale(is_service=True, is_period_crossover=True, cogs_amt=0),
    ]
    lines += [
        make_sale(is_tfa=None, is_period_crossover=True),
        make_sale(is_service=None, cogs_amt=None),
        make_sale(cogs_amt=80),
    ]
    expected = [
        ("TFA", None, -5.0),
        ("SERVICE", 100.0, 25.0),
        ("CROSSOVER", 40.0, 10.0),
        ("UNFLAGGED", None, None),
    ]
    expected.append(("CORE", 20.0, 5.0))
    check(
        queries.blended_to_core_reconciliation,
        "scope margin_pct contribution_pp",
        expected,
        lines,
    )


def test_quality_audit_counts_line_under_each_failed_check(check):
    lines = [
        make_sale(),
        make_sale(parentname="  ", cogs_amt=None, is_tfa=None, customer_type="dealer"),
    ]
    lines += [
        make_sale(
            "2026-01-31",
            line_id=2,
            period_month="2026-02",
            sales_amt=None,
            cogs_amt=None,
        )
    ]
    lines += [
        make_sale(period_month="2026-02 "),
        make_sale(period_month=None, customer_type=None),
    ]
    expected = [
        ("2026-02", True, 1, 1, 1, 1, 100.0, 1, 1),
        ("2026-02 ", False, 0, 0, 0, 0, 0.0, 1, 0),
        (None, False, 0, 0, 0, 0, 0.0, 0, 1),
    ]
    columns = """period_month valid_month repeated_rows null_flag_rows no_account_rows no_cost_rows uncosted_revenue
        misdated_rows odd_channel_rows"""
    check(queries.fact_quality_audit, columns, expected, lines)


def test_ranks_accounts_with_at_least_1000_net_revenue_by_rounded_margin(check):
    sales = [
        ("Exact", 1000, "599.96"),
        ("Larger", 2000, 1200),
        (None, 1000, 600),
        ("Uncosted", 5000, None),
    ]
    sales += [("Netted", 1000, 0), ("Netted", "-0.01", 0), ("Half", 1000, "599.95")]
    lines = [
        make_sale(parentname=name, sales_amt=amount, cogs_amt=cost)
        for name, amount, cost in sales
    ]
    expected = [
        (1, "Half", 40.01),
        (2, "Larger", 40.0),
        (3, "Exact", 40.0),
        (4, None, 40.0),
    ]
    check(
        queries.top_customers_by_margin, "place parentname margin_pct", expected, lines
    )


def test_product_mix_includes_crossovers_and_returns_but_last_bought_ignores_returns(
    check,
):
    lines = [
        make_sale(sales_amt=300, is_period_crossover=True),
        make_sale("2026-02-09", sales_amt=-50, item_sn2="N2"),
    ]
    lines += [
        make_sale(master2=None, item_sn2=None, sales_amt=-50),
        make_sale(is_service=None),
        make_sale(parentname=None),
    ]
    expected = [("NAILS", 125.0, 2, date(2026, 2, 2), 1), (None, -25.0, 0, None, 2)]
    check(
        queries.account_product_mix,
        "master2 share_pct distinct_products last_bought place",
        expected,
        lines,
    )


def test_top_parent_resolves_roots_and_flags_orphans_and_cycles(check):
    accounts = [
        account(1, name="Top"),
        account(2, 1),
        account(3, 2),
        account(4, 99, "Lost"),
        account(5, 4),
    ]
    accounts += [account(6, 6, "Self"), account(7, 6)]
    expected = [
        (account_id, 1, "Top", account_id - 1, "OK") for account_id in (1, 2, 3)
    ]
    expected += [(4, 4, "Lost", 0, "ORPHAN"), (5, 4, "Lost", 1, "ORPHAN")]
    expected += [(account_id, None, None, None, "LOOP") for account_id in (6, 7)]
    columns = "account_id top_account_id parentname depth status"
    check(queries.account_top_parent, columns, expected, customer_accounts=accounts)


def test_accounts_in_cycle_share_subtree_totals_of_current_lines(check):
    changes = [
        change(1, 1, sales_amt=999),
        *[change(2, 1, "U")] * 2,
        change(3, 2, account_id=3, cogs_amt=None),
    ]
    changes += [
        change(4, 3, account_id=4),
        change(5, 3, "D"),
        change(6, 4, account_id=99),
    ]
    check(
        queries.account_hierarchy_margin,
        "account_id subtree_accounts own_revenue subtree_revenue subtree_gp",
        [
            (1, 3, 100.0, 200.0, 40.0),
            (2, 3, 0.0, 200.0, 40.0),
            (3, 1, 100.0, 100.0, 0.0),
            (4, 1, 0.0, 0.0, 0.0),
        ],
        customer_accounts=[account(1, 2), account(2, 1), account(3, 2), account(4)],
        ledger_changes=changes,
    )


def test_duplicate_groups_link_by_parent_payer_and_name_ignoring_blanks(check):
    accounts = [
        account(1),
        account(2, 1, payer="P"),
        account(3, name=" Oak  Co", payer="P"),
        account(4, name="oak co"),
    ]
    accounts += [
        account(5, 99, " ", ""),
        account(6, 99, "", ""),
        account(7, name="oak\tco", payer="p"),
    ]
    expected = [
        *((account_id, 1, 4, 3) for account_id in (1, 2, 3, 4)),
        (5, 5, 1, 0),
        (6, 6, 1, 0),
        (7, 7, 1, 1),
    ]
    columns = "account_id group_id group_size top_accounts"
    check(
        queries.account_duplicate_groups, columns, expected, customer_accounts=accounts
    )


def test_similar_names_allow_one_code_point_edit_but_not_transposition(check):
    lines = [
        make_sale(parentname=name)
        for name in ("Elm", "Elm", " elm", "Elm🌳", "Eml", "Öl", "öl", " ", "", "x")
    ]
    expected = [
        (" elm", "Elm", 0, 200.0),
        (" elm", "Elm🌳", 1, 100.0),
        ("Elm", "Elm🌳", 1, 100.0),
    ]
    check(
        queries.similar_account_names,
        "name_a name_b distance revenue_b",
        [*expected, ("Öl", "öl", 1, 100.0)],
        lines,
    )


def test_premium_does_not_offset_discount(check):
    lines = [
        make_sale(),
        make_sale(sales_amt=230),
        make_sale(parentname=None),
        make_sale(parentname="Birch", sales_amt=55),
    ]
    lines += [
        make_sale(parentname="Cedar", suggested_amt=0),
        make_sale("2026-01-05"),
        make_sale("2025-12-05"),
    ]
    expected = [
        ("CURRENT", 1, "Birch", 50.0, 55.0),
        ("CURRENT", 2, "Alder", 150.0, 65.0),
    ]
    expected += [
        ("CURRENT", 3, None, 90.91, 75.0),
        ("COMPARISON", 1, "Alder", 90.91, 10.0),
    ]
    columns = (
        "period_label rank_by_opportunity customer realization_pct running_opportunity"
    )
    check(queries.customer_opportunity_ranking, columns, expected, lines)


def test_product_opportunity_is_limited_to_top_20_per_month(check):
    lines = [make_sale(item_sn2=f"N{i:02}") for i in range(20)] + [
        make_sale(item_sn2=None)
    ]
    lines += [
        make_sale(item_sn2="Z", sales_amt="99.99"),
        make_sale(item_sn2=None, period_month="2026-2"),
    ]
    expected = [
        ("2026-02", 1, "Z", 10.01),
        ("2026-02", 20, "N18", 10.0),
        ("2026-2", 1, None, 10.0),
    ]
    columns = "period_month rank_by_opportunity item_sn2 gp_opportunity"
    rank_filter = "rank_by_opportunity NOT BETWEEN 2 AND 19"
    check(
        queries.product_opportunity_by_month,
        columns,
        expected,
        lines,
        where=rank_filter,
    )


def test_cost_increase_is_absorbed_unless_rounded_unit_price_increases(check):
    purchases = {
        1: (100, 60, 1),
        2: ("400.01", "240.02", 4),
        3: ("100.01", 70, 1),
        4: (90, 70, 1),
    }
    lines = [
        make_sale(
            f"2026-02-0{day}", sales_amt=amount, cogs_amt=cost, sales_qty=quantity
        )
        for day, (amount, cost, quantity) in purchases.items()
    ]
    columns = "txn_date unit_price unit_cost previous_cost absorbed_cost"
    check(
        queries.cost_pass_through,
        columns,
        [(date(2026, 2, 2), 100.0, 60.01, 60.0, 0.04)],
        lines,
    )


def test_price_index_weights_by_prior_quantities_and_chains_across_gaps(check):
    lines = [
        make_sale("2025-01-05"),
        make_sale(
            "2025-01-05", item_sn2="N2", sales_amt=300, cogs_amt=180, sales_qty=3
        ),
    ]
    lines += [
        make_sale("2025-02-05", sales_amt=1400, cogs_amt=600, sales_qty=10),
        make_sale("2025-02-05", item_sn2="N2"),
    ]
    lines += [
        make_sale("2025-02-05", item_sn2="New"),
        make_sale("2025-04-05"),
        make_sale("2025-05-05", sales_amt=50, cogs_amt=90),
    ]
    expected = [("2025-02", 2, 1.1, 110.0, 100.0), ("2025-05", 1, 0.5, 55.0, 150.0)]
    columns = "period_month matched_items price_link price_index cost_index"
    check(queries.like_for_like_price_index, columns, expected, lines)


def test_best_and_worst_products_break_ties_by_revenue_and_ignore_returns(check):
    sales = [
        ("A", 1000, 600),
        ("A", -500, 0),
        ("B", 2000, 1200),
        (None, 1000, 900),
        ("Small", "999.99", 0),
    ]
    lines = [
        make_sale(item_sn2=item, sales_amt=amount, cogs_amt=cost)
        for item, amount, cost in sales
    ]
    rankings = {"BEST": ("B", "A", None), "WORST": (None, "B", "A")}
    expected = [
        (side, rank, item)
        for side, items in rankings.items()
        for rank, item in enumerate(items, 1)
    ]
    check(queries.best_margin_products, "side place item_sn2", expected, lines)


def test_new_and_lost_products_have_only_volume_effect(check):
    lines = [
        make_sale("2026-01-05"),
        make_sale(sales_amt=330, cogs_amt=195, sales_qty=3),
        make_sale(sales_qty=0),
        make_sale(cogs_amt=None),
    ]
    lines += [make_sale("2026-01-05", item_sn2="Old"), make_sale(item_sn2="New")]
    expected = [
        ("CONTINUING", 80.0, 30.0, -15.0),
        ("LOST", -40.0, 0.0, 0.0),
        ("NEW", 40.0, 0.0, 0.0),
    ]
    check(
        queries.product_price_volume_bridge,
        "status volume_effect price_effect cost_effect",
        expected,
        lines,
    )


def test_affinity_pair_requires_three_distinct_invoices(check):
    invoices = ("aBcc", "aBcca", "aB", "a", "d")
    lines = [
        make_sale(txn_id=txn_id, item_sn2=item)
        for txn_id, items in enumerate(invoices)
        for item in items
    ]
    lines.append(make_sale(txn_id=2, item_sn2="c", sales_amt=0))
    columns = "item_a item_b invoices_both invoices_a invoices_b lift"
    check(queries.product_affinity_pairs, columns, [("B", "a", 3, 3, 4, 1.25)], lines)


def test_placement_thresholds_are_exclusive_and_customer_is_new_after_thirteen_months(
    check,
):
    costs = {"2024-01": 500, "2025-01": "500.01", "2026-02": 2000}
    lines = [tool(f"{month}-05", cost) for month, cost in costs.items()]
    lines += [
        tool("2026-01-05", "2000.01", parentname=None),
        tool("2026-02-05", None, parentname=None),
    ]
    lines.append(tool("2026-01-05", 9000, gl_code="fastener tools"))
    expected = [
        ("2024-01", "SMALL", True),
        ("2025-01", "LARGE", False),
        ("2026-02", "LARGE", True),
    ]
    expected += [("2026-01", "MAJOR", True), ("2026-02", "SMALL", True)]
    check(
        queries.tfa_placement_register,
        "period_month placement_segment is_new_customer",
        expected,
        lines,
    )


def test_cohort_tool_flag_uses_only_first_month_placements(check):
    lines = [
        make_sale("2025-11-05"),
        tool("2025-12-05", 9),
        make_sale("2026-02-05"),
        make_sale("2025-11-06", parentname="Birch"),
    ]
    lines += [
        tool("2025-11-05", 9, parentname="Cedar"),
        make_sale("2026-01-05", parentname="Cedar"),
    ]
    expected = [
        (False, 0, 2, 100.0),
        (False, 1, 2, 0.0),
        (False, 3, 2, 50.0),
        (True, 0, 1, 0.0),
        (True, 2, 1, 100.0),
    ]
    columns = "started_with_tools months_on cohort_accounts retention_pct"
    check(queries.account_cohort_retention, columns, expected, lines)


def test_no_margin_erosion_when_list_price_rises_with_cost(check):
    lines = [
        make_sale("2025-02-05", item_sn2=item, suggested_amt=100)
        for item in ("Eroded", "Kept")
    ]
    lines += [
        make_sale(item_sn2=item, suggested_amt=100, cogs_amt=75)
        for item in ("Eroded", "New")
    ]
    lines += [
        make_sale(item_sn2="Kept", suggested_amt=125, cogs_amt=75),
        make_sale("2026-01-05", item_sn2="New"),
    ]
    columns = "item_sn2 earlier_list_margin_pct list_margin_pct increase_needed_pct gp_at_stake"
    check(
        queries.list_margin_erosion,
        columns,
        [("Eroded", 40.0, 25.0, 25.0, 25.0)],
        lines,
    )
