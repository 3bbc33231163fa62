"""Test models against holdout data, direct solutions, and synthetic data with known effects."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marginscope.analytics.explanations import explain_margin_change
from marginscope.functions.sql import (
    CORE,
    LIST_PRICED,
    ORDER,
    PLACEMENT,
    VALID_MONTH,
    month_number,
)
from marginscope.models import (
    churn,
    conversion,
    costs,
    cross_sell,
    forecast,
    price_response,
    queries,
    segments,
    uplift,
)
from marginscope.reports import ReportPeriods
from marginscope.saved import read_fact
from tests.support import (
    assert_same_rows,
    query_duckdb,
    fact_of,
    get_final_plan,
    create_input_df,
    rows_of,
    make_sale,
    tool,
)


@pytest.fixture(scope="module")
def large_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


def area_under_roc(rows) -> float:
    positives, negatives = (
        np.array([row[-1] for row in rows if row[-2] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def assert_same_scores(actual, expected) -> None:
    """Assert that the rows have the same keys and predicted probabilities, ignoring labels."""
    assert {row[:-2]: row[-1] for row in actual} == pytest.approx(
        {row[:-2]: row[-1] for row in expected}, abs=1e-6
    )


def test_predicts_churn_without_data_leakage(spark, large_dir):
    predictions = rows_of(queries.account_churn_model(spark, large_dir))
    _, expected = query_duckdb(
        large_dir,
        f"""SELECT parentname, min(age) FILTER (age > 0) AS since, count(*) FILTER (age BETWEEN -89 AND 0) = 0
            FROM (SELECT *, DATE '2025-12-01' - txn_date AS age FROM margin_fact WHERE {ORDER} AND parentname NOTNULL)
            GROUP BY ALL HAVING since <= 180""",
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert area_under_roc(predictions) >= 0.7
    history_df = read_fact(spark, large_dir).filter("txn_date < '2025-12-01'")
    assert_same_scores(
        rows_of(churn.predict_churn(history_df, queries.BACKTEST_CUTOFF)), predictions
    )


def test_predicts_conversion_without_data_leakage(spark, large_dir):
    predictions = rows_of(queries.tfa_conversion_model(spark, large_dir))
    _, expected = query_duckdb(
        large_dir,
        f"""WITH lines AS (SELECT *, {month_number()} AS n FROM margin_fact WHERE {VALID_MONTH} AND parentname NOTNULL)
            SELECT e.parentname, e.period_month, coalesce(sum(sign(o.n - e.n) * sales_amt), 0) > 0
            FROM (SELECT DISTINCT parentname, period_month, n FROM lines WHERE {PLACEMENT}) e
            LEFT JOIN (FROM lines WHERE {ORDER}) o ON o.parentname = e.parentname AND abs(o.n - e.n) <= 3
            WHERE e.period_month BETWEEN '2025-09' AND '2025-11' GROUP BY ALL""",
    )
    assert_same_rows([row[:-1] for row in predictions], expected)
    assert area_under_roc(predictions) >= 0.66
    history_df = read_fact(spark, large_dir).filter("period_month <= '2025-09'")
    september_rows = [row for row in predictions if row[1] == "2025-09"]
    assert_same_scores(
        rows_of(conversion.score_placements(history_df, "2025-09", "2025-09")),
        september_rows,
    )


def test_churn_probability_defaults_to_half_without_training_data(spark):
    new_account_df = fact_of(spark, [make_sale("2025-11-30")])
    assert rows_of(churn.predict_churn(new_account_df, date(2025, 12, 1))) == [
        ("Alder", 1, True, 0.5)
    ]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, large_dir):
    forecast_rows = rows_of(queries.core_revenue_forecast(spark, large_dir))
    _, expected = query_duckdb(
        large_dir,
        f"""SELECT price_branch_region, customer_type, target,
                   coalesce(sum(sales_amt) FILTER (period_month = target), 0),
                   coalesce(sum(sales_amt) FILTER ({month_number()} = {month_number("target")} - 12), 0)
            FROM (SELECT *, unnest(['2025-12', '2026-01', '2026-02']) AS target FROM margin_fact)
            WHERE {CORE} AND {VALID_MONTH} AND price_branch_region NOTNULL AND customer_type NOTNULL
            GROUP BY ALL HAVING min(period_month) <= '2025-11'""",
    )
    assert_same_rows([row[:-1] for row in forecast_rows], expected)
    actual, last_year, predicted = np.array([row[3:] for row in forecast_rows]).T
    assert np.abs(predicted - actual).sum() < 0.8 * np.abs(last_year - actual).sum()
    cutoff_forecast_df = forecast.forecast_core_revenue(
        read_fact(spark, large_dir).filter("period_month <= '2025-11'"), "2025-11"
    )
    assert_same_rows(
        [(*row[:3], row[-1]) for row in rows_of(cutoff_forecast_df)],
        [(*row[:3], row[-1]) for row in forecast_rows],
    )


def test_forecast_carries_single_month_series_forward(spark):
    forecast_df = forecast.forecast_core_revenue(
        fact_of(spark, [make_sale("2025-11-03")]), "2025-11", horizon=2
    )
    assert rows_of(forecast_df, "period_month", "forecast_revenue") == [
        ("2025-12", 100),
        ("2026-01", 100),
    ]


@pytest.mark.parametrize("tables", ["sample", "hostile"])
def test_discount_effects_match_closed_form_ridge_solution(
    spark, data_dir, hostile_dir, tables
):
    input_dir = str(data_dir / "sf0.01") if tables == "sample" else hostile_dir
    _, lines = query_duckdb(
        input_dir,
        f"""SELECT parentname, item_sn2, ln(sales_amt / suggested_amt) FROM margin_fact
            WHERE {LIST_PRICED} AND parentname NOTNULL AND item_sn2 NOTNULL""",
    )
    counts = Counter(
        key
        for account, item, _ in lines
        for key in (("ACCOUNT", account), ("PRODUCT", item))
    )
    feature_index = {key: position for position, key in enumerate(counts)}
    normal_matrix = 10 * np.eye(len(feature_index))
    rhs = np.zeros(len(feature_index))
    mean = np.mean([line[2] for line in lines])
    for account, item, y in lines:
        indices = [feature_index["ACCOUNT", account], feature_index["PRODUCT", item]]
        normal_matrix[np.ix_(indices, indices)] += 1
        rhs[indices] += y - mean

    actual = rows_of(queries.account_discount_effects(spark, input_dir))
    assert {row[:2]: row[2] for row in actual} == counts
    solution = dict(zip(feature_index, np.linalg.solve(normal_matrix, rhs)))
    assert {row[:2]: row[3] for row in actual} == pytest.approx(solution, abs=0.001)


def test_holdout_cost_estimates_are_within_tolerance(spark, large_dir):
    holdout_df = queries.missing_cost_estimates(spark, large_dir).filter(
        "kind = 'HOLDOUT'"
    )
    assert (
        holdout_df.selectExpr(
            "sum(abs(estimated_cogs - cogs_amt)) / sum(abs(cogs_amt))"
        ).first()[0]
        < 0.04
    )


def test_cost_estimates_are_complete_without_holdout_leakage(spark, hostile_dir):
    fact_df = read_fact(spark, hostile_dir)
    periods = ReportPeriods.fixed("2026-02", None)
    actual = rows_of(costs.estimate_costs(fact_df, periods))
    _, expected = query_duckdb(
        hostile_dir,
        """SELECT line_id, if(cogs_amt IS NULL, 'MISSING', 'HOLDOUT'), item_sn2, sales_qty, cogs_amt FROM margin_fact
           WHERE item_sn2 NOTNULL AND sales_qty <> 0 AND (cogs_amt IS NULL OR period_month = '2026-02')""",
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(math.isfinite(row[-1]) and row[-1] * row[3] >= 0 for row in actual)
    perturbed_df = fact_df.withColumn(
        "cogs_amt", expr("if(period_month = '2026-02', cogs_amt * 7, cogs_amt)")
    )
    reestimated_df = costs.estimate_costs(perturbed_df, periods).drop("cogs_amt")
    assert_same_rows(rows_of(reestimated_df), [(*row[:4], row[5]) for row in actual])


def test_cost_estimates_fall_back_from_product_to_item_to_overall_ratio(spark):
    lines = [
        make_sale("2025-01-05"),
        make_sale(line_id=2, cogs_amt=None, sales_qty=-2),
        make_sale(line_id=3, cogs_amt=None, item_name="other pack"),
        make_sale(line_id=4, cogs_amt=None, item_sn2="new", sales_amt=50),
        make_sale(
            line_id=5, cogs_amt=None, item_sn2="new", sales_amt=None, sales_qty=3
        ),
    ]
    estimates_df = costs.estimate_costs(fact_of(spark, lines))
    assert sorted(rows_of(estimates_df, "line_id", "estimated_cogs")) == [
        (2, -120),
        (3, 60),
        (4, 30),
        (5, 180),
    ]


def test_margin_uses_estimates_for_missing_costs(spark):
    lines = [
        make_sale(),
        make_sale(cogs_amt=None),
        make_sale(None, cogs_amt=None),
        make_sale("2026-01-05", cogs_amt=None, sales_amt=None),
    ]
    assert_same_rows(
        rows_of(costs.margin_with_estimated_costs(fact_of(spark, lines))),
        [
            ("2026-02", 200.0, 40.0, 1, 40.0, 20.0, 40.0),
            ("2026-01", None, None, 0, 0.0, None, None),
            (None, 100.0, None, 1, 40.0, None, 40.0),
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, data_dir, scale):
    input_dir = str(data_dir / scale)
    actual = rows_of(queries.account_segments(spark, input_dir))
    _, purchases = query_duckdb(
        input_dir,
        f"""SELECT parentname, gl_code, sum(sales_amt) FROM margin_fact
            WHERE {ORDER} AND parentname NOTNULL AND gl_code NOTNULL GROUP BY ALL""",
    )
    revenue = {row[:2]: row[2] for row in purchases}
    assert sorted(row[0] for row in actual) == sorted({name for name, _ in revenue})
    categories = sorted({category for _, category in revenue})
    profiles = np.array(
        [
            [revenue.get((name, code), 0) / total for code in categories]
            for name, total, _ in actual
        ]
    )
    labels = np.array([row[2] for row in actual])
    assert set(labels) == set(range(6))
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.5 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_identical_profiles_share_a_segment_on_small_input(spark):
    sales_by_account = {"A": (0.1, 0.2), "B": (100, 200), "C": (5, 1)}
    lines = [
        make_sale(parentname=name, gl_code=code, sales_amt=amount)
        for name, amounts in sales_by_account.items()
        for code, amount in zip("XY", amounts)
    ]
    actual = dict(
        rows_of(
            segments.segment_accounts(fact_of(spark, lines)), "parentname", "segment"
        )
    )
    assert actual["A"] == actual["B"] != actual["C"]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, large_dir
):
    _, orders = query_duckdb(
        large_dir,
        f"""SELECT DISTINCT parentname, master2, txn_date < '2025-12-01' FROM margin_fact
            WHERE {ORDER} AND parentname NOTNULL AND master2 NOTNULL AND txn_date NOTNULL""",
    )
    history = defaultdict(set)
    holdout = {
        (account, group) for account, group, is_history in orders if not is_history
    }
    for account, group, is_history in orders:
        if is_history:
            history[account].add(group)
    buyer_counts = Counter(group for groups in history.values() for group in groups)
    popular_groups = sorted(
        buyer_counts, key=lambda group: (-buyer_counts[group], group)
    )
    baseline = {
        account: [group for group in popular_groups if group not in groups][:5]
        for account, groups in history.items()
    }

    actual = rows_of(queries.cross_sell_recommendations(spark, large_dir))
    expected_ranks = [
        (account, index + 1)
        for account, groups in baseline.items()
        for index in range(len(groups))
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected_ranks)
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    assert all(
        group not in history[account] and hit == ((account, group) in holdout)
        for account, _, group, hit in actual
    )
    baseline_hits = sum(
        (account, group) in holdout
        for account, groups in baseline.items()
        for group in groups
    )
    assert sum(row[3] for row in actual) > 1.3 * baseline_hits


def test_recommendations_prioritize_subgroup_and_ignore_holdout_orders(spark):
    purchases = {
        "Me": ("Decks", "a"),
        "Peer": ("Decks", "ab"),
        "X": ("Roofs", "c"),
        "Y": ("Roofs", "cd"),
    }
    lines = [
        make_sale(
            "2025-06-01", parentname=name, customer_subtype=subgroup, master2=group
        )
        for name, (subgroup, groups) in purchases.items()
        for group in groups
    ]
    lines += [make_sale("2025-12-01", parentname="Me", master2=group) for group in "de"]
    recommendations_df = cross_sell.recommend_groups(
        fact_of(spark, lines), date(2025, 12, 1)
    ).filter("parentname = 'Me'")
    assert sorted(rows_of(recommendations_df.drop("parentname"))) == [
        (1, "b", False),
        (2, "c", False),
        (3, "d", True),
    ]


def test_uplift_separates_placement_effect_from_large_account_trend(spark):
    """Account size is a confounder: large accounts grow regardless of treatment and receive most placements.

    A placement adds 40 to monthly gross profit, and an agreement without a placement adds 500.
    """
    rng = random.Random(11)
    lines, agreements = [], []
    for account_id in range(240):
        name = f"account {account_id}"
        is_large = account_id % 2 == 0
        has_placement = rng.random() < (0.6 if is_large else 0.1)
        agreement_only = account_id % 20 == 3
        if has_placement:
            lines.append(tool("2025-04-10", 100, parentname=name))
        elif agreement_only:
            agreements.append(
                {
                    "agreement_id": account_id,
                    "parentname": name,
                    "start_date": "2025-04-01",
                }
            )
        for month in range(19):
            day = date(2024 + month // 12, month % 12 + 1, 15).isoformat()
            effect = (40 if has_placement else 500 if agreement_only else 0) * (
                day > "2025-05"
            )
            gp = (2000 + 50 * month if is_large else 120) + effect + rng.randint(-5, 5)
            lines.append(make_sale(day, parentname=name, sales_amt=gp, cogs_amt=0))

    inputs = fact_of(spark, lines), create_input_df(
        spark, "tool_agreements", agreements
    )
    overall = uplift.incremental_profit(*inputs, today=date(2025, 8, 5)).first()
    assert (
        overall.measured_placements
        == overall.placed_accounts
        == sum(line["is_tfa"] for line in lines)
    )
    assert 0 < overall.standard_error < 3
    assert overall.incremental_gp_per_placement == pytest.approx(
        120, abs=3 * overall.standard_error
    )
    assert overall.measured_net_profit == pytest.approx(
        overall.incremental_gp - 100 * overall.measured_placements
    )
    assert overall.placebo_gp_per_placement == pytest.approx(
        0, abs=3 * overall.placebo_standard_error
    )


def test_every_placement_is_measured_or_has_an_exclusion_reason(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows = queries.tfa_incremental_profit(spark, input_dir).collect()
    _, [(account_count, placement_count, total_cost)] = query_duckdb(
        input_dir,
        """SELECT count(DISTINCT parentname) FILTER (is_tool),
                  count(DISTINCT (parentname, period_month)) FILTER (is_tool), sum(cogs_amt - sales_amt)
           FROM (SELECT *, gl_code = 'FASTENER TOOLS' AS is_tool FROM margin_fact WHERE is_tfa)""",
    )
    assert rows[0].placed_accounts == account_count
    for grain in ("ALL", "CHANNEL", "KIND", "OUTCOME"):
        assert (
            sum(row.placements for row in rows if row.grain == grain) == placement_count
        )
        assert sum(row.tfa_cost for row in rows if row.grain == grain) == pytest.approx(
            total_cost
        )
    assert all(
        row.measured_placements == row.placements * (row.outcome == "MEASURED")
        for row in rows
        if row.outcome
    )
    assert {row.kind for row in rows if row.kind and row.standard_error} == {
        "FIRST",
        "NEW_ACCOUNT",
        "REPEAT",
    }


def test_estimates_cost_from_price_for_lines_without_item_or_quantity(spark):
    overrides = (
        {"item_sn2": None},
        {"sales_qty": None},
        {"sales_qty": 0, "sales_amt": -50},
    )
    monthly_df = costs.margin_with_estimated_costs(
        fact_of(
            spark,
            [
                make_sale(),
                *(make_sale(cogs_amt=None, **fields) for fields in overrides),
            ],
        )
    )
    assert rows_of(monthly_df, "estimated_rows", "estimated_gp") == [(3, 60)]


@pytest.mark.parametrize("seed", [1, 2])
def test_pruned_slice_search_matches_exhaustive_search(spark, seed):
    rng = random.Random(seed)
    columns = (
        "customer_type",
        "customer_tier",
        "price_branch_region",
        "master2",
        "parentname",
    )
    cells = sorted(
        {(*rng.choices("AB", k=4), f"account {rng.randrange(25)}") for _ in range(150)}
    )
    current_costs = {
        cell: 60 + rng.randint(-9, 12) + 25 * (seed == 2 and cell[-1] == "account 7")
        for cell in cells
    }
    lines = [make_sale("2026-01-05", **dict(zip(columns, cell))) for cell in cells]
    lines += [
        make_sale(
            "2026-02-05", cogs_amt=current_costs[cell], **dict(zip(columns, cell))
        )
        for cell in cells
    ]

    effects, sizes = Counter(), Counter()
    for cell, cost in current_costs.items():
        for pattern in product(*((value, None) for value in cell)):
            effects[pattern] += (60 - cost) / len(cells)
            sizes[pattern] += (260 + cost) / (
                260 * len(cells) + sum(current_costs.values())
            )
    margin_change = effects[(None,) * 5]
    scores = {
        key: (margin_change * sizes[key] - effects[key]) / math.sqrt(sizes[key] + 0.01)
        for key in effects
    }

    best_slice = explain_margin_change(
        fact_of(spark, lines), ReportPeriods.fixed("2026-02", "2026-01"), slices=1
    ).first()
    assert (
        best_slice.margin_change_pp == pytest.approx(margin_change)
        and margin_change < 0
    )
    assert scores[tuple(best_slice)[2:7]] == pytest.approx(max(scores.values()))


def test_attributes_injected_cost_increases_to_simplest_slices(spark):
    lines = []
    for region in ("East", "South", None):
        for group in ("NAILS", "SCREWS", "BLADES", "DISCS"):
            for account in range(10):
                cell = {
                    "price_branch_region": region,
                    "master2": group,
                    "parentname": f"account {account}",
                }
                increase = (
                    20
                    if (region, group) == (None, "SCREWS")
                    else 10 if account == 3 else 0
                )
                lines += [
                    make_sale("2026-01-05", **cell),
                    make_sale("2026-02-05", cogs_amt=60 + increase, **cell),
                ]
    slices_df = explain_margin_change(
        fact_of(spark, lines), ReportPeriods.fixed("2026-02", "2026-01")
    )
    assert_same_rows(
        rows_of(slices_df, "slice", "effect_pp", "unexplained_pp"),
        [
            ("region = (none), master2 = SCREWS", -200 / 120, -110 / 120),
            ("parentname = account 3", -110 / 120, 0.0),
        ],
        ordered=True,
    )


def test_discount_solver_reads_no_string_columns_and_supports_chunked_adjacency_lists(
    spark, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    pairs = [(account, item) for account in range(9) for item in range(account + 1)]
    fact_df = fact_of(
        spark,
        [
            make_sale(
                parentname=f"A{a}", item_sn2=f"I{i}", sales_amt=60 + 3 * a + i * i
            )
            for a, i in pairs
        ],
    )
    expected = rows_of(price_response.discount_effects(fact_df))
    plans = []
    original_solve = price_response.conjugate_gradients

    def solve_spy(equations, multiply, **kwargs):
        plans.append(
            get_final_plan(multiply(equations.selectExpr("key", "target AS value")))
        )
        return original_solve(equations, multiply, **kwargs)

    monkeypatch.setattr(price_response, "conjugate_gradients", solve_spy)
    monkeypatch.setattr(price_response, "_PARTNERS_PER_LIST", 2, raising=False)
    assert_same_rows(rows_of(price_response.discount_effects(fact_df)), expected)
    assert not re.search("ReadSchema: .*string", plans[0])
