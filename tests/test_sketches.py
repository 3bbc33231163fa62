"""Sketch estimates stay within their documented error bounds of the exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import lit

from marginscope.analytics import queries, sketches
from marginscope.functions.sql import CORE, ORDER, VALID_MONTH, month_number
from marginscope.sources import MonthlyTable
from tests.support import query_duckdb, fact_of, rows_of, make_sale


@pytest.fixture(params=["sample", "hostile"])
def folder(request, data_dir, hostile_dir) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else hostile_dir


def assert_counts_are_close(actual, expected) -> None:
    """Assert that rows match, with a tolerance for the approximate distinct counts in the last two columns."""
    estimates, exact = (
        {row[:-2]: row[-2:] for row in rows} for rows in (actual, expected)
    )
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(estimates[key], counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_active_counts(spark, folder):
    _, exact = query_duckdb(
        folder,
        f"""SELECT ['MONTH_REGION', 'MONTH', NULL, 'ALL'][grouping(period_month, price_branch_region) + 1],
                   period_month, price_branch_region, count(*), count(DISTINCT parentname), count(DISTINCT item_sn2)
            FROM margin_fact WHERE {CORE} GROUP BY ROLLUP (period_month, price_branch_region)""",
    )
    assert_counts_are_close(rows_of(queries.approx_active_counts(spark, folder)), exact)


def test_approx_trailing_buyers(spark, folder):
    _, exact = query_duckdb(
        folder,
        f"""WITH buyers AS (
                SELECT DISTINCT master2, period_month, {month_number()} AS n, parentname
                FROM margin_fact WHERE {ORDER} AND {VALID_MONTH} AND parentname IS NOT NULL
            )
            SELECT k.master2, k.period_month, count(DISTINCT b.n),
                   count(*) FILTER (b.n = k.n), count(DISTINCT parentname)
            FROM (SELECT DISTINCT master2, period_month, n FROM buyers) k
            JOIN buyers b ON b.master2 IS NOT DISTINCT FROM k.master2 AND k.n - b.n BETWEEN 0 AND 11 GROUP BY ALL""",
    )
    assert_counts_are_close(
        rows_of(queries.approx_trailing_buyers(spark, folder)), exact
    )


def test_buyer_sketches_update_incrementally(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), sketches.BUYER_SKETCHES_SCHEMA)
    for day, names in (
        ("2025-03-01", "AB"),
        ("2026-02-01", "BC"),
        ("2026-02-01", "BD"),
    ):
        sketches.store_buyer_sketches(
            fact_of(spark, [make_sale(day, parentname=name) for name in names]), table
        )
    assert sorted(rows_of(sketches.trailing_buyers(table.read()))) == [
        ("NAILS", "2025-03", 1, 2, 2),
        ("NAILS", "2026-02", 2, 2, 3),
    ]


def test_approx_line_margin_quantiles(spark, folder):
    _, exact = query_duckdb(
        folder,
        f"""SELECT period_month, customer_type, list_sort(list(100 * (sales_amt - cogs_amt)::DOUBLE / sales_amt))
            FROM margin_fact WHERE {ORDER} AND cogs_amt IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in rows_of(queries.approx_line_margin_quantiles(spark, folder))
    }
    assert len(actual) == len(exact)
    for month, channel, margins in exact:
        count, *estimates = actual[month, channel]
        assert count == len(margins)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            low = max(math.floor((quantile - 0.01) * count), 1)
            high = min(math.ceil((quantile + 0.01) * count), count)
            assert margins[low - 1] - 1e-6 <= estimate <= margins[high - 1] + 1e-6


def assert_best_sellers(actual, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {item for item, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for item, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[item] >= 0.0015 * total
        assert abs(estimate - exact_counts[item]) <= 0.0005 * total


def test_approx_best_sellers(spark, folder):
    statement = f"SELECT item_sn2, count(*) FROM margin_fact WHERE {ORDER} AND item_sn2 NOTNULL GROUP BY ALL"
    _, exact_counts = query_duckdb(folder, statement)
    assert_best_sellers(
        rows_of(queries.approx_best_sellers(spark, folder)), dict(exact_counts)
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_sql = "CASE WHEN id % 500 < 3 THEN id % 500 WHEN id % 670 = 5 THEN 5 WHEN id % 3 = 0 THEN 6 ELSE id + 10 END"
    lines_df = spark.range(0, 300_000, numPartitions=3).selectExpr(
        f"string({item_sql}) AS item_sn2", "1 AS sales_amt"
    )
    lines_df = lines_df.withColumns(
        dict.fromkeys(["is_tfa", "is_service", "is_period_crossover"], lit(False))
    )
    exact_counts = lines_df.groupBy("item_sn2").count().toArrow().to_pydict()
    assert_best_sellers(
        rows_of(sketches.find_frequent_items(lines_df)),
        dict(zip(*exact_counts.values())),
    )
