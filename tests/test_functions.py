from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, date_format, explode, lit

from marginscope.functions.arithmetic import pct, safe_divide, ratio, round_to_whole
from marginscope.functions.measures import SALES, amount_sum
from marginscope.functions.months import (
    is_valid_month,
    month_cutoff,
    month_number,
    format_month,
    parse_month,
)
from marginscope.functions.text import (
    contains_search,
    fold_case,
    matches_prepared,
    normalize_name,
    prepare_search,
)
from tests.support import rows_of


def rounded(value: Fraction, places: int) -> Fraction:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(units if value >= 0 else -units, 10**places)


@pytest.mark.parametrize("amount_type", ["decimal(18,2)", "decimal(38,2)"])
def test_ratios_round_exactly_once(spark, amount_type):
    rng = random.Random(5)
    cents = [
        (rng.randint(-(10**digits), 10**digits), rng.randint(1, 10**digits))
        for digits in (2, 6, 12, 17) * 200
    ]
    # Cover exact rounding ties and quotients just above or below a tie.
    for scale in (10**3, 10**9, 10**13):
        cents += [
            (sign * (12_345 * scale + offset), 100_000 * scale // 10)
            for sign in (1, -1)
            for offset in (-1, 0, 1)
        ]
        cents += [
            (12_345 * scale // 10 + offset, -10_000 * scale) for offset in (-1, 0, 1)
        ]
    cents += [(123_449_999, 1_000_000_000), (201, 20_000), (0, 7)]
    pairs = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]

    amounts_df = spark.createDataFrame(pairs, f"n {amount_type}, d {amount_type}")
    ratios = [ratio("n", "d", places) for places in (0, 3, 6)]
    result_df = amounts_df.select("n", "d", *ratios, pct("n", "d"), pct("n", "d", 9))
    for numerator, denominator, *actual in result_df.collect():
        exact = Fraction(numerator) / Fraction(denominator)
        expected = [rounded(exact, places) for places in (0, 3, 6)] + [
            rounded(exact * 100, 2),
            rounded(exact * 100, 9),
        ]
        assert list(map(Fraction, actual)) == expected


def test_ratio_of_sums_beyond_64_bits(spark):
    large_amount_df = spark.sql(
        "SELECT CAST('98765432109876543210.55' AS DECIMAL(38,2)) AS n, 3L AS d"
    )
    assert large_amount_df.select(ratio("n", "d", 6)).first()[0] == Decimal(
        "32921810703292181070.183333"
    )


def test_amount_sums_are_exact_beyond_64_bits(spark):
    amounts = ["9999999999999999.99", "-0.01", "-655.37", "655.36", "0.00", None]
    lines_df = spark.range(5000).select(explode(lit(amounts)).alias("text"))
    lines_df = lines_df.withColumn("sales_amt", col("text").cast("decimal(18,2)"))
    for _, actual, expected in (
        lines_df.rollup("text").agg(amount_sum(SALES), F.sum("sales_amt")).collect()
    ):
        assert actual == expected


def test_zero_and_null_divisors_return_null(spark):
    amounts_df = spark.sql(
        "SELECT * FROM VALUES (1.00, 0.00), (1.00, NULL), (NULL, 0.00), (NULL, 2.00) t(n, d)"
    )
    assert set(
        rows_of(
            amounts_df.select(ratio("n", "d"), pct("n", "d"), safe_divide("n", "d"))
        )
    ) == {(None, None, None)}


def test_round_to_whole_rounds_half_away_from_zero(spark):
    amounts_df = spark.sql(
        "SELECT * FROM VALUES (0.50), (-0.50), (2.50), (2.49) t(amount)"
    )
    assert rows_of(amounts_df.select(round_to_whole("amount"))) == [
        (1,),
        (-1,),
        (3,),
        (2,),
    ]


def test_only_well_formed_months_are_parsed(spark):
    valid = ["0000-01", "2025-12", "2026-01", "9999-12"]
    malformed = [
        "",
        "2025-13",
        "2026-00",
        "2026-2",
        "2026-01 ",
        " 2026-01",
        "2026-01\n",
        "+026-01",
        "２０２６-01",
    ]
    months_df = spark.range(1).select(
        explode(lit(valid + malformed)).alias("period_month")
    )
    actual = rows_of(
        months_df.select(is_valid_month(), month_number(), format_month(month_number()))
    )
    assert actual == [(True, parse_month(month), month) for month in valid] + [
        (False, None, None)
    ] * len(malformed)
    for month in malformed:
        with pytest.raises(ValueError):
            parse_month(month)


def test_month_cutoff_counts_calendar_months(spark):
    cutoffs = [month_cutoff(1, date(2026, 3, 31)), month_cutoff(24, date(2026, 1, 1))]
    defaults_to_current_date = month_cutoff(0) == date_format(current_date(), "yyyy-MM")
    assert rows_of(spark.range(1).select(*cutoffs, defaults_to_current_date)) == [
        ("2026-02", "2024-01", True)
    ]


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        ("ALD", {"Alder", "al\\der ald"}),
        ("a_der", {"Alder"}),
        ("a%r a", {"al\\der ald"}),
        ("\\", {"al\\der ald"}),
        ("l\\d", {"al\\der ald"}),
        (".*", set()),
        ("ÉBÈNE", {"ébène\n😀"}),
        ("ne__", {"ébène\n😀"}),
        ("ne___", set()),
        ("", {"Alder", "al\\der ald", "ébène\n😀", ""}),
    ],
)
def test_literal_and_column_search_patterns_match_same_names(spark, search, expected):
    names_df = spark.range(1).select(
        explode(lit(["Alder", "al\\der ald", "ébène\n😀", "", None])).alias("name")
    )
    column_predicate = matches_prepared(fold_case("name"), prepare_search(lit(search)))
    for predicate in (contains_search("name", search), column_predicate):
        assert {row.name for row in names_df.filter(predicate).collect()} == expected


def test_normalize_name_changes_only_ascii_letters_and_spaces(spark):
    names_df = spark.range(1).select(
        explode(lit(["  Big   LUMBER ", "ÉBÈNE\t Co", "   ", None])).alias("name")
    )
    assert rows_of(names_df.select(normalize_name("name"))) == [
        ("big lumber",),
        ("ÉbÈne\t co",),
        (None,),
        (None,),
    ]
