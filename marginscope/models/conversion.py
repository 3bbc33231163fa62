"""Predict which tool placements are followed by revenue growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, greatest, least, lit, log1p

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.measures import NET_COST, SALES, amount_or_zero
from marginscope.functions.months import parse_month
from marginscope.functions.scopes import all_not_null, is_order, is_placement
from marginscope.models.logistic import fit_logistic_regression
from marginscope.operators.filters import calendar_months
from marginscope.sources.scratch import stage


def score_placements(
    fact: DataFrame, first_month: str, last_month: str, span_months: int = 3
) -> DataFrame:
    """Predict the probability of revenue growth for each account and month with a placement in the given range.

    Growth means higher order revenue in the ``span_months`` after the placement than in those before it. ``grew`` is
    the observed outcome, for model evaluation.

    To avoid leakage, the model is trained only on placements whose outcome window closed before ``first_month``, and
    features use no data after the placement month.
    """
    account_window = Window.partitionBy("parentname").orderBy("month")

    def rolling_sum(column: str, start: int, end: int) -> Column:
        return or_zero(F.sum(column).over(account_window.rangeBetween(start, end)))

    examples = (
        fact.filter((is_order() | is_placement()) & all_not_null("parentname"))
        .groupBy("parentname", "period_month")
        .agg(
            bool_or(is_placement()).alias("placed"),
            greatest(amount_or_zero(NET_COST, is_placement()), lit(0)).alias(
                "tool_cost"
            ),
            amount_or_zero(SALES, is_order()).alias("revenue"),
            count_if(is_order()).alias("lines"),
        )
        .transform(calendar_months)
        .withColumns(
            {
                "revenue_before": rolling_sum("revenue", -span_months, -1),
                "lines_before": rolling_sum("lines", -span_months, -1),
                "revenue_earlier": rolling_sum("revenue", -12, -span_months - 1),
                "earlier_tool_cost": rolling_sum("tool_cost", -12, -1),
                "tenure": least(
                    col("month") - F.min("month").over(account_window), lit(12)
                ),
                "grew": rolling_sum("revenue", 1, span_months)
                > rolling_sum("revenue", -span_months, -1),
            }
        )
        .filter("placed")
    )
    examples = stage(examples, "placement-examples")

    # Baseline revenue per span, excluding the span just before the placement. Revenue tends to revert to this level.
    baseline_months = greatest(col("tenure") - span_months + 1, lit(1))
    baseline = (col("revenue") + col("revenue_earlier")) * span_months / baseline_months
    log_feature_cols = (
        "revenue",
        "lines",
        "revenue_before",
        "lines_before",
        "tool_cost",
        "earlier_tool_cost",
    )
    features = {
        **{name: log1p(name) for name in log_feature_cols},
        "shortfall": (baseline - col("revenue_before"))
        / (baseline + col("revenue_before") + 1),
        "months_not_yet_trading": greatest(span_months - col("tenure"), lit(0)),
    }
    first = parse_month(first_month)
    last = parse_month(last_month)
    probability = fit_logistic_regression(
        examples.filter(col("month") + span_months < first), "grew", features
    )
    to_score = examples.filter(col("month").between(first, last))
    return to_score.select(
        "parentname", "period_month", "grew", probability.alias("probability")
    )
