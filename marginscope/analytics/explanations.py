"""Attribute the change in margin between the report months to a few slices of the business."""

from __future__ import annotations

import math
import operator
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    desc,
    expr,
    greatest,
    grouping,
    lit,
    rint,
    size,
    sqrt,
    struct,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import raw_pct
from marginscope.functions.columns import ascending
from marginscope.functions.measures import GP, SALES, amount_or_zero
from marginscope.operators.joins import lookup_join
from marginscope.operators.shaping import with_report_names
from marginscope.reports.periods import ReportPeriods
from marginscope.sources.scratch import stage, stage_with_metrics

SEGMENT_DIMENSIONS = ("channel", "customer_tier", "region", "master2")
DIMENSIONS = (*SEGMENT_DIMENSIONS, "parentname")

_MEASURE_COLUMNS = ("prior_revenue", "prior_gp", "current_revenue", "current_gp")
_SEGMENT_GRAINS = [
    grain
    for length in range(len(SEGMENT_DIMENSIONS) + 1)
    for grain in combinations(SEGMENT_DIMENSIONS, length)
]

# Smoothing term added to a slice's size, so that a tiny slice cannot rank first on a swing that barely moves the total.
_SIZE_FLOOR = 0.01
_EFFECT_EPSILON = 1e-9


def explain_margin_change(
    fact: DataFrame, periods: ReportPeriods, slices: int = 5
) -> DataFrame:
    """Return up to ``slices`` slices that best explain the margin change in the given rows, best first.

    A slice filters on any of channel, tier, region, item group and account. Its ``effect_pp`` is the change in its GP
    in excess of the comparison month's overall margin, in percentage points of total revenue. This captures both the
    rate effect (its own margin) and the mix effect (its revenue share), and all cell effects sum to the total change.

    Each iteration finds the best slice across all combinations. The score is the effect in excess of the slice's
    proportional share of the change, divided by the square root of its size, so that it favours neither the whole
    company nor a single outlier invoice. A selected slice's lines are removed before the next iteration, so no effect
    is double-counted and later slices' figures exclude earlier slices. ``unexplained_pp`` is the residual change after
    each slice.
    """
    cells, change = _cell_effects(fact, periods)
    direction = -1 if change < 0 else 1
    remaining = cells.withColumn("push", direction * col("effect_pp"))

    labels = when(lit(False), _slice_label(0, {}, 0.0))
    unexplained = change
    remaining_size = 1.0
    for rank in range(1, slices + 1):
        best_slice = (
            _find_best_slice(remaining, direction * unexplained / remaining_size)
            if remaining_size > _EFFECT_EPSILON
            else None
        )
        if not best_slice:
            break
        unexplained = unexplained - direction * best_slice.push
        remaining_size = remaining_size - best_slice.size
        conditions = {
            name: best_slice[name]
            for name, is_fixed in zip(DIMENSIONS, best_slice.fixed)
            if is_fixed
        }
        in_slice = reduce(
            operator.and_,
            (col(name).eqNullSafe(value) for name, value in conditions.items()),
        )
        remaining = remaining.filter(~in_slice)
        labels = labels.when(in_slice, _slice_label(rank, conditions, unexplained))

    totals = (
        cells.groupBy(labels.alias("label"))
        .agg(*measures.sum_columns(*_MEASURE_COLUMNS, "effect_pp"))
        .filter("label IS NOT NULL")
    )
    explanation = totals.select("label.*", "*").select(
        "place",
        "slice",
        *DIMENSIONS,
        "prior_revenue",
        "current_revenue",
        raw_pct("prior_gp", "prior_revenue").alias("prior_margin_pct"),
        raw_pct("current_gp", "current_revenue").alias("current_margin_pct"),
        "effect_pp",
        lit(change).alias("margin_change_pp"),
        "unexplained_pp",
    )
    return explanation.orderBy("place")


def _cell_effects(fact: DataFrame, periods: ReportPeriods) -> tuple[DataFrame, float]:
    """Return the finest-grain cells with their ``effect_pp`` and ``size``, and the total margin change.

    No cells are returned if either month's margin is undefined.
    """
    amounts = (
        amount_or_zero(value, in_month).alias(f"{period}_{name}")
        for period, in_month in (
            ("prior", periods.in_comparison()),
            ("current", periods.in_current()),
        )
        for name, value in (("revenue", SALES), ("gp", GP))
    )
    # A cell's size includes cost as well as revenue, because tools are given away and generate no revenue.
    turnover = expr(
        "abs(prior_revenue) + abs(prior_revenue - prior_gp) + abs(current_revenue) + abs(current_revenue - current_gp)"
    ).cast("double")
    cells, totals = stage_with_metrics(
        with_report_names(fact.filter(periods.in_either()), "channel", "region")
        .groupBy(*DIMENSIONS)
        .agg(*amounts),
        "margin-cells",
        turnover=F.sum(turnover),
        **{name: F.sum(name).cast("double") for name in _MEASURE_COLUMNS},
    )
    if not (totals["prior_revenue"] and totals["current_revenue"]):
        return (
            cells.limit(0).withColumns({"effect_pp": lit(0.0), "size": lit(0.0)}),
            0.0,
        )
    prior_margin = totals["prior_gp"] / totals["prior_revenue"]

    def excess_gp_pp(period: str) -> Column:
        return (
            100
            * (col(f"{period}_gp") - prior_margin * col(f"{period}_revenue"))
            / totals[f"{period}_revenue"]
        )

    effects = {
        "effect_pp": excess_gp_pp("current") - excess_gp_pp("prior"),
        "size": turnover / totals["turnover"],
    }
    change = 100 * (totals["current_gp"] / totals["current_revenue"] - prior_margin)
    return stage(cells.withColumns(effects), "margin-effects"), change


def _find_best_slice(cells: DataFrame, baseline_rate: float) -> Row | None:
    """Return the highest-scoring slice. A cell's ``push`` is its effect in the direction of the margin change.

    Accounts have high cardinality, so they are pruned with an upper bound before their combinations are expanded: no
    slice within an account can score more than the account's positive excess effects would at the minimum size.
    """
    excess_effect = col("push") - baseline_rate * col("size")
    null_account = lit(None).cast("string").alias("parentname")
    segments = cells.groupBy(*SEGMENT_DIMENSIONS).agg(
        null_account, *measures.sum_columns("push", "size")
    )
    segment_slice = _top_scoring_slice(segments, _SEGMENT_GRAINS[1:], excess_effect)

    account_bounds = cells.groupBy("parentname").agg(
        F.sum(greatest(excess_effect, lit(0.0))).alias("highest_gain")
    )
    candidates = account_bounds.filter(
        col("highest_gain")
        >= (segment_slice.score * math.sqrt(_SIZE_FLOOR) if segment_slice else 0.0)
    )
    candidate_cells = lookup_join(
        cells, stage(candidates, "contenders"), ["parentname"], "left_semi"
    )
    account_slice = _top_scoring_slice(
        candidate_cells,
        [(*grain, "parentname") for grain in _SEGMENT_GRAINS],
        excess_effect,
    )
    return max(
        filter(None, (segment_slice, account_slice)),
        key=lambda row: (row.score, -sum(row.fixed)),
        default=None,
    )


def _top_scoring_slice(
    cells: DataFrame, grains: list[tuple[str, ...]], excess_effect: Column
) -> Row | None:
    """Return the top-scoring slice with a positive ``push`` across ``grains``, breaking ties by fewest conditions."""
    fixed_flags = array(*(grouping(name) == 0 for name in DIMENSIONS))
    score = excess_effect / sqrt(col("size") + _SIZE_FLOOR)
    return (
        cells.groupingSets(grains, *DIMENSIONS)
        .agg(fixed_flags.alias("fixed"), *measures.sum_columns("push", "size"))
        .filter(col("push") > _EFFECT_EPSILON)
        .withColumn("score", rint(score / _EFFECT_EPSILON) * _EFFECT_EPSILON)
        .orderBy(
            desc("score"),
            size(array_remove("fixed", False)),
            desc("fixed"),
            *ascending(DIMENSIONS),
        )
        .first()
    )


def _slice_label(
    rank: int, conditions: dict[str, str | None], unexplained: float
) -> Column:
    """Build a slice's label struct. Its ``slice`` text distinguishes a stored null from an unfiltered dimension."""
    text = ", ".join(
        f"{name} = {'(none)' if value is None else value}"
        for name, value in conditions.items()
    )
    return struct(
        lit(rank).alias("place"),
        lit(text).alias("slice"),
        *(lit(conditions.get(name)).cast("string").alias(name) for name in DIMENSIONS),
        lit(unexplained).alias("unexplained_pp"),
    )
