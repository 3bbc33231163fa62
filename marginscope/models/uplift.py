"""Incremental gross profit from tool placements, relative to a no-placement counterfactual."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    log2,
    sqrt,
    struct,
    trim,
    upper,
    var_pop,
    var_samp,
    when,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, safe_divide
from marginscope.functions.columns import ascending
from marginscope.functions.measures import (
    GP,
    NET_COST,
    amount_or_zero,
    sum_or_zero,
    sum_where,
)
from marginscope.functions.months import month_cutoff, month_number, month_of
from marginscope.functions.scopes import all_not_null, is_core, is_placement
from marginscope.operators.joins import lookup_join
from marginscope.sources.scratch import stage, stage_with_metrics

# Matching covariates per account and month, with defaults for accounts that have no rows in the surrounding window.
_COVARIATE_DEFAULTS = {
    "traded_before": False,
    "traded_then": False,
    "placed_before": False,
    "active_months": 0,
    "size_class": 0,
}
_STRATUM_KEYS = ["month", "channel", "had_tools", *_COVARIATE_DEFAULTS]
_GRAINS = ("channel", "kind", "outcome")


def incremental_profit(
    fact: DataFrame,
    agreements: DataFrame,
    window_months: int = 3,
    today: date | None = None,
) -> DataFrame:
    """Estimate the core GP uplift from an account's tool placements in a month by matched difference-in-differences.

    The change between the ``window_months`` before and after that month is compared with the change in control accounts
    matched on channel, trading status, and size and activity one window before the pre-period. Matching on pre-period
    size would select controls with an unusually strong quarter, which then regress to the mean.
    Accounts are compared with stratum means, never pairwise.

    A placement's ``kind`` is FIRST, NEW_ACCOUNT (a first placement without recent trade) or REPEAT. Controls for the
    first two had neither tools nor an agreement; controls for REPEAT had earlier placements but none in that month.
    Its ``outcome`` is MEASURED or an exclusion reason: NO_ACCOUNT, NO_MONTH, TOO_EARLY, TOO_RECENT or NO_COMPARISON.
    Agreement costs in months without placements have the outcome NO_TOOLS, so ``tfa_cost`` reconciles with the full
    table. Returns one row for each channel, each kind and each outcome, plus a grand total with ``grain`` ALL.

    The estimate is causal only under the parallel trends assumption. The placebo columns test this by moving each
    placement one window plus one month earlier, so any effect they show is bias. Standard errors assume independent
    placements and are understated when an account has several in a row.
    """
    account_months, first_month = _aggregate_account_months(fact)
    last_month = month_number(month_cutoff(window_months + 1, today))
    exclusion_reason = (
        when(~col("placed"), "NO_TOOLS")
        .when(isnull("parentname"), "NO_ACCOUNT")
        .when(isnull("month"), "NO_MONTH")
        .when(col("month") < first_month + 2 * window_months, "TOO_EARLY")
        .when(col("month") > last_month, "TOO_RECENT")
    )
    tfa_months = account_months.filter("supplied").select(
        "parentname", "month", "placed", "tfa_cost", exclusion_reason.alias("outcome")
    )
    # Safe to collect: there is at most one row per calendar month.
    eligible_months = [
        row.month
        for row in tfa_months.filter(isnull("outcome"))
        .select("month")
        .distinct()
        .collect()
    ]

    accounts = _accounts(account_months, agreements)
    features = stage(
        _build_pre_post_features(
            account_months.filter(all_not_null("parentname", "month")), window_months
        ),
        "spans",
    )
    cohorts = stage(
        _build_cohorts(accounts, tfa_months, eligible_months, window_months), "cases"
    )
    effects = _estimate_effects(cohorts, features)
    placebo_shift = window_months + 1
    placebo_effects = _estimate_effects(
        cohorts.filter(col("month") - placebo_shift >= first_month + 2 * window_months),
        features.withColumn("month", col("month") + placebo_shift),
    )

    join_keys = ["parentname", "month"]
    placements = (
        lookup_join(tfa_months, accounts, ["parentname"])
        .join(
            features.select(
                *join_keys, expr("traded_before OR traded_then AS trading")
            ),
            join_keys,
            "left",
        )
        .join(effects.toDF(*join_keys, "real"), join_keys, "left")
        .join(placebo_effects.toDF(*join_keys, "placebo"), join_keys, "left")
    )
    kind = (
        when(expr("first_placed < month"), "REPEAT")
        .when(col("trading"), "FIRST")
        .otherwise("NEW_ACCOUNT")
    )
    outcome = coalesce(
        "outcome", when(isnull("real"), "NO_COMPARISON").otherwise("MEASURED")
    )
    is_classifiable = col("placed") & all_not_null(*join_keys)
    return _summarize_placements(
        placements.withColumns(
            {"kind": when(is_classifiable, kind), "outcome": outcome}
        )
    )


def _aggregate_account_months(fact: DataFrame) -> tuple[DataFrame, int]:
    """Return trading activity and agreement costs per account and month, and the earliest month in the data."""
    by_channel = (
        fact.filter(col("is_tfa") | is_core())
        .groupBy("parentname", "period_month", "customer_type")
        .agg(
            measures.row_count(),
            count_if(is_core()).alias("traded"),
            count_if("is_tfa").alias("supplied"),
            count_if(is_placement()).alias("placed"),
            amount_or_zero(GP, is_core()).alias("gp"),
            amount_or_zero(NET_COST, col("is_tfa")).alias("tfa_cost"),
        )
    )
    account_months = by_channel.groupBy("parentname", "period_month").agg(
        F.max(struct("row_count", upper(trim("customer_type")).alias("channel"))).alias(
            "busiest"
        ),
        *((F.sum(name) > 0).alias(name) for name in ("traded", "supplied", "placed")),
        *measures.sum_columns("gp", "tfa_cost"),
    )
    account_months = account_months.withColumn("month", month_number())
    account_months, metrics = stage_with_metrics(
        account_months, "account-months", first_month=or_zero(F.min("month"))
    )
    return account_months, metrics["first_month"]


def _accounts(account_months: DataFrame, agreements: DataFrame) -> DataFrame:
    """Return each account's primary channel, first placement month, and first month with an agreement or any supply."""
    first_signed = agreements.groupBy("parentname").agg(
        month_number(month_of(F.min("start_date"))).alias("first_signed")
    )
    accounts = account_months.groupBy("parentname").agg(
        when(all_not_null("parentname"), F.max("busiest")["channel"]).alias("channel"),
        F.min(when(col("placed"), col("month"))).alias("first_placed"),
        F.min(when(col("supplied"), col("month"))).alias("first_supplied"),
    )
    with_agreements = accounts.join(first_signed, "parentname", "left")
    return with_agreements.withColumn(
        "first_touched", least("first_supplied", "first_signed")
    )


def _build_pre_post_features(
    account_months: DataFrame, window_months: int
) -> DataFrame:
    """Compute matching covariates and the pre/post GP change for each account and month with rows in its window."""
    # Each row contributes to every reference month that it precedes by up to two windows or follows by up to one.
    offset, traded = col("offset"), col("traded")
    is_baseline = offset < -window_months
    is_pre = offset.between(-window_months, -1)
    is_post = offset > 0
    return (
        account_months.withColumn(
            "offset", explode(lit(list(range(-2 * window_months, window_months + 1))))
        )
        .groupBy("parentname", (col("month") - offset).alias("month"))
        .agg(
            bool_or(traded & is_pre).alias("traded_before"),
            bool_or(traded & (offset == 0)).alias("traded_then"),
            bool_or(col("placed") & is_pre).alias("placed_before"),
            count_if(traded & is_baseline).alias("active_months"),
            floor(log2(greatest(sum_or_zero("gp", is_baseline), lit(0)) + 1)).alias(
                "size_class"
            ),
            (sum_or_zero("gp", is_post) - sum_or_zero("gp", is_pre))
            .cast("double")
            .alias("change"),
        )
    )


def _build_cohorts(
    accounts: DataFrame, tfa_months: DataFrame, months: list[int], window_months: int
) -> DataFrame:
    """Return each month's treated (``placed``) accounts and all eligible controls, including inactive accounts."""
    treated = tfa_months.filter("placed").select("parentname", "month", "placed")
    is_unexposed = coalesce(
        col("first_touched") > col("month") + window_months, lit(True)
    )
    return (
        accounts.filter(all_not_null("parentname"))
        .withColumn("month", explode(array(*map(lit, months)).cast("array<int>")))
        .withColumn("had_tools", expr("first_placed < month"))
        .join(treated, ["parentname", "month"], "left")
        .fillna({"placed": False, "had_tools": False})
        .filter(col("placed") | col("had_tools") | is_unexposed)
        .select("parentname", "month", "channel", "had_tools", "placed")
    )


def _estimate_effects(cohorts: DataFrame, features: DataFrame) -> DataFrame:
    """Return each matched placement's GP change, its controls' mean change, and its share of that mean's variance."""
    cohorts = cohorts.join(features, ["parentname", "month"], "left").fillna(
        {**_COVARIATE_DEFAULTS, "change": 0.0}
    )
    control_change = when(~col("placed"), col("change"))
    strata = cohorts.groupBy(*_STRATUM_KEYS).agg(
        avg(control_change).alias("expected"),
        safe_divide(
            count_if("placed") * or_zero(var_samp(control_change)),
            count(control_change),
        ).alias("noise"),
    )
    matched = lookup_join(
        cohorts.filter("placed"),
        strata.filter(all_not_null("expected")),
        _STRATUM_KEYS,
        "inner",
    )
    return matched.select("parentname", "month", struct("change", "expected", "noise"))


def _summarize_placements(placements: DataFrame) -> DataFrame:
    def treatment_effect(estimate: str) -> Column:
        return col(f"{estimate}.change") - col(f"{estimate}.expected")

    def standard_error(estimate: str) -> Column:
        return safe_divide(
            sqrt(
                count(estimate) * var_pop(treatment_effect(estimate))
                + F.sum(f"{estimate}.noise")
            ),
            count(estimate),
        )

    grain = coalesce(
        *(when(grouping(name) == 0, name.upper()) for name in _GRAINS), lit("ALL")
    )
    measured_cost = sum_where("tfa_cost", all_not_null("real"))
    totals = placements.groupingSets([[], *([name] for name in _GRAINS)], *_GRAINS).agg(
        grain.alias("grain"),
        count_distinct(when(col("placed"), col("parentname"))).alias("placed_accounts"),
        count_if("placed").alias("placements"),
        F.sum("tfa_cost").alias("tfa_cost"),
        count("real").alias("measured_placements"),
        measured_cost.alias("measured_cost"),
        avg("real.change").alias("placed_gp_change"),
        avg("real.expected").alias("comparable_gp_change"),
        avg(treatment_effect("real")).alias("incremental_gp_per_placement"),
        standard_error("real").alias("standard_error"),
        F.sum(treatment_effect("real")).alias("incremental_gp"),
        (F.sum(treatment_effect("real")) - measured_cost).alias("measured_net_profit"),
        count("placebo").alias("placebo_placements"),
        avg(treatment_effect("placebo")).alias("placebo_gp_per_placement"),
        standard_error("placebo").alias("placebo_standard_error"),
    )
    measure_cols = [name for name in totals.columns if name not in ("grain", *_GRAINS)]
    return totals.select("grain", *_GRAINS, *measure_cols).orderBy(
        *ascending(["grain", *_GRAINS])
    )
