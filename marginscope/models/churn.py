"""Churn prediction for active accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, explode, lit, log1p, when

from marginscope.functions import measures
from marginscope.functions.measures import sum_or_zero
from marginscope.functions.months import day_or_today
from marginscope.functions.scopes import all_not_null, is_order
from marginscope.models.logistic import fit_logistic_regression
from marginscope.sources.scratch import stage

_RECENT_DAYS = (30, 90, 180, 365)


def predict_churn(
    fact: DataFrame,
    cutoff: date | None = None,
    horizon_days: int = 90,
    active_days: int = 180,
    snapshots: int = 3,
) -> DataFrame:
    """Predict the probability that each active account places no order in the ``horizon_days`` starting at the cutoff.

    An account is active if it ordered in the ``active_days`` before the cutoff. ``churned`` is the outcome observed so
    far, for model evaluation.

    The model is trained on ``snapshots`` earlier dates, spaced one horizon apart, whose labels were all known by the
    cutoff. Its features are order recency, frequency, revenue and tenure.
    """
    order_days = (
        fact.filter(is_order() & all_not_null("parentname", "txn_date"))
        .groupBy(
            "parentname",
            datediff(day_or_today(cutoff), "txn_date").alias("before_cutoff"),
        )
        .agg(measures.revenue())
        .withColumn("snapshot", explode(lit(list(range(snapshots + 1)))))
        .withColumn("age", col("before_cutoff") - col("snapshot") * horizon_days)
    )
    age = col("age")
    examples = order_days.groupBy("parentname", "snapshot").agg(
        F.min(when(age > 0, age)).alias("days_since_order"),
        F.max(age).alias("tenure_days"),
        sum_or_zero("revenue", age.between(1, active_days)).alias("revenue"),
        *(
            count_if(age.between(1, days)).alias(f"order_days_{days}")
            for days in _RECENT_DAYS
        ),
        (count_if(age.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )
    examples = stage(
        examples.filter(col("days_since_order") <= active_days), "churn-examples"
    )

    feature_cols = [
        "days_since_order",
        "tenure_days",
        "revenue",
        *(f"order_days_{days}" for days in _RECENT_DAYS),
    ]
    probability = fit_logistic_regression(
        examples.filter("snapshot > 0"),
        "churned",
        {name: log1p(name) for name in feature_cols},
    )
    active_accounts = examples.filter("snapshot = 0")
    return active_accounts.select(
        "parentname", "days_since_order", "churned", probability.alias("probability")
    )
