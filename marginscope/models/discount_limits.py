"""Simulate the effect of discount limits on revenue and GP, accounting for volume lost to higher prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, explode, expr, least, lit

from marginscope.functions import measures
from marginscope.functions.arithmetic import safe_divide
from marginscope.functions.scopes import has_suggested_price, all_not_null
from marginscope.models.price_response import price_elasticity
from marginscope.operators.joins import broadcast_if_small
from marginscope.operators.shaping import with_report_names
from marginscope.sources.scratch import stage

LIMITS_PCT = (0, 5, 10, 15, 20, 25, 30)


def simulate_discount_limits(
    fact: DataFrame,
    limits_pct: Sequence[int] = LIMITS_PCT,
    default_elasticity: float = -1.0,
) -> DataFrame:
    """Compare actual and simulated figures for costed orders by discount limit, channel and tier.

    Lines discounted from the suggested price by more than the limit are repriced at the limit. ``same_volume_gp``
    assumes unchanged volume. The scenario columns scale volume using the item group's elasticity, capped at zero.
    """
    elasticities = stage(
        price_elasticity(fact).select("master2", "elasticity"), "elasticities"
    )
    elasticity = least(coalesce("elasticity", lit(default_elasticity)), lit(0.0))
    lines = (
        with_report_names(
            fact.filter(has_suggested_price() & all_not_null("cogs_amt")), "channel"
        )
        .join(broadcast_if_small(elasticities), "master2", "left")
        .withColumn("limit_pct", explode(lit(sorted(set(limits_pct)))))
        .withColumn(
            "price",
            expr("greatest(sales_amt, suggested_amt * (100 - limit_pct) * 0.01)"),
        )
        .withColumn("volume", F.pow(safe_divide("price", "sales_amt"), elasticity))
    )
    return lines.groupBy("limit_pct", "channel", "customer_tier").agg(
        count_if(expr("price > sales_amt")).alias("raised_rows"),
        measures.revenue(),
        measures.gross_profit(),
        expr("sum(price - cogs_amt) AS same_volume_gp"),
        expr("sum(volume * price) AS scenario_revenue"),
        expr("sum(volume * (price - cogs_amt)) AS scenario_gp"),
    )
