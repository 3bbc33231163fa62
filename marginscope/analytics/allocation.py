"""Allocate each account's agreement costs to the products that it buys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.columns import ranking_order
from marginscope.functions.measures import GP, NET_COST, SALES, amount_or_zero
from marginscope.functions.scopes import all_not_null, is_order
from marginscope.operators.joins import lookup_join
from marginscope.operators.ranking import rank_all
from marginscope.operators.shaping import union_all
from marginscope.sources.scratch import stage


def allocate_tfa_costs(fact: DataFrame) -> DataFrame:
    """Compute GP per account and product, net of allocated agreement costs.

    Costs are allocated pro rata by revenue and truncated to whole cents. Leftover cents are assigned by the largest
    remainder method, so an account's allocations sum exactly to its cost. The cost of an account with no purchases is
    reported in a single UNALLOCATED row, as is the cost of lines without an account.
    """
    is_purchase = is_order() & all_not_null("parentname")
    is_tfa = col("is_tfa")
    account_products = fact.filter(is_purchase | is_tfa).groupBy(
        "parentname", "is_tfa", when(~is_tfa, col("item_sn2")).alias("item_sn2")
    )
    account_products = account_products.agg(
        amount_or_zero(SALES, ~is_tfa).alias("revenue"),
        amount_or_zero(GP, ~is_tfa).alias("gp"),
        amount_or_zero(NET_COST, is_tfa).alias("cost"),
    )
    account_products = stage(account_products, "account-products")
    account_totals = account_products.groupBy("parentname").agg(
        _to_cents(F.sum("cost")).alias("cents"),
        _to_cents(F.sum("revenue")).alias("whole"),
    )

    shares = (
        lookup_join(
            account_products.filter(~is_tfa), account_totals, ["parentname"], "inner"
        )
        .withColumn("claim", F.abs("cents") * _to_cents(col("revenue")))
        .selectExpr("*", "claim div whole AS share", "claim % whole AS cut_off")
    )
    ranked = rank_all(
        shares,
        ["parentname"],
        ranking_order("cut_off", ["item_sn2"]),
        "place",
        ["share"],
    )
    allocated = ranked.withColumns(
        {
            "kind": lit("PRODUCT"),
            "cents": expr(
                "int(sign(cents)) * (share + int(place <= abs(cents) - total_share))"
            ),
        }
    )
    unallocated = account_totals.filter("whole = 0").withColumn(
        "kind", lit("UNALLOCATED")
    )
    allocated_cost = expr("cents * 0.01")
    return union_all([allocated, unallocated]).select(
        "parentname",
        "item_sn2",
        "kind",
        or_zero("revenue").alias("revenue"),
        or_zero("gp").alias("gp"),
        allocated_cost.alias("allocated_cost"),
        (or_zero("gp") - allocated_cost).alias("net_gp"),
    )


def _to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, using a decimal type that keeps multiplication exact."""
    return (amount.cast("decimal(21, 2)") * 100).cast("decimal(19, 0)")
