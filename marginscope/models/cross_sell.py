"""Cross-sell recommendations of item groups that an account has not bought yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from marginscope.functions import measures
from marginscope.functions.columns import ascending, ranking_order
from marginscope.functions.months import day_or_today
from marginscope.functions.scopes import all_not_null, is_order
from marginscope.operators.joins import latest_per_key, lookup_join
from marginscope.operators.ranking import rank_all, top_per_group
from marginscope.sources.scratch import stage


def recommend_groups(
    fact: DataFrame, cutoff: date | None = None, top_n: int = 5
) -> DataFrame:
    """For each account, recommend the most popular item groups in its subgroup that it has not bought.

    If the subgroup yields too few, fall back to the most popular groups across all accounts. Only orders before the
    cutoff are used; ``bought_later`` flags whether the account bought the group afterwards, for model evaluation.

    To avoid a cross join of accounts and groups, collect the ranks of each account's purchased groups (at most one per
    item group in each ranking) and look up only the first ``top_n`` remaining ranks.
    """
    is_history = col("txn_date") < day_or_today(cutoff)
    orders = stage(
        fact.filter(is_order() & all_not_null("parentname", "master2", "txn_date"))
        .groupBy(
            "parentname", "master2", "customer_subtype", is_history.alias("is_history")
        )
        .agg(measures.row_count()),
        "group-orders",
    )
    history = orders.filter("is_history")
    subgroup_counts = history.groupBy("parentname", "customer_subtype").agg(
        *measures.sum_columns("row_count")
    )
    main_subgroup = latest_per_key(
        subgroup_counts, ["parentname"], ["row_count", "customer_subtype"]
    ).drop("row_count")

    # Every account belongs to two peer groups: circle 0 is its subgroup and circle 1 is all accounts.
    peer_keys = ["circle", "subgroup"]
    purchased = stage(
        history.select("parentname", "master2")
        .distinct()
        .join(main_subgroup, "parentname"),
        "owned-groups",
    )
    peer_purchases = purchased.selectExpr(
        "*", "posexplode(array(customer_subtype, NULL)) AS (circle, subgroup)"
    )
    buyer_counts = peer_purchases.groupBy(*peer_keys, "master2").agg(
        measures.row_count("buyers")
    )
    rankings = stage(
        rank_all(buyer_counts, peer_keys, ranking_order("buyers", ["master2"]), "rank"),
        "group-rankings",
    )
    purchased_ranks = collect_list("rank")
    top_unpurchased_ranks = F.slice(
        array_except(sequence(lit(1), count("*") + top_n), purchased_ranks), 1, top_n
    )
    candidate_ranks = (
        lookup_join(peer_purchases, rankings, [*peer_keys, "master2"])
        .groupBy("parentname", *peer_keys)
        .agg(top_unpurchased_ranks.alias("ranks"))
        .select("parentname", *peer_keys, explode("ranks").alias("rank"))
    )
    candidates = (
        lookup_join(candidate_ranks, rankings, [*peer_keys, "rank"], "inner")
        .groupBy("parentname", "master2")
        .agg(
            *(
                F.min(when(col("circle") == index, col("rank"))).alias(f"rank_{index}")
                for index in (0, 1)
            )
        )
    )
    all_purchases = orders.groupBy("parentname", "master2").agg(
        bool_or("is_history").alias("is_owned")
    )
    unpurchased = candidates.join(
        all_purchases, ["parentname", "master2"], "left"
    ).filter("is_owned IS NOT TRUE")
    recommendations = top_per_group(
        unpurchased, ["parentname"], ascending(["rank_0", "rank_1"]), top_n
    )
    return recommendations.select(
        "parentname", "place", "master2", isnotnull("is_owned").alias("bought_later")
    )
