"""Account segmentation by purchase mix, used to validate the accounts' assigned subgroups."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from marginscope.functions import measures
from marginscope.functions.arithmetic import or_zero, safe_divide
from marginscope.functions.scopes import all_not_null, is_order
from marginscope.operators.ranking import rank_all
from marginscope.sources.scratch import stage, stage_with_metrics


def segment_accounts(
    fact: DataFrame, num_segments: int = 6, num_runs: int = 2, seed: int = 7
) -> DataFrame:
    """Cluster accounts by revenue share per ledger category, using the lowest-cost of several k-means runs.

    Accounts are weighted equally regardless of size. Segments are numbered from 0 in no particular order.
    """
    orders = fact.filter(is_order() & all_not_null("parentname", "gl_code"))
    purchases = stage(
        orders.groupBy("parentname", "gl_code").agg(measures.revenue()),
        "category-purchases",
    )
    category_index = rank_all(
        purchases.select("gl_code").distinct(), [], [asc("gl_code")], "axis"
    )
    categories, metrics = stage_with_metrics(
        category_index, "categories", axes=count("*")
    )
    accounts = (
        purchases.join(categories, "gl_code")
        .groupBy("parentname")
        .agg(
            *measures.sum_columns("revenue"),
            map_from_entries(collect_list(struct("axis", "revenue"))).alias("bought"),
        )
    )
    if metrics["axes"] < 2:
        return accounts.select("parentname", "revenue", lit(0).alias("segment"))

    # Divide in whole cents so that accounts with equal shares get identical doubles, and therefore the same segment.
    indices = sequence(lit(1), lit(metrics["axes"]))
    revenue_shares = transform(
        indices,
        lambda i: safe_divide(or_zero(col("bought")[i]) * 100, col("revenue") * 100),
    )
    profiles = stage(
        accounts.select("parentname", "revenue", revenue_shares.alias("profile")),
        "profiles",
    )
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    kmeans_params = {
        "k": num_segments,
        "maxIter": 100,
        "tol": 1e-3,
        "predictionCol": "segment",
    }
    estimators = (KMeans(seed=seed + run, **kmeans_params) for run in range(num_runs))
    best_model = min(
        (kmeans.fit(profiles) for kmeans in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles).select("parentname", "revenue", "segment")
