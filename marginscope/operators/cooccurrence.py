"""Exact item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marginscope.functions.columns import ranking_order
from marginscope.operators.joins import lookup_join
from marginscope.operators.ranking import top_per_group
from marginscope.sources.scratch import stage, stage_with_metrics


def frequent_pairs(
    basket_items: DataFrame, min_shared: int, tile_size: int = 256
) -> DataFrame:
    """Find all pairs of distinct ``item`` values that co-occur in at least ``min_shared`` ``basket`` values.

    Returns ``item_a`` < ``item_b``, the pair's support count (``shared``), each item's support count (``baskets_a``,
    ``baskets_b``) and ``all_baskets``. Three optimizations avoid a full self-join per basket without losing any pair:

    * Items in fewer than ``min_shared`` baskets are pruned.
    * Prefix filtering: among baskets of more than ``tile_size`` items, each item defers its ``min_shared - 1`` largest.
      A frequent pair's smallest basket is never deferred, so the pair still becomes a candidate, and deferred baskets
      are only probed to complete its count. A few very large baskets therefore add only linear cost.
    * The remaining items of a large basket are paired in tiles of bounded size, distributed across the cluster.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    members = stage(basket_items.select("basket", "item").distinct(), "members")
    item_support = (
        members.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_shared)
    )
    item_support = stage(item_support, "supports")
    basket_sizes, metrics = stage_with_metrics(
        members.groupBy("basket").agg(count("*").alias("size")),
        "sizes",
        baskets=count("*"),
        large=count_if(col("size") > tile_size),
    )
    members = members.join(item_support, "item", "left_semi")

    if metrics["large"]:
        members_with_size = members.join(
            basket_sizes.filter(col("size") > tile_size), "basket", "left"
        )
        pairs = _count_with_large_baskets(
            stage(members_with_size, "members"), min_shared, tile_size
        )
    else:
        pairs = _count_pairs(members, members, ["basket"])

    return (
        pairs.filter(col("shared") >= min_shared)
        .join(item_support.toDF("item_a", "baskets_a"), "item_a")
        .join(item_support.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
        .withColumn("all_baskets", lit(metrics["baskets"]).cast("bigint"))
    )


def _count_pairs(
    left: DataFrame, right: DataFrame, join_keys: list[str], *extra_cols: str
) -> DataFrame:
    """Count each item pair's co-occurrences as ``shared``. ``item`` and ``extra_cols`` get ``_a``/``_b`` suffixes."""
    left_items, right_items = (
        df.selectExpr(
            *join_keys,
            *(f"{name} AS {name}_{suffix}" for name in ("item", *extra_cols)),
        )
        for df, suffix in ((left, "a"), (right, "b"))
    )
    pairs = (
        left_items.join(right_items, join_keys)
        .filter("item_a < item_b")
        .drop(*join_keys)
    )
    return pairs.groupBy(*pairs.columns).agg(count("*").alias("shared"))


def _count_with_large_baskets(
    members: DataFrame, min_shared: int, tile_size: int
) -> DataFrame:
    """Count pairs using prefix filtering and tiling. ``size`` must be set for large baskets and null otherwise."""
    large_basket_items = members.filter("size IS NOT NULL")
    largest_baskets = top_per_group(
        large_basket_items, ["item"], ranking_order("size", ["basket"]), min_shared - 1
    )
    deferred_baskets = stage(
        largest_baskets.groupBy("item").agg(collect_list("basket").alias("aside")),
        "set-aside",
    )
    remaining = members.join(deferred_baskets, "item", "left").filter(
        "aside IS NULL OR NOT array_contains(aside, basket)"
    )

    # Replicate each item across one row and one column of its basket's grid, so each pair joins in exactly one tile.
    grid_sizes = (
        remaining.filter("size IS NOT NULL")
        .groupBy("basket")
        .agg(ceil(count("*") / tile_size).alias("side"))
    )
    remaining = lookup_join(remaining, grid_sizes, ["basket"]).fillna({"side": 1})
    item_bucket = pmod(xxhash64("item"), "side")
    all_buckets = explode(sequence(lit(0), col("side") - 1))
    remaining = remaining.withColumn("has_aside", isnotnull("aside"))
    row_tiles = remaining.select(
        "basket",
        "item",
        "has_aside",
        item_bucket.alias("row"),
        all_buckets.alias("column"),
    )
    col_tiles = remaining.select(
        "basket",
        "item",
        "has_aside",
        all_buckets.alias("row"),
        item_bucket.alias("column"),
    )

    # A count can only grow if both items are in large baskets. Other counts are final, so prune the infrequent ones.
    both_have_deferred = expr("has_aside_a AND has_aside_b")
    candidates = _count_pairs(
        row_tiles, col_tiles, ["basket", "row", "column"], "has_aside"
    )
    candidates = stage(
        candidates.filter(both_have_deferred | (col("shared") >= min_shared)),
        "candidates",
    )

    # A basket deferred by one item counts towards the pair if it also contains the other item.
    with_deferred = (
        candidates.filter(both_have_deferred)
        .join(deferred_baskets.toDF("item_a", "aside_a"), "item_a")
        .join(deferred_baskets.toDF("item_b", "aside_b"), "item_b")
    )
    deferred_matches = (
        with_deferred.withColumn("basket", explode(array_union("aside_a", "aside_b")))
        .withColumn("item", expr("if(array_contains(aside_a, basket), item_b, item_a)"))
        .join(large_basket_items, ["basket", "item"], "left_semi")
        .selectExpr("item_a", "item_b", "1L AS shared")
    )
    partial_counts = candidates.select(*deferred_matches.columns).unionByName(
        deferred_matches
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared")
    )
