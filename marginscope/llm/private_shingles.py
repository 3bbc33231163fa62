"""Prune candidates in a large family of similar texts, such as pages from one template, without pairwise comparisons.

A shingle is *private* if it occurs in only one component of the family. For the pairs still to be compared, it can only
add to the union, never to the intersection. Take two texts with p and p' private shingles and s and s' others. They
share at most (s + s') / 2, so a match at t percent requires (100 - t)(s + s') >= 2t(p + p'). Equivalently, their
*slacks* (100 - t)s - 2tp must have a non-negative sum. This is the positional filter of Xiao et al. (WWW 2008), applied
to all pairs at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, when

from marginscope.functions.arithmetic import or_zero
from marginscope.llm.batches import Columns, with_computed_columns
from marginscope.operators.joins import lookup_join, prefilter_by_join_keys
from marginscope.sources.scratch import stage


def slacks(
    nodes: DataFrame,
    texts: DataFrame,
    shingle_fn: Callable[[bytes], set[bytes]],
    min_percent: int,
) -> DataFrame:
    """Compute the ``slack`` of each ``node`` from its ``component``, ``n_shingles`` and ``text``, joined on ``key``.

    Shared template shingles are aggregated before the shuffle and dropped before the join. A hash collision can only
    increase a slack, so it never causes a false negative.
    """

    def hash_shingles(batch: pa.Array) -> Columns:
        hashes = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, shingle_fn(text)), np.uint64)
            for text in batch.to_pylist()
        )
        return {
            "hashes": [np.unique(text_hashes).view(np.int64) for text_hashes in hashes]
        }

    node_hashes = (
        with_computed_columns(texts, "hashes array<bigint>", hash_shingles)
        .drop("text")
        .join(nodes, "key")
    )
    node_hashes = stage(
        node_hashes.select("node", "component", "hashes"), "family-shingles"
    )
    node_shingles = node_hashes.select(
        "node", "component", explode("hashes").alias("shingle")
    )
    sole_node = when(count("*") == 1, F.min("node")).alias("node")
    shingle_stats = node_shingles.groupBy("shingle").agg(
        sole_node, (F.min("component") == F.max("component")).alias("is_private")
    )
    # Most private shingles occur in a single node and are counted directly. Only the rest need a join.
    private_counts = (
        shingle_stats.filter("is_private")
        .groupBy("node", expr("if(node IS NULL, shingle, NULL) AS shingle"))
        .count()
    )
    private_counts = stage(private_counts, "private-shingles")
    multi_node = private_counts.filter("node IS NULL").select("shingle")
    multi_node_counts = (
        prefilter_by_join_keys(node_shingles, multi_node, ["shingle"])
        .join(multi_node, "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    counts = (
        multi_node_counts.union(private_counts.select("node", "count"))
        .groupBy("node")
        .agg(F.sum("count").alias("private"))
    )

    slack = (100 - min_percent) * (
        col("n_shingles") - or_zero("private")
    ) - 2 * min_percent * or_zero("private")
    return nodes.join(counts, "node", "left").select("node", slack.alias("slack"))


def filter_link_candidates(members: DataFrame) -> DataFrame:
    """Keep the members with enough ``slack`` to match the highest-slack member of their ``group``."""
    max_slacks = members.groupBy("group").agg(F.max("slack").alias("most"))
    return (
        lookup_join(members, max_slacks, ["group"])
        .filter("slack + most >= 0")
        .drop("most")
    )


def with_comparison_sides(members: DataFrame) -> DataFrame:
    """Add a ``side`` column; members on the same side need not be compared with each other.

    The side defaults to the component. If a group's negative-slack members outnumber its largest component, they share
    a single side instead.
    """
    component_counts = members.groupBy("group", "component").agg(
        count("*"), count_if(col("slack") < 0)
    )
    grouped = component_counts.toDF("group", "component", "size", "lacking").groupBy(
        "group"
    )
    flagged = lookup_join(
        members,
        grouped.agg((F.sum("lacking") > F.max("size")).alias("by_slack")),
        ["group"],
    )
    return flagged.withColumn(
        "side", expr("if(by_slack AND slack < 0, -1, component)")
    ).drop("by_slack")
