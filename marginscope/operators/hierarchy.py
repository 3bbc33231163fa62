"""Parent-child hierarchy traversal that handles arbitrary depth, cycles and missing parents.

Both operators take a DataFrame with a unique ``id`` and a nullable ``parent``. They use pointer doubling: each
iteration replaces a node's ancestor with that ancestor's ancestor, so a chain of length n takes log2(n) iterations
with at most one row per node. All joins are between staged tables, so Spark can split the skewed partition of an
ancestor with many descendants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from marginscope.functions.arithmetic import or_zero
from marginscope.functions.measures import sum_columns
from marginscope.operators.joins import lookup_join
from marginscope.operators.shaping import union_all
from marginscope.sources.scratch import IterationState, stage_with_metrics


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` (topmost existing node) and ``depth``; both are null if its chain reaches a cycle."""
    parents = nodes.selectExpr("id AS parent", "true AS has_parent")
    children = nodes.filter("parent IS NOT NULL").join(parents, "parent", "left")
    initial_state = union_all([nodes.filter("parent IS NULL"), children]).selectExpr(
        "id",
        "if(has_parent, parent, id) AS root",
        "if(has_parent, 1L, 0L) AS depth",
        "has_parent IS NULL AS settled",
    )
    metric_exprs = {
        "open": count_if(~col("settled")),
        "deepest": F.max(when(col("settled"), col("depth"))),
    }

    resolved_dfs, depth_limit = [], 1
    state, metrics = stage_with_metrics(initial_state, "roots", **metric_exprs)
    # All nodes with depth below `depth_limit` are resolved. Depths are contiguous, so deeper nodes can only exist if
    # the maximum resolved depth is `depth_limit - 1`. Otherwise, every unresolved node leads into a cycle.
    while metrics["open"] and metrics["deepest"] == depth_limit - 1:
        ancestors = union_all([*resolved_dfs, state]).toDF(
            "root", "next_root", "further", "next_settled"
        )
        with_ancestors = state.filter("NOT settled").join(ancestors, "root")
        resolved_dfs.append(state.filter("settled"))
        state, metrics = stage_with_metrics(
            with_ancestors.selectExpr(
                "id",
                "next_root AS root",
                "depth + further AS depth",
                "next_settled AS settled",
            ),
            "roots",
            **metric_exprs,
        )
        depth_limit *= 2
    return union_all([*resolved_dfs, state]).selectExpr(
        "id", "if(settled, root, NULL) AS root", "if(settled, depth, NULL) AS depth"
    )


def subtree_totals(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Return ``id``, the amounts, and ``subtree_<amount>`` sums over the node and its descendants, each counted once.

    Amounts must not be null. Nodes in a cycle are mutually reachable, so they share the same total.
    """
    total_cols = [f"subtree_{name}" for name in amount_cols]
    iteration_state = IterationState("subtrees")
    state, _ = iteration_state.save(
        nodes.selectExpr(
            "id",
            "parent AS ancestor",
            "id AS least_id",
            *amount_cols,
            *(f"{name} AS subtree_{name}" for name in amount_cols),
        )
    )
    # After k iterations, a total covers nodes fewer than 2**k levels down and `ancestor` is 2**k levels up. The set of
    # referenced ancestors shrinks each iteration until only cycle nodes remain. `least_id` is the minimum id on the
    # path so far; it converges to the same value for all nodes in a cycle and so identifies that cycle.
    prev_ancestor_count = None
    while True:
        state, metrics = iteration_state.save(
            _pointer_jump(state, amount_cols, total_cols),
            receivers=count_if("on_loop"),
            renamed=count_if(col("on_loop") & col("renamed")),
        )
        if not metrics["receivers"]:
            return state.select("id", *amount_cols, *total_cols)
        if metrics["receivers"] == prev_ancestor_count and not metrics["renamed"]:
            return _with_cycle_totals(state, amount_cols, total_cols)
        prev_ancestor_count = metrics["receivers"]


def _pointer_jump(
    state: DataFrame, amount_cols: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Add each node's totals to its ancestor's, then advance its pointer to that ancestor's ancestor."""
    active_nodes = state.filter("ancestor IS NOT NULL")
    descendant_totals = active_nodes.groupBy(col("ancestor").alias("id")).agg(
        lit(True).alias("received"),
        *(F.sum(name).alias(f"more_{name}") for name in total_cols),
    )
    ancestors = state.selectExpr(
        "id AS ancestor", "ancestor AS next_ancestor", "least_id AS next_least_id"
    )
    with_ancestors = union_all(
        [
            active_nodes.join(ancestors, "ancestor", "left"),
            state.filter("ancestor IS NULL"),
        ]
    )
    return with_ancestors.join(descendant_totals, "id", "left").select(
        "id",
        col("next_ancestor").alias("ancestor"),
        least("least_id", "next_least_id").alias("least_id"),
        (col("next_least_id") < col("least_id")).alias("renamed"),
        col("received").isNotNull().alias("on_loop"),
        *amount_cols,
        *((col(name) + or_zero(f"more_{name}")).alias(name) for name in total_cols),
    )


def _with_cycle_totals(
    state: DataFrame, amount_cols: Sequence[str], total_cols: Sequence[str]
) -> DataFrame:
    """Replace the overcounted totals of cycle nodes with the sum over all nodes in or leading into the cycle."""
    cycle_nodes = state.filter("on_loop").select("id", "least_id", *amount_cols)
    incoming_totals = (
        state.filter("ancestor IS NOT NULL")
        .groupBy(col("ancestor").alias("id"))
        .agg(*sum_columns(*amount_cols))
    )
    cycle_totals = (
        incoming_totals.join(cycle_nodes.select("id", "least_id"), "id")
        .groupBy("least_id")
        .agg(
            *(F.sum(name).alias(total) for name, total in zip(amount_cols, total_cols))
        )
    )
    corrected_nodes = lookup_join(cycle_nodes, cycle_totals, ["least_id"])
    return union_all(
        df.select("id", *amount_cols, *total_cols)
        for df in (state.filter("NOT on_loop"), corrected_nodes)
    )
