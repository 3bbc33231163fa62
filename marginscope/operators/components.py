"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from marginscope.operators.hierarchy import resolve_roots
from marginscope.operators.joins import lookup_join
from marginscope.sources.scratch import IterationState


def link_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all ``id`` values with the same non-null ``value``.

    Each node links only to its group's minimum id, so a value shared by n nodes produces n edges instead of n squared.
    """
    hubs = (
        node_values.groupBy("value")
        .agg(F.min("id").alias("b"), count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    return lookup_join(node_values, hubs, ["value"], "inner").selectExpr("id AS a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the component's minimum id) for every node with an edge to another node.

    Each iteration links every node to its minimum neighbour, if that id is smaller, and contracts the resulting trees
    into their roots. This at least halves the node count every two iterations, and only edges between different
    trees are carried forward.
    """
    iteration_state = IterationState("components")
    edges, metrics = iteration_state.save(
        edges.filter("a != b").select("a", "b"), edges=count("*")
    )
    if not metrics["edges"]:
        return edges.toDF("id", "component")

    roots_by_level = []
    while metrics["edges"]:
        neighbours = edges.selectExpr(
            "inline(array(named_struct('id', a, 'other', b), named_struct('id', b, 'other', a)))"
        )
        parents = neighbours.groupBy("id").agg(
            F.min(when(col("other") < col("id"), col("other"))).alias("parent")
        )
        roots = resolve_roots(parents).select("id", "root")
        roots_by_level.append(roots)
        contracted_edges = (
            edges.join(roots.toDF("a", "root_a"), "a")
            .join(roots.toDF("b", "root_b"), "b")
            .filter("root_a != root_b")
            .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
        )
        edges, metrics = iteration_state.save(
            contracted_edges.distinct(), edges=count("*")
        )

    components = roots_by_level.pop().toDF("id", "component")
    for roots in reversed(roots_by_level):
        merged = lookup_join(roots, components.toDF("root", "component"), ["root"])
        components = merged.select(
            "id", coalesce("component", "root").alias("component")
        )
    return components
