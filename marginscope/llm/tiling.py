"""Find edges between components within arbitrarily large groups, using tasks of bounded size.

Each group is hash-partitioned into pages, and a pair of pages forms a tile. If the heaviest component exceeds one page,
it gets dedicated pages that are never paired with each other, so a huge group that is already mostly connected costs
about as much as a scan. Each tile outputs the rows it connected rather than the individual edges.

Member rows have ``group``, ``node``, ``component`` and ``weight`` columns, plus any others the search needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
    xxhash64,
)

from marginscope.llm.arrays import run_bounds
from marginscope.llm.batches import Columns, map_batches, rebatch_by_group
from marginscope.llm.staging import repartition_work_items
from marginscope.operators.joins import lookup_join

# Takes a row index and candidate row indices within a batch, and returns the candidates that match the row.
MatchPredicate = Callable[[int, np.ndarray], np.ndarray]


def with_pages(
    members: DataFrame, page_weight: int, side: str = "component"
) -> DataFrame:
    """Add each group's ``heaviest`` component and the page counts for it (``own_pages``) and the rest (``mixed_pages``).

    Single-component groups are dropped because they are already fully connected. ``side`` can name another column to
    use instead of the component, provided rows with the same value need not be compared with each other.
    """
    components = members.groupBy("group", col(side).alias("component")).agg(
        F.sum("weight").alias("weight")
    )
    groups = components.groupBy("group").agg(
        F.sum("weight").alias("total"),
        F.max(struct("weight", "component")).alias("top"),
    )
    dedicated_weight = when(
        col("top.weight") > page_weight, col("top.weight")
    ).otherwise(0)
    layout = groups.filter("top.weight < total").select(
        "group",
        col("top.component").alias("heaviest"),
        ceil(dedicated_weight / page_weight).alias("own_pages"),
        ceil((col("total") - dedicated_weight) / page_weight).alias("mixed_pages"),
    )
    return lookup_join(members, layout, ["group"], "inner")


def search_tiles(
    paged_df: DataFrame,
    page_weight: int,
    build_matcher: Callable[[pa.RecordBatch], MatchPredicate],
    *columns: str,
    side: str = "component",
) -> DataFrame:
    """Return the distinct ``columns`` of members that are connected to another component within a tile.

    ``root`` is the minimum of the first column over each set of connected rows in the tile.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "tile", "weight", page_weight):
            components, matcher = batch["component"].to_numpy(), build_matcher(batch)
            bounds = pairwise(run_bounds(batch["tile"].to_numpy()))
            if trees := [
                tree
                for rows in bounds
                for tree in find_connected_rows(np.arange(*rows), components, matcher)
            ]:
                ids = batch[columns[0]].to_numpy()
                roots = np.repeat(
                    [ids[tree].min() for tree in trees], list(map(len, trees))
                )
                yield {
                    "root": roots,
                    **{
                        name: batch[name].take(np.concatenate(trees))
                        for name in columns
                    },
                }

    page_expr = f"""if(own_pages > 0 AND {side} = heaviest,
                  mixed_pages + pmod(xxhash64(node), own_pages), pmod(xxhash64(node), mixed_pages))"""
    partners_expr = "sequence(0L, if(page < mixed_pages, greatest(mixed_pages + own_pages, 2), mixed_pages) - 1)"
    tiled_df = (
        paged_df.withColumn("page", expr(page_expr))
        .withColumn("partner", explode(expr(partners_expr)))
        .filter("partner != page")
        .withColumn(
            "tile",
            xxhash64("group", least("page", "partner"), greatest("page", "partner")),
        )
        .drop("group", "heaviest", "own_pages", "mixed_pages", "page", "partner")
    )
    schema = f"root long, {paged_df.select(*columns).schema.toNullable().toDDL()}"
    return map_batches(
        repartition_work_items(tiled_df, "tile").sortWithinPartitions("tile"),
        schema,
        search_partition,
    ).distinct()


def find_connected_rows(
    unvisited: np.ndarray, components: np.ndarray, matcher: MatchPredicate
) -> Iterator[list[int]]:
    """Yield the row indices of each breadth-first search tree that spans multiple components.

    Each row is compared only with unvisited rows.
    """
    while len(unvisited):
        is_reached = components[unvisited] == components[unvisited[0]]
        tree = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        seed_size = len(tree)
        for row in tree:
            if len(unvisited) and len(matches := matcher(row, unvisited)):
                is_reached = np.isin(components[unvisited], components[matches])
                tree.extend(unvisited[is_reached].tolist())
                unvisited = unvisited[~is_reached]
        if len(tree) > seed_size:
            yield tree
