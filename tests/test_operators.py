"""Test the distributed operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marginscope.functions.columns import ranking_order
from marginscope.operators import ranking
from marginscope.operators.components import connected_components
from marginscope.operators.cooccurrence import frequent_pairs
from marginscope.operators.hierarchy import resolve_roots, subtree_totals
from marginscope.operators.joins import asof_join, latest_per_key, lookup_join
from marginscope.operators.quantiles import LOWER_MEDIAN, Quantile, group_quantiles
from marginscope.operators.spelling import one_edit_pairs
from tests.support import assert_same_rows, rows_of, create_df


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so that groups span multiple range partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(3)
    return [
        (rng.choice(["hot"] * 6 + ["a", "b", "c", None]), row_id, rng.randrange(-5, 40))
        for row_id in range(count)
    ]


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.usefixtures("many_ranges")
def test_ranks_and_running_totals_span_range_partitions(spark):
    rows = make_skewed_rows(600)
    expected = []
    for members in group_rows(rows).values():
        members.sort(key=lambda row: (-row[2], row[1]))
        running_totals = list(accumulate(row[2] for row in members))
        expected += [
            (*row, index + 1, running_totals[index], running_totals[-1])
            for index, row in enumerate(members)
        ]
    df = create_df(spark, rows, "g string, id long, amount long")
    ranked_df = ranking.rank_all(
        df, ["g"], ranking_order("amount", ["id"]), "place", ["amount"]
    )
    assert_same_rows(
        rows_of(
            ranked_df, "g", "id", "amount", "place", "running_amount", "total_amount"
        ),
        expected,
    )


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group_handles_small_and_large_limits(spark, limit):
    rows = make_skewed_rows(3000)
    expected = [
        (*row, rank)
        for members in group_rows(rows).values()
        for rank, row in enumerate(
            sorted(members, key=lambda row: (-row[2], row[1]))[:limit], start=1
        )
    ]
    df = create_df(spark, rows, "g string, id long, amount long")
    assert_same_rows(
        rows_of(
            ranking.top_per_group(df, ["g"], ranking_order("amount", ["id"]), limit)
        ),
        expected,
    )


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize(
    "largest_sorted",
    [0, 100, 1000],
    ids=["all counted", "hot group counted", "all sorted"],
)
def test_quantiles_are_exact(spark, largest_sorted):
    rows = [*make_skewed_rows(500), ("single", 0, 7), ("pair", 0, 1), ("pair", 1, 4)]
    expected = []
    for group, members in group_rows(rows).items():
        values = sorted(row[2] for row in members)
        id_sum = sum(row[1] for row in members)
        interpolated = map(float, np.quantile(values, [0.1, 0.5, 1]))
        expected.append(
            (group, len(values), id_sum, values[(len(values) - 1) // 2], *interpolated)
        )
    quantiles = {
        "median": LOWER_MEDIAN,
        "low": Quantile(0.1),
        "middle": Quantile(0.5),
        "top": Quantile(1),
    }
    df = create_df(spark, rows, "g string, id long, v long")
    assert_same_rows(
        rows_of(group_quantiles(df, ["g"], "v", quantiles, ["id"], largest_sorted)),
        expected,
    )


def test_asof_join_uses_latest_record_even_if_value_is_null(spark):
    rng = random.Random(4)
    days = [None, *(date(2026, 1, 1) + timedelta(days=offset) for offset in range(20))]
    changes = rng.sample(list(product([1, 2, None], days)), 20)
    history = [(key, day, rng.choice([None, 1, 2, 3])) for key, day in changes]
    rows = [(rng.choice([1, 1, 2, 3, None]), rng.choice(days)) for _ in range(200)]

    def get_price_as_of(key, day):
        candidates = [
            entry[1:]
            for entry in history
            if key and day and entry[0] == key and entry[1] and entry[1] <= day
        ]
        return max(candidates)[1] if candidates else None

    history_df = create_df(spark, history, "k long, since date, price long")
    joined_df = asof_join(
        create_df(spark, rows, "k long, day date"),
        history_df,
        ["k"],
        day="day",
        since="since",
    )
    assert_same_rows(
        rows_of(joined_df), [(key, day, get_price_as_of(key, day)) for key, day in rows]
    )


def test_lookup_join_is_null_safe_and_rejects_mismatched_key_types(spark):
    df = create_df(
        spark, [("x", None), (None, "x"), (None, None)], "a string, b string"
    )
    lookup_df = create_df(
        spark, [("x", None, 1), (None, None, 2)], "a string, b string, found long"
    )
    joined_df = lookup_join(df, lookup_df, ["a", "b"])
    assert_same_rows(
        rows_of(joined_df), [("x", None, 1), (None, "x", None), (None, None, 2)]
    )
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_latest_per_key_keeps_one_complete_row(spark):
    rows = [
        (1, 5, "old"),
        (1, None, "undated"),
        (1, 9, "new"),
        (1, 9, "new"),
        (2, None, "only"),
    ]
    latest_df = latest_per_key(
        create_df(spark, rows, "k long, version long, note string"), ["k"], ["version"]
    )
    assert_same_rows(rows_of(latest_df), [(1, 9, "new"), (2, None, "only")])


def chain(nodes, end=None) -> dict:
    return dict(zip(nodes, [*nodes[1:], end]))


def make_random_hierarchy(seed: int) -> dict:
    rng = random.Random(seed)
    return {node: rng.choice([None, *range(130)]) for node in range(120)}


HIERARCHIES = {
    "empty": {},
    "roots and an orphan": {1: None, 2: None, 3: 99, 4: 3},
    "own parent": {1: 1, 2: 1},
    "chain of a power of two": chain(range(17)),
    "long loop with a long tail": chain(range(37), end=0)
    | chain(range(100, 170), end=20)
    | chain([200, 201], end=200),
    "random": make_random_hierarchy(8),
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_resolve_roots(spark, parents):
    paths = {node: get_ancestor_path(parents, node) for node in parents}
    expected = [
        (
            (node, None, None)
            if parents[path[-1]] in parents
            else (node, path[-1], len(path) - 1)
        )
        for node, path in paths.items()
    ]
    assert_same_rows(
        rows_of(
            resolve_roots(create_df(spark, parents.items(), "id long, parent long"))
        ),
        expected,
    )


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_subtree_totals(spark, parents):
    totals = Counter()
    for node in parents:
        totals.update(dict.fromkeys(get_ancestor_path(parents, node), node * node + 1))
    nodes_df = create_df(spark, parents.items(), "id long, parent long").withColumn(
        "weight", expr("id * id + 1")
    )
    assert_same_rows(
        rows_of(subtree_totals(nodes_df, ["weight"]), "id", "subtree_weight"),
        totals.items(),
    )


def test_connected_components(spark):
    rng = random.Random(6)
    path_nodes = rng.sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(900, 930)),
        (500, 500),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)]
    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(create_df(spark, edges, "a long, b long"))
    assert_same_rows(
        rows_of(actual_df),
        [(node, min(component)) for node, component in components.items()],
    )


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(3, 256), (3, 4), (1, 4), (4, 1)]
)
def test_frequent_pairs(spark, min_shared, tile_size):
    rng = random.Random(7)
    baskets = {
        i: rng.choices(range(40), k=rng.choice([1, 2, 3, 5, 8])) for i in range(120)
    }
    baskets |= {1000 + i: rng.sample(range(60), 45) for i in range(4)}
    support = Counter(item for items in baskets.values() for item in set(items))
    pair_counts = Counter(
        pair
        for items in baskets.values()
        for pair in combinations(sorted(set(items)), 2)
    )
    expected = [
        (a, b, n, support[a], support[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    basket_items = [
        (basket, item) for basket, items in baskets.items() for item in items
    ]
    basket_items_df = create_df(spark, basket_items, "basket long, item long")
    assert_same_rows(
        rows_of(frequent_pairs(basket_items_df, min_shared, tile_size)), expected
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_baskets(spark):
    """Enumerating every pair in the two large baskets would produce 40 billion rows."""
    items_df = spark.range(200_000).toDF("item")
    basket_items_df = items_df.withColumn(
        "basket", expr("explode(array(-1, -2, item DIV 2))")
    )
    pairs_df = frequent_pairs(basket_items_df, min_shared=3)
    assert rows_of(pairs_df.groupBy(expr("item_b - item_a"), "shared").count()) == [
        (1, 3, 100_000)
    ]


def is_one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block_length", [1, 64])
def test_one_edit_pairs(spark, block_length):
    rng = random.Random(9)
    texts = {"".join(rng.choices("ab é木😀", k=rng.randrange(5))) for _ in range(250)}
    texts |= {
        "p" * 2000 + middle + "é" * 2000 for middle in ("", "x", "😀", "xy", "yx")
    }
    pairs_df = one_edit_pairs(
        create_df(spark, [(text,) for text in texts], "text string"), block_length
    )
    expected = [
        pair for pair in combinations(sorted(texts), 2) if is_one_edit_apart(*pair)
    ]
    assert sorted(tuple(sorted(pair)) for pair in rows_of(pairs_df)) == expected


def test_one_edit_pairs_detects_edits_inside_long_strings(spark):
    middles_df = create_df(spark, [("",), ("x",), ("y",), ("xyz",)], "middle string")
    texts_df = middles_df.selectExpr(
        "concat(repeat('ab', 70000), middle, repeat('é木', 30000)) AS text"
    )
    lengths_df = one_edit_pairs(texts_df).selectExpr(
        "length(text_a) - 200000", "length(text_b) - 200000"
    )
    assert sorted(rows_of(lengths_df)) == [(1, 0), (1, 0), (1, 1)]
