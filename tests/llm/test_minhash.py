from __future__ import annotations

import random

import numpy as np
import pytest

from marginscope.llm import minhash, queries
from marginscope.llm.minhash import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from marginscope.llm.odd_sketch import Sketcher, hamming_distances
from marginscope.llm.private_shingles import slacks
from marginscope.llm.tiling import search_tiles, with_pages
from tests.llm.brute_force import build_near_duplicate_report
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_prose,
    rows_in,
)
from tests.support import assert_same_rows, rows_of, create_df


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def test_sketch_and_band_statistics_match_theory():
    sketcher, num_pairs = Sketcher(), 1500
    shingle_sets = [
        [b"%d %d" % (pair, i) for i in range(200)] for pair in range(num_pairs)
    ]
    (left_bands, left), (right_bands, right) = (
        sketcher.fold(
            np.array([sketcher.minima(shingles[side]) for shingles in shingle_sets])
        )
        for side in (np.s_[:185], np.s_[15:])
    )
    estimates = sketcher.similarity(hamming_distances(left, right))
    assert (
        estimates.mean() == pytest.approx(0.85, abs=0.003) and estimates.std() < 0.025
    )
    assert np.mean(estimates < sketcher.least_estimate(0.85, 0.05)) == pytest.approx(
        0.04, abs=0.02
    )
    shared_bands = (left_bands == right_bands).sum(axis=1)
    assert shared_bands.mean() == pytest.approx(48 * 0.85**8, rel=0.02)
    assert shared_bands.var() == pytest.approx(48 * 0.85**8 * (1 - 0.85**8), rel=0.15)
    assert sketcher.band_miss(0.85) < 3e-7
    assert (
        hamming_distances(left, np.roll(left, 1, axis=0)).min()
        > SimilarityRule(85).max_distance
    )


def test_report_matches_brute_force(spark, corpus):
    expected = build_near_duplicate_report(
        rows_in(corpus, "documents", "doc_id", "text"), 85
    )
    assert_same_rows(rows_of(queries.resembling_documents(spark, corpus)), expected)


def test_threshold_is_exact_and_short_texts_form_one_shingle(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    texts = [
        make_text("a", 1000),
        make_text("a", 850),
        make_text("b", 1000),
        make_text("b", 849),
    ]
    texts += ["Few  WORDS", "few words", "few", " ", " "]
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityRule(85)
    ).orderBy("doc_id")
    assert [row.component_id for row in groups.collect()] == [0, 0, 2, 3, 4, 4, 6, 7, 8]


def test_groups_variants_above_and_below_threshold_across_pages(spark):
    rng = random.Random(1)
    texts = [make_prose(150, 1)]
    while len(texts) < 250:
        texts.append(apply_random_edits(rng.choice(texts[:30]), rng.randint(1, 4), rng))
    expected = build_near_duplicate_report(list(enumerate(texts)), 85)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 200
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityRule(85), page_shingles=2000
    )
    assert_same_rows(rows_of(groups), expected)


def test_large_near_duplicate_cluster_is_connected_via_hubs_before_tiling(
    spark, monkeypatch
):
    max_page_counts = []

    def search_tiles_spy(paged, *args, **kwargs):
        max_page_counts.append(
            paged.selectExpr("coalesce(max(mixed_pages), 0)").first()[0]
        )
        return search_tiles(paged, *args, **kwargs)

    monkeypatch.setattr(minhash, "search_tiles", search_tiles_spy)
    rng = random.Random(2)
    original = make_prose(300, 2)
    docs = create_documents_df(
        spark, [apply_random_edits(original, 1, rng) for _ in range(600)]
    )
    assert set(
        rows_of(
            find_near_duplicate_groups(docs, SimilarityRule(85), page_shingles=3000),
            "component_id",
        )
    ) == {(0,)}
    assert max(max_page_counts) <= 6


def test_highest_weight_component_gets_dedicated_pages(spark):
    members = [(1, 7, 1)] * 95 + [
        (1, 8, 1),
        (1, 9, 1),
        (2, 7, 1),
        (2, 7, 1),
        (3, 1, 4),
        (3, 2, 7),
    ]
    paged = with_pages(
        create_df(spark, members, "group long, component long, weight long"), 10
    )
    layout = paged.drop("component", "weight").distinct()
    assert sorted(rows_of(layout)) == [(1, 7, 10, 1), (3, 2, 0, 2)]


def test_templated_documents_are_grouped_without_pairwise_tiling(spark, monkeypatch):
    tiled_text_counts = []

    def search_tiles_spy(paged, *args, **kwargs):
        if "text" in paged.columns:
            tiled_text_counts.append(
                paged.selectExpr("coalesce(sum(mixed_pages), 0)").first()[0]
            )
        return search_tiles(paged, *args, **kwargs)

    monkeypatch.setattr(minhash, "search_tiles", search_tiles_spy)
    rng = random.Random(3)
    template = make_prose(200, 3)
    texts = [
        template + "".join(f" own{doc_id}-{i}" for i in range(rng.randint(14, 45)))
        for doc_id in range(400)
    ]
    texts += [f"{text} more" for text in texts[:20]]
    expected = build_near_duplicate_report(list(enumerate(texts)), 85)
    assert 200 < sum(is_kept for *_, is_kept in expected) < 380
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts), SimilarityRule(85), page_shingles=3000
    )
    assert_same_rows(rows_of(groups), expected)
    assert sum(tiled_text_counts) < 2 * len(texts)


def test_only_shingles_unique_to_a_component_reduce_slack(spark):
    texts = ["a b c d", "a b e", "a b e f", "a g"]
    rows = [
        (node, node // 3, node, len(text.split()), text)
        for node, text in enumerate(texts)
    ]
    nodes = create_df(
        spark, rows, "node long, component long, key long, n_shingles long, text string"
    )
    actual = slacks(
        nodes.drop("text"),
        nodes.select("key", "text"),
        SimilarityRule(50, 1).shingles,
        50,
    )
    private_counts = {0: len("bcd"), 1: len("be"), 2: len("bef"), 3: len("g")}
    assert dict(rows_of(actual)) == {
        node: 50 * size - 150 * private_counts[node] for node, _, _, size, _ in rows
    }


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = make_prose(100, 4)
    other = make_prose(100, 5)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (2, f"{text} end"),
        (None, text),
        (None, other),
        (None, f"{other} end"),
    ]
    rows += [(5, None), (6, None), (6, None), (7, " ")]
    columns = ", ".join(f"`{name}` string" for name in ("text", *CONFLICTING_COLUMNS))
    docs = create_df(
        spark,
        [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows],
        f"doc_id long, {columns}",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        rows_of(deduplicated.drop("text")),
        [(n, *["mine"] * len(CONFLICTING_COLUMNS)) for n in (2, None, 5, 6, 7)],
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
