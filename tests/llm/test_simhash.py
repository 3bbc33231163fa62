from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marginscope.llm import queries
from marginscope.llm.gray_index import GrayIndex, label_components
from marginscope.llm.simhash import (
    build_block_masks,
    gray_rank,
    build_fingerprint_edges,
)
from tests.llm.brute_force import cluster_by_hamming_distance, simhash
from tests.llm.corpus import rows_in
from tests.support import assert_same_rows, rows_of, create_df


def make_near_duplicate_hashes(count: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints, most at Hamming distance one to six from a previously generated one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize(
    ("count", "equal_bits"), [(1, 0), (5, 0), (300, 0), (300, 0xFF00FF)]
)
def test_index_returns_exactly_the_entries_within_hamming_distance(count, equal_bits):
    query_fingerprints = make_near_duplicate_hashes(300, 1)
    entries = query_fingerprints[:count]
    actual = [
        pair
        for batch in GrayIndex(entries).search(
            query_fingerprints, 4, np.uint64(equal_bits)
        )
        for pair in zip(*batch)
    ]
    differing_bits = query_fingerprints[:, None] ^ entries
    is_match = (np.bitwise_count(differing_bits) <= 4) & (
        differing_bits & equal_bits == 0
    )
    assert sorted(actual) == list(zip(*np.nonzero(is_match)))


def test_gray_rank_follows_gray_code_order(spark):
    positions = (
        spark.range(300).selectExpr("shiftleft(id, 55) AS place").filter("place >= 0")
    )
    ranked = positions.select(
        "place", gray_rank(expr("place ^ shiftrightunsigned(place, 1)"))
    )
    assert all(rank == pos - 2**63 for pos, rank in rows_of(ranked))


@pytest.mark.parametrize(("rows", "choices"), [(1000, 5), (10**7, 15), (10**10, 35)])
def test_any_four_bit_flips_leave_at_least_one_block_mask_unaffected(rows, choices):
    masks = build_block_masks(rows, 4)
    assert len(masks) == choices
    for bits in combinations([*range(8), *range(58, 64)], 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


@pytest.mark.parametrize(("rows", "page_rows"), [(400, 16), (10**7, 1000)])
def test_connected_components_match_brute_force_across_pages(
    spark, configure, rows, page_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    fingerprints = np.sort(make_near_duplicate_hashes(400, 2).view(np.int64))
    fingerprints_df = create_df(
        spark,
        [(fingerprint,) for fingerprint in fingerprints.tolist()],
        "fingerprint long",
    )
    edges = np.searchsorted(
        fingerprints,
        rows_of(build_fingerprint_edges(fingerprints_df, rows, 4, page_rows)),
    )
    roots = label_components(len(fingerprints), [edges.T])
    actual = {frozenset(fingerprints[roots == root].tolist()) for root in roots}
    assert actual == set(
        map(frozenset, cluster_by_hamming_distance(fingerprints.tolist(), 4))
    )


def test_report_matches_brute_force(spark, corpus):
    docs = [
        (doc_id, simhash(text))
        for doc_id, text in rows_in(corpus, "documents", "doc_id", "text")
    ]
    expected = []
    for group in cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in docs], 4
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in docs
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [
            (doc_id, f"{fingerprint:016x}", min_doc_id)
            for doc_id, fingerprint in members
        ]
    assert_same_rows(rows_of(queries.near_duplicates(spark, corpus)), expected)


def test_preserves_all_groups_when_dense_fingerprints_span_many_pages(spark):
    flips = np.random.default_rng(1).random((1500, 64)) < 0.08
    fingerprints = np.unique(np.packbits(flips).view(np.int64))
    fingerprints_df = create_df(
        spark,
        [(fingerprint,) for fingerprint in fingerprints.tolist()],
        "fingerprint long",
    )
    roots = label_components(
        len(fingerprints),
        [
            np.searchsorted(
                fingerprints,
                rows_of(build_fingerprint_edges(fingerprints_df, 1500, 4, 100)),
            ).T
        ],
    )
    actual = {frozenset(fingerprints[roots == root].tolist()) for root in roots}
    assert actual == set(
        map(frozenset, cluster_by_hamming_distance(fingerprints.tolist(), 4))
    )
