from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginscope.llm import anchors, queries, repeats
from marginscope.llm.arrays import sizes_to_bounds
from marginscope.llm.repeats import mark_repeats
from marginscope.llm.sorted_runs import merge_runs
from marginscope.llm.spans import remove_spans
from marginscope.llm.suffix_array import compute_lcp_array, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import create_documents_df, make_prose, rows_in
from tests.support import assert_same_rows, rows_of


def small_alphabet_bytes(min_size: int, max_size: int) -> st.SearchStrategy[bytes]:
    return st.lists(
        st.sampled_from(b"\x00\x01\xff"), min_size=min_size, max_size=max_size
    ).map(bytes)


@settings(deadline=None, database=None)
@given(small_alphabet_bytes(0, 40), st.integers(1, 6), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, num_copies, limit):
    text = pattern * num_copies
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *order], order)
    ]
    assert compute_lcp_array(data, order, limit).tolist() == [
        min(length, limit) for length in lcp_lengths
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sets(small_alphabet_bytes(3, 3), min_size=1)),
        min_size=1,
        max_size=12,
    )
)
def test_merge_runs_finds_duplicates_within_each_group(runs):
    runs = sorted(runs, key=lambda run: run[0])
    entries = [(group, value) for group, values in runs for value in sorted(values)]
    matrix = np.frombuffer(b"".join(value for _, value in entries), np.uint8).reshape(
        -1, 3
    )
    repeated, distinct = merge_runs(
        matrix, np.array([len(run) for _, run in runs]), np.array([g for g, _ in runs])
    )
    assert repeated.tolist() == [entries.count(entry) > 1 for entry in entries]
    assert distinct.tolist() == [
        entries.index(entry) == i for i, entry in enumerate(entries)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(small_alphabet_bytes(12, 60), min_size=1, max_size=4), st.integers(1, 12)
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window_size
):
    texts = [*texts, b"\x01" * 700]
    data = b"".join(texts)
    bounds = sizes_to_bounds(np.array([len(text) for text in texts]))
    segments = zip(
        *anchors.stretches(np.frombuffer(data, np.uint8), bounds, window_size)
    )
    window_anchors = [
        (pos, anchor)
        for anchor, start, size in segments
        for pos in range(start, start + size)
    ]
    assert [pos for pos, _ in window_anchors] == [
        pos for a, b in zip(bounds, bounds[1:]) for pos in range(a, b - window_size + 1)
    ]
    pairs = {(data[pos : pos + window_size], anchor) for pos, anchor in window_anchors}
    assert len(pairs) == len(dict(pairs))


def test_report_matches_brute_force(spark, corpus):
    docs = rows_in(corpus, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), spans in zip(
        docs, brute_force.repeated_spans([text for _, text in docs], 200)
    ):
        size = len((text or "").encode())
        remaining = brute_force.outside(text, spans)
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(rows_of(queries.repeated_spans(spark, corpus)), expected)


def test_small_shards_and_split_anchors_produce_same_spans(spark):
    rng = random.Random(1)
    passages = [make_prose(rng.randint(2, 12), seed) for seed in range(12)]
    texts = [
        "".join(
            rng.choice([*passages, make_prose(4, rng.getrandbits(30))])
            for _ in range(5)
        )
        for _ in range(80)
    ]
    texts += [
        make_prose(40, seed) + passages[0][:22] + make_prose(40, -seed - 1000)
        for seed in range(100, 140)
    ]
    marked = mark_repeats(
        create_documents_df(spark, texts), min_bytes=24, shard_bytes=900, fan_in=2
    ).orderBy("doc_id")
    assert [
        list(map(tuple, row.repeated_spans)) for row in marked.collect()
    ] == brute_force.repeated_spans(texts, 24)


def test_finds_rare_duplicate_windows_across_sorted_runs_of_a_common_passage(spark):
    passage = make_prose(20, 7)[:40]
    texts = [
        f"{make_prose(30, seed)}{seed % 45:02}{passage}{seed % 30:02}{make_prose(30, seed + 500)}"
        for seed in range(90)
    ]
    marked = mark_repeats(
        create_documents_df(spark, texts), min_bytes=43, shard_bytes=400, fan_in=3
    ).orderBy("doc_id")
    assert [
        list(map(tuple, row.repeated_spans)) for row in marked.collect()
    ] == brute_force.repeated_spans(texts, 43)


def test_threshold_is_exact_and_span_removal_respects_utf8_boundaries(spark):
    texts = [
        "1abcdefg2",
        "3abcdefg4",
        "5uvwxyz6",
        "7uvwxyz8",
        "-klmnopé+",
        "=klmnopè*",
        None,
    ]
    trimmed = remove_spans(
        mark_repeats(create_documents_df(spark, texts), min_bytes=7), "repeated_spans"
    ).orderBy("doc_id")
    assert [row.text for row in trimmed.collect()] == [
        "12",
        "34",
        "5uvwxyz6",
        "7uvwxyz8",
        "-+",
        "=*",
        None,
    ]


def test_rejects_shard_smaller_than_two_windows(spark):
    with pytest.raises(ValueError, match="shard_bytes"):
        mark_repeats(create_documents_df(spark, []), min_bytes=200, shard_bytes=399)


def test_rejects_fan_in_below_two(spark):
    with pytest.raises(ValueError, match="fan_in"):
        mark_repeats(create_documents_df(spark, []), fan_in=1)


def test_suffix_array_is_built_only_for_candidate_passages(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(
        repeats,
        "suffix_array",
        lambda data: sizes.append(len(data)) or suffix_array(data),
    )
    texts = [
        make_prose(400, seed) + (make_prose(60, 1) if seed < 12 else "")
        for seed in range(10, 40)
    ]
    shards = repeats._build_shards(
        create_documents_df(spark, texts), 200, 2**18
    ).selectExpr("*", "NULL AS wanted")
    batches = list(repeats._index_shards(shards.toArrow().to_batches(), 200))
    spans = [span for batch in batches for span in zip(batch["start"], batch["stop"])]
    assert sorted(spans) == sorted(sum(brute_force.repeated_spans(texts, 200), []))
    assert 0 < sum(sizes) < len("".join(texts)) / 10


def test_finds_repeated_windows_within_a_single_segment(spark):
    texts = [
        "a" * 200,
        "b" * 201,
        "cd" * 101,
        (make_prose(30, 1)[:70] * 4)[:270],
        (make_prose(60, 2)[:150] * 3)[:350],
    ]
    marked = mark_repeats(create_documents_df(spark, texts)).orderBy("doc_id")
    assert [
        list(map(tuple, row.repeated_spans)) for row in marked.collect()
    ] == brute_force.repeated_spans(texts, 200)
