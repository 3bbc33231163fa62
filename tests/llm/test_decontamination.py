from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marginscope.llm import queries, sql
from marginscope.llm.arrays import sizes_to_bounds
from marginscope.llm.decontamination import decontaminate, mark_contamination
from marginscope.llm.fm_index import FMIndex
from marginscope.llm.spans import remove_spans
from tests.llm import brute_force
from tests.llm.corpus import assert_matches_corpus_sql, create_documents_df, rows_in
from tests.support import assert_same_rows, get_final_plan, rows_of, create_df

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), min_size=1, max_size=200),
    st.lists(
        st.lists(st.integers(-1, 8), min_size=1, max_size=3), min_size=1, max_size=8
    ),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(text, phrases, sample_rate):
    lengths = np.array([len(phrase) for phrase in phrases])
    matches = FMIndex(np.array(text), sample_rate).find(
        np.concatenate(phrases), sizes_to_bounds(lengths)[:-1], lengths
    )
    assert sorted(zip(*matches)) == [
        (phrase_idx, pos)
        for phrase_idx, phrase in enumerate(phrases)
        for pos, window in enumerate(brute_force.sliding_windows(text, len(phrase)))
        if window == phrase
    ]


def test_report_matches_sql(spark, corpus):
    assert_matches_corpus_sql(
        queries.benchmark_overlap(spark, corpus), corpus, sql.BENCHMARK_OVERLAP
    )


def test_small_shards_and_multiple_benchmark_blocks_match_brute_force(spark):
    rng = random.Random(5)
    texts = [", ".join(rng.choices("abCé", k=rng.randint(0, 90))) for _ in range(60)]
    items = [
        (item_id, " ".join(rng.choices("ABcé", k=rng.randint(3, 9))))
        for item_id in range(14)
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, texts),
        create_df(spark, items, BENCHMARK_SCHEMA),
        window=5,
        shard_words=40,
        block_bytes=20,
    )
    matches = [brute_force.find_benchmark_matches(text, items, 5) for text in texts]
    assert rows_of(marked_df.orderBy("doc_id"), "n_hit", "hit_items") == [
        (len(positions), ids) for positions, ids in matches
    ]
    plan = get_final_plan(marked_df)
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "FileScan" not in plan
    )


def test_report_matches_brute_force(spark, awkward_corpus):
    items = rows_in(awkward_corpus, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in rows_in(awkward_corpus, "documents", "doc_id", "text"):
        (matched_positions, ids), n_words = brute_force.find_benchmark_matches(
            text, items, 13
        ), len(brute_force.split_normalized_words(text))
        is_contaminated = 20 * len(matched_positions) >= max(n_words, 1)
        expected.append(
            (
                doc_id,
                n_words,
                len(matched_positions),
                len(ids),
                brute_force.sha256(",".join(ids)),
                is_contaminated,
            )
        )
    assert_same_rows(
        rows_of(queries.benchmark_overlap(spark, awkward_corpus)), expected
    )


def test_removes_matches_created_by_earlier_removals(spark):
    texts = ["x " * 40 + "red, red (red fox) fox fox!", "a red fox", "Fox,  red.", None]
    clean_df = decontaminate(
        create_documents_df(spark, texts).coalesce(1),
        create_df(spark, [(1, "red fox")], BENCHMARK_SCHEMA),
    )
    assert rows_of(clean_df.orderBy("doc_id")) == [
        (0, "x " * 40 + "!", 6),
        (2, "Fox,  red.", 0),
        (3, None, 0),
    ]


def test_flags_five_percent_overlap_and_removes_only_matched_spans(spark):
    texts = [
        "x " * 38 + "Red, fox!",
        "x " * 39 + "red fox",
        "é red",
        "fox (red fox) red  fox.",
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, texts).coalesce(1),
        create_df(spark, [(1, "red fox")], BENCHMARK_SCHEMA),
    )
    assert rows_of(
        remove_spans(marked_df, "hit_spans").orderBy("doc_id"), "contaminated", "text"
    ) == [
        (True, "x " * 38 + "!"),
        (False, "x " * 39),
        (False, "é red"),
        (True, "fox (."),
    ]


def test_empty_benchmark_yields_no_matches(spark):
    marked_df = mark_contamination(
        create_documents_df(spark, ["a b"]), create_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert rows_of(marked_df, "n_words", "n_hit", "hit_items", "contaminated") == [
        (2, 0, [], False)
    ]
