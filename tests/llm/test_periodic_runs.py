from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marginscope.llm import queries
from marginscope.llm.periodic_runs import collapse_runs, mark_runs
from marginscope.llm.z_tiles import z_function
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_prose,
    rows_in,
)
from tests.support import assert_same_rows, rows_of


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    """Generate a word sequence with repeats that overlap, nest and end mid-period."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth))
    ]
    return (unit * 7)[: rng.randint(len(unit), 7 * len(unit))] + make_nested_repeats(
        rng, 0
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 50))
def test_z_function_returns_common_prefix_lengths(symbols, num_entries):
    expected = [
        max(
            size
            for size in range(len(symbols) - pos + 1)
            if symbols[pos : pos + size] == symbols[:size]
        )
        for pos in range(len(symbols))
    ]
    assert z_function(symbols, num_entries) == expected[:num_entries]


@pytest.mark.parametrize(
    ("min_repeats", "min_words", "tile_words"),
    [(4, 6, 4096), (4, 6, 1), (2, 2, 10), (3, 20, 7)],
)
def test_finds_overlapping_and_nested_runs_at_any_tile_size(
    spark, min_repeats, min_words, tile_words
):
    rng = random.Random(tile_words)
    texts = [
        make_nested_repeats(rng, 3) + make_nested_repeats(rng, 2) for _ in range(300)
    ]
    texts += [rng.choices("ab", k=size) for size in range(100)] + [
        ["a"] * size for size in range(40)
    ]
    marked = mark_runs(
        create_documents_df(spark, map(" ".join, texts)),
        min_repeats,
        min_words,
        tile_words,
    )
    for row, words in zip(
        collapse_runs(marked).orderBy("doc_id").collect(), texts, strict=True
    ):
        runs = brute_force.find_periodic_runs(words, min_repeats, min_words)
        assert (list(map(tuple, row.runs)), row.text) == (
            runs,
            brute_force.collapsed(words, runs),
        )


def test_report_matches_brute_force(spark, corpus):
    docs = rows_in(corpus, "documents", "doc_id", "text")
    expected = [
        brute_force.run_report(doc_id, brute_force.split_on_whitespace(text))
        for doc_id, text in docs
    ]
    assert_same_rows(
        rows_of(queries.run_report(queries.read_table(spark, corpus, "documents"))),
        expected,
    )


def test_handles_very_long_runs_and_periods(spark):
    texts = [
        "start " + "again " * 200_000 + "end",
        "start " + (make_prose(30_000, 1) + " ") * 4,
    ]
    marked = mark_runs(create_documents_df(spark, texts)).orderBy("doc_id")
    assert [list(map(tuple, row.runs)) for row in marked.collect()] == [
        [(1, 1, 200_000)],
        [(1, 30_000, 120_000)],
    ]


def test_collapse_keeps_first_period_and_is_case_sensitive(spark):
    docs = create_documents_df(
        spark, ["so\tha ha ha\nha ha ha  then\n", "ha Ha ha ha ha ha", None, " "]
    )
    collapsed = collapse_runs(mark_runs(docs)).orderBy("doc_id")
    assert rows_of(collapsed, "text") == [
        ("so\tha  then\n",),
        ("ha Ha ha ha ha ha",),
        (None,),
        (" ",),
    ]


def test_other_columns_pass_through(spark, awkward_corpus):
    docs = queries.read_table(spark, awkward_corpus, "documents")
    docs = docs.withColumns(dict.fromkeys(("runs", "is_tiled", "words"), docs["key"]))
    collapsed = collapse_runs(mark_runs(docs))
    assert collapsed.columns == docs.columns
    assert all(
        row[name] == "mine"
        for row in collapsed.collect()
        for name in (*CONFLICTING_COLUMNS, "is_tiled", "words")
    )
