from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from marginscope.llm import queries
from marginscope.llm.token_counts import PieceModel, UnigramCounter, count_tokens
from tests.llm.corpus import create_documents_df, rows_in
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel(
        Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL).read_bytes()
    )


def make_unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    return Unigram([*reserved, *scores.items()], 0, byte_fallback)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.integers(-3, -1).map(float),
        min_size=1,
    ),
    st.text("ab▁é😀", max_size=20),
    st.booleans(),
)
def test_counts_match_reference_tokenizer_with_tied_scores(scores, text, byte_fallback):
    expected = len(make_unigram_tokenizer(scores, byte_fallback).tokenize(text))
    assert UnigramCounter(scores, byte_fallback).count(text) == expected


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_report_matches_reference_tokenizer(spark, corpus, model):
    tokenizer = make_unigram_tokenizer(model.scores, byte_fallback=True)
    docs = rows_in(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(tokenizer.tokenize(model.normalize(text or ""))))
        for doc_id, text in docs
    ]
    assert_same_rows(rows_of(queries.token_counts(spark, corpus)), expected)


def test_overwrites_existing_output_column(spark, model):
    docs = create_documents_df(spark, [None, "the"]).selectExpr(
        "*", "'mine' AS n_tokens", "1 AS other"
    )
    counted = count_tokens(docs, model)
    assert rows_of(counted.orderBy("doc_id")) == [(0, None, 0, 1), (1, "the", 1, 1)]


def test_counts_with_bpe_vocabulary_approximate_bpe_tokenizer(data_dir, model):
    texts = [
        text for (text,) in rows_in(str(data_dir / "sf0.001"), "documents", "text")
    ]
    bpe_tokenizer = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    )
    assert sum(map(model.count, texts)) == pytest.approx(
        sum(map(len, bpe_tokenizer.encode(texts))), rel=0.03
    )
