"""Count tokens under a unigram vocabulary without materializing them."""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Mapping
from functools import cached_property
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from marginscope.llm.batches import Columns, with_computed_columns

WORD_BOUNDARY_MARKER = "▁"

# A unigram tokenizer scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(
    f"{WORD_BOUNDARY_MARKER}*[^{WORD_BOUNDARY_MARKER}]+|{WORD_BOUNDARY_MARKER}+"
)
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 32


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation of normalized text.

    Scores are summed in double precision. Ties go to the path whose last piece starts earliest. A character with no
    single-character piece can be treated as unknown: with ``byte_fallback`` it counts as one token per UTF-8 byte;
    otherwise consecutive unknown characters count as one token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        # If no piece crosses a word boundary, every segmentation splits there and words can be counted independently.
        self._by_word = WORD_BOUNDARY_MARKER in scores and not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in scores
        )
        self._word_counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        if not self._by_word:
            return self._viterbi(text)
        get_cached_count = self._word_counts.get
        return sum(
            [
                get_cached_count(word) or self._remember(word)
                for word in _WORD_PATTERN.findall(text)
            ]
        )

    def _remember(self, word: str) -> int:
        """Count a word's tokens and cache the result if it fits.

        The cache is bounded and never evicts, since frequent words tend to appear early.
        """
        count = self._viterbi(word)
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(self._word_counts) < _WORD_CACHE_SIZE
        ):
            self._word_counts[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        """Return the best path's token count, storing only a score and count per end position, not the path itself."""
        # Matches are ordered by end position, longest first, so accepting only strictly better paths breaks ties correctly.
        matches = self._pieces.iter(text)
        if not self._characters.issuperset(text):
            unknown = (
                (end, (0, self._unknown_score))
                for end, c in enumerate(text)
                if c not in self._characters
            )
            matches = heapq.merge(matches, unknown, key=itemgetter(0))
        # Index -1 holds the base case, the empty path.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score) in matches:
            score += scores[end - (length or 1)]
            if score > scores[end]:
                scores[end] = score
                if length:
                    counts[end] = counts[end - length] + 1
                else:
                    added_tokens = (
                        len(text[end].encode())
                        if self._byte_fallback
                        else last_unknown != end - 1
                    )
                    counts[end], last_unknown = counts[end - 1] + added_tokens, end
        return counts[len(text) - 1]


class PieceModel:
    """A serialized SentencePiece model whose normalizer, pieces and scores are loaded lazily on first use.

    A unigram model's scores are log probabilities. A BPE model stores integer merge ranks instead, which are converted
    to probabilities using Zipf's law. Counts then come from a unigram tokenizer over the BPE vocabulary, so they only
    approximate the true BPE counts.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized

    def __reduce__(self):
        return type(self), (self._serialized,)

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def scores(self) -> dict[str, float]:
        """Scores of the pieces that can match text, excluding control, byte, unknown and unused tokens."""
        model = self._processor
        reserved_checks = (
            model.is_control,
            model.is_byte,
            model.is_unknown,
            model.is_unused,
        )
        ids = (
            i
            for i in range(len(model))
            if not any(is_reserved(i) for is_reserved in reserved_checks)
        )
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        return (
            _zipf_scores(scores)
            if all(score.is_integer() for score in scores.values())
            else scores
        )

    @cached_property
    def _counter(self) -> UnigramCounter:
        return UnigramCounter(
            self.scores, any(map(self._processor.is_byte, range(len(self._processor))))
        )

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text)

    def count(self, text: str) -> int:
        return self._counter.count(self.normalize(text))


def _zipf_scores(ranks: Mapping[str, float]) -> dict[str, float]:
    """Convert merge ranks to Zipf log probabilities.

    Scores are quantized to multiples of 1/1024 so that sums are exact and ties do not depend on rounding.
    """
    pieces = sorted(ranks, key=ranks.__getitem__, reverse=True)
    harmonic_sum = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {
        piece: round(-1024 * math.log(rank * harmonic_sum)) / 1024
        for rank, piece in enumerate(pieces, 1)
    }


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the token count of each full ``text``, in a single pass without a shuffle.

    Null or empty text has zero tokens, and control token names are treated as ordinary text. Each row is counted
    independently, including duplicates. An existing ``n_tokens`` column is replaced and other columns pass through.
    Each text must fit in a single task. Empty input produces empty output.
    """

    def count_batch(texts: pa.Array) -> Columns:
        return {
            "n_tokens": [
                model.count(text.decode(errors="replace")) for text in texts.to_pylist()
            ]
        }

    return with_computed_columns(docs, "n_tokens long", count_batch)
