"""Lazily computed text metrics used by quality rules and labellers."""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from functools import cached_property
from itertools import count

import numpy as np

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(b"""
    a and are as at be by for from have in is it not of on or that the this to was with
    auf das den der die ein eine es ist mit nicht sich sie und von zu
    dans de des du en est et il la le les pas pour que qui sur un une
    con del el las lo los no por se una y
    """.split())

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(mark.encode() for mark in "-*•‣◦")
_ELLIPSES = (b"...", "…".encode())
_SENTENCE_ENDS = tuple(mark.encode() for mark in (". ", ".\n", "? ", "?\n", "。"))
_WHITESPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_LETTERS = bytes(
    byte for byte in range(0x80) if not chr(byte).isalpha() and byte not in _WHITESPACE
)
_REPEATED_PUNCTUATION = re.compile(rb"[!#$%&*<>?|~]{2,}")


class TextProfile:
    """Quality metrics for one text. Words are split on ASCII whitespace; all ratios are zero if there are no words."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        return Counter(self.words)

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in all words."""
        return len(self.text.translate(None, _WHITESPACE + _CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        return self._count_bytes(_SYMBOLS)

    @property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any occurrence of a repeated word trigram."""
        words, first_seen = self.words, {}
        trigram_ids = np.fromiter(
            map(first_seen.setdefault, zip(words, words[1:], words[2:]), count()),
            np.int64,
        )
        if len(first_seen) == len(trigram_ids):
            return 0
        return int(
            np.count_nonzero(
                np.convolve(np.bincount(trigram_ids)[trigram_ids] > 1, [1, 1, 1])
            )
        )

    @property
    def mean_word_length(self) -> float:
        return self._per_word(self.word_chars)

    @property
    def symbols_per_word(self) -> float:
        return self._per_word(self.n_symbols)

    @property
    def doubled_marks_per_word(self) -> float:
        return self._per_word(len(_REPEATED_PUNCTUATION.findall(self.text)))

    @cached_property
    def sentences_per_word(self) -> float:
        return self._per_word(sum(map((self.text + b"\n").count, _SENTENCE_ENDS)))

    @cached_property
    def letterless_share(self) -> float:
        """Fraction of words with no letters. All non-ASCII characters count as letters."""
        return self._per_word(
            self.n_words - len(self.text.translate(None, _NON_LETTERS).split())
        )

    @cached_property
    def function_word_share(self) -> float:
        return self._per_word(sum(map(FUNCTION_WORDS.__contains__, self.words)))

    @property
    def top_word_share(self) -> float:
        return self._per_word(max(self.word_counts.values(), default=0))

    @cached_property
    def capital_share(self) -> float:
        """Fraction of word characters that are uppercase A-Z."""
        return self._count_bytes(string.ascii_uppercase.encode()) / max(
            self.word_chars, 1
        )

    @cached_property
    def non_letter_share(self) -> float:
        """Fraction of word characters that are ASCII digits, punctuation or control characters."""
        return self._count_bytes(_NON_LETTERS) / max(self.word_chars, 1)

    @property
    def dup_line_share(self) -> float:
        return self._per_line(self.n_dup_lines)

    @property
    def bullet_line_share(self) -> float:
        return self._per_line(
            sum(line.lstrip().startswith(_BULLETS) for line in self.lines)
        )

    @property
    def ellipsis_line_share(self) -> float:
        return self._per_line(
            sum(line.rstrip().endswith(_ELLIPSES) for line in self.lines)
        )

    @cached_property
    def compressed_share(self) -> float:
        """Ratio of the zlib-compressed size to the original size."""
        return len(zlib.compress(self.text, 1)) / len(self.text) if self.words else 0.0

    def _count_bytes(self, byte_values: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, byte_values))

    def _per_word(self, total: int) -> float:
        return total / self.n_words if total else 0.0

    def _per_line(self, total: int) -> float:
        return total / len(self.lines) if total else 0.0
