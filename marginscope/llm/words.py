"""Tokenize batches of texts into lowercase alphanumeric words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marginscope.llm.arrays import sizes_to_bounds
from marginscope.llm.batches import binary_array, text_buffer

# Lowercases A-Z, preserves a-z, digits and non-ASCII bytes, and maps everything else to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(0x100)
).lower()


def split_words(text: str) -> list[bytes]:
    """Tokenize a single text using the same rules as ``TokenizedTexts``."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: flattened word ``values``, the ``bounds`` of each text's words, and per-word byte offsets."""

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        data, text_bounds = text_buffer(texts)
        normalized = b" ".join(
            [b"", *np.split(data, text_bounds[1:-1]), b""]
        ).translate(_NORMALIZATION_TABLE)
        in_word = np.frombuffer(normalized, np.uint8) != 0x20
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, stops = edges[::2], edges[1::2]
        values = binary_array(
            np.frombuffer(normalized.translate(None, b" "), np.uint8),
            sizes_to_bounds(stops - starts),
        )

        text_starts = text_bounds + np.arange(len(text_bounds))
        bounds = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(values, bounds, starts - base_offsets, stops - base_offsets)


def lookup_word_ids(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
