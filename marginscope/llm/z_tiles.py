"""Split word ID sequences into tiles per octave of periods, and find periodic runs in a tile with Z-functions.

A word is *matched* at period q if it equals the word q positions later. A run that repeats its period r times starts
with (r - 1) q consecutive matched words. For the octave of periods from P to 2P - 1, boundaries spaced (r - 1) P words
apart therefore intersect every run. One forward and one backward Z-function give the match lengths around a boundary
for all periods in the octave at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from marginscope.llm.arrays import segment_index_at

_NO_RECURRENCE = np.iinfo(np.int64).max


class Tile(NamedTuple):
    """Words ``start`` to ``stop`` of a ``text``, with boundaries every ``stride`` words from ``first`` to ``last``."""

    text: int
    least_period: int
    stride: int
    start: int
    first: int
    last: int
    stop: int


def cut_tiles(
    words: np.ndarray,
    bounds: np.ndarray,
    min_repeats: int,
    min_words: int,
    tile_words: int,
) -> Iterator[Tile]:
    """Yield overlapping tiles of the concatenated texts, skipping tiles where no run in their octave can start.

    A word that does not recur within the octave's longest period cannot be matched, so only sufficiently long spans
    between such words are tiled.
    """
    distances = _recurrence_distances(words, bounds)
    max_span = np.diff(np.flatnonzero(distances == _NO_RECURRENCE), prepend=-1).max(
        initial=0
    )
    for min_period in (2**octave for octave in count()):
        stride = (min_repeats - 1) * min_period
        if stride >= max_span:
            return
        spans = np.flatnonzero(
            np.diff(distances < 2 * min_period, prepend=False)
        ).reshape(-1, 2)
        spans = spans[
            spans[:, 1] - spans[:, 0] >= max(stride, min_words - 2 * min_period + 1)
        ]
        width = stride * max(tile_words // stride, 1)
        for (begin, end), text_index in zip(
            spans.tolist(), segment_index_at(bounds, spans[:, 0]).tolist()
        ):
            for first in range(begin, end, width):
                last = min(first + width, end)
                stop = min(last + 2 * min_period, int(bounds[text_index + 1]))
                yield Tile(
                    text_index,
                    min_period,
                    stride,
                    max(first - stride, begin),
                    first,
                    last,
                    stop,
                )


def _recurrence_distances(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the distance from each word to its next occurrence in the same text."""
    sorted_keys = np.sort(words.astype(np.int64) << 32 | np.arange(len(words)))
    positions = sorted_keys & 0xFFFFFFFF
    same_word = np.diff(sorted_keys >> 32) == 0
    next_pos = np.full(len(words), _NO_RECURRENCE)
    next_pos[positions[:-1][same_word]] = positions[1:][same_word]
    return np.where(
        next_pos < np.repeat(bounds[1:], np.diff(bounds)),
        next_pos - np.arange(len(words)),
        _NO_RECURRENCE,
    )


def z_function(symbols: Sequence[int], limit: int) -> list[int]:
    """Return the longest common prefix length between ``symbols`` and each of its first ``limit`` suffixes."""
    size = len(symbols)
    lengths = [size] * min(limit, size)
    left = 0
    right = 0
    for pos in range(1, len(lengths)):
        length = min(lengths[pos - left], right - pos) if pos < right else 0
        if pos + length >= right:
            while pos + length < size and symbols[length] == symbols[pos + length]:
                length += 1
            left, right = pos, pos + length
        lengths[pos] = length
    return lengths


def find_matched_fragments(
    words: list[int], boundaries: range, min_period: int
) -> list[list[int]]:
    """Return the period, start and stop of each matched span that intersects a boundary and is at least a stride long.

    A span extending past the tile is truncated where it overlaps the next tile's. Multiples of a period are excluded.
    """
    fragments = []
    last_by_period = {}
    stride = boundaries.step
    period_limit = 2 * min_period
    for boundary in boundaries:
        forward_z = z_function(
            words[boundary : boundary + stride + period_limit], period_limit
        )
        if not (periods := _primitive_periods(forward_z, min_period)):
            continue
        reversed_words = words[max(boundary - stride, 0) : boundary + periods[-1]][::-1]
        pattern = reversed_words[periods[-1] :]
        backward_z = z_function(
            [*pattern, -1, *reversed_words], len(pattern) + 1 + periods[-1]
        )
        for period in periods:
            start = boundary - backward_z[len(pattern) + 1 + periods[-1] - period]
            stop = boundary + forward_z[period]
            if period in last_by_period and start <= last_by_period[period][2]:
                last_by_period[period][2] = stop
            elif stop - start >= stride:
                last_by_period[period] = [period, start, stop]
                fragments.append(last_by_period[period])
    return fragments


def _primitive_periods(forward_z: list[int], min_period: int) -> list[int]:
    """Return the periods at which the boundary word is matched, excluding those whose unit is itself a repetition."""
    multiples = set()
    for root in range(1, min(min_period, len(forward_z))):
        if forward_z[root] >= root and root not in multiples:
            multiples.update(
                range(2 * root, min(root + forward_z[root] + 1, len(forward_z)), root)
            )
    return [
        period
        for period in range(min_period, len(forward_z))
        if forward_z[period] and period not in multiples
    ]
