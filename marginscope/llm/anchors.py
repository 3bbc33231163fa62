"""Anchors (minimizers): content-based hashes used to shuffle identical windows to the same partition.

A window's anchor is the minimum hash of its fixed-length substrings. Adjacent windows usually share an anchor.
"""

from __future__ import annotations

import numpy as np

from marginscope.llm.arrays import changes, concat_ranges

# Maximum windows per stretch (a run of windows with the same anchor), so that offsets within it fit in one byte.
MAX_STRETCH = 256

# Fibonacci hashing multiplier (odd): 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def anchor_length(window: int) -> int:
    """Return the largest power of two up to a third of the window size.

    This is long enough to make chance matches rare, and short enough for many adjacent windows to share an anchor.
    """
    return 1 << max(window // 3, 1).bit_length() - 1


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at every offset by repeated doubling. ``length`` must be a power of two."""
    hashes = data.astype(np.uint64)
    scratch = np.empty(len(data), np.uint64)
    width = 1
    while width < length:
        combined = scratch[: len(hashes[width:])]
        np.multiply(
            hashes[:-width],
            np.uint64(pow(_HASH_MULTIPLIER, width, 2**64)),
            out=combined,
        )
        combined += hashes[width:]
        hashes, scratch, width = combined, hashes, 2 * width
    hashes ^= np.right_shift(hashes, 29, out=scratch[: len(hashes)])
    hashes *= np.uint64(_HASH_MULTIPLIER)
    return hashes.view(np.int64)


def min_anchors(data: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """Return each text's minimum anchor (MinHash). The chance of a match approximates two texts' Jaccard similarity."""
    length = anchor_length(window)
    reduce_indices = np.column_stack([bounds[:-1], bounds[1:] - length + 1]).ravel()[
        :-1
    ]
    return np.minimum.reduceat(substring_hashes(data, length), reduce_indices)[::2]


def stretches(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group windows into runs with the same anchor, returning each run's anchor, start offset and window count."""
    anchors = substring_hashes(data, anchor_length(window))
    hashes_per_window = window - anchor_length(window) + 1
    width = 1
    while width < hashes_per_window:
        step = min(width, hashes_per_window - width)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        width = width + step

    is_valid = window_start_mask(bounds, window)[: len(anchors)]
    is_run_start = changes(anchors, is_valid)
    is_run_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(anchors))[is_valid[starts]]
    starts = starts[is_valid[starts]]

    chunk_counts = -(-sizes // MAX_STRETCH)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * MAX_STRETCH
    )
    starts = np.repeat(starts, chunk_counts) + chunk_offsets
    return (
        anchors[starts],
        starts,
        np.minimum(np.repeat(sizes, chunk_counts) - chunk_offsets, MAX_STRETCH),
    )


def recurring(data: np.ndarray, anchors: np.ndarray, window: int) -> np.ndarray:
    """Flag anchors that match at least two substring hashes, a necessary condition for a duplicate window."""
    hashes = substring_hashes(data, anchor_length(window))
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    return (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )


def window_start_mask(bounds: np.ndarray, window: int) -> np.ndarray:
    """Flag offsets where a full window fits within its text. Every text must be at least ``window`` bytes long."""
    mask = np.ones(bounds[-1], bool)
    mask[
        concat_ranges(bounds[1:] - window + 1, np.full(len(bounds) - 1, window - 1))
    ] = False
    return mask
