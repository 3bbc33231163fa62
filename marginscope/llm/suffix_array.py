"""Suffix array and longest common prefix (LCP) array construction for a single shard."""

from __future__ import annotations

import numpy as np

# Two ranks and a position must fit into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 1

_LANE_LENGTH = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a sequence of small non-negative integers, in lexicographic order.

    Uses Larsson-Sadakane prefix doubling. Suffixes that share their first ``depth`` symbols form a group, ranked by
    its position in the array. Each pass sorts every group by the rank of the suffix ``depth`` symbols ahead, which
    doubles the depth. Singleton groups are already in their final position, so later passes skip them.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    bits = size.bit_length()
    order = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    keys, depth = _pack_prefixes(symbols, 63 - bits)
    while len(slots):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        order[slots] = suffixes = keys & (2**bits - 1)
        keys >>= bits

        is_group_start = np.ones(len(slots) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            (slots + 1) * is_group_start[:-1]
        )

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << bits | rank.take(suffixes + depth, mode="clip")
        depth *= 2
    return order


def _pack_prefixes(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a key of at most ``bits`` bits. Return the keys and the prefix length."""
    dense_ranks = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    digits = dense_ranks[symbols]
    radix = int(dense_ranks[-1]) + 1
    keys, depth = digits.copy(), 1
    while depth < len(symbols) and radix ** (depth + 1) <= 2**bits:
        keys *= radix
        keys[:-depth] += digits[depth:]
        depth += 1
    return keys, depth


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length in bytes, capped at ``limit``, of each suffix in ``order`` and its predecessor.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one from one suffix to the next, so comparison
    resumes from there. The text is split into short lanes that are processed together with vectorized operations.
    """
    size = len(data)
    padded = np.concatenate([data, np.zeros(limit + 8, np.uint8)])
    uint64_windows = np.ndarray(size + limit + 1, "<u8", padded, strides=(1,)).copy()
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]

    lengths = np.empty(size, np.int32)
    lcp = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(_LANE_LENGTH):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH].copy()
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lcp = np.maximum(lcp[: len(starts)] - 1, 0)
        lanes = np.flatnonzero(lcp < max_lcp)
        while len(lanes):
            matched = lcp[lanes]
            diff_bits = (
                uint64_windows[starts[lanes] + matched]
                ^ uint64_windows[prev_starts[lanes] + matched]
            )
            lcp[lanes] = matched + (np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3)
            lanes = lanes[diff_bits == 0]
            lanes = lanes[lcp[lanes] < max_lcp[lanes]]
        lengths[step::_LANE_LENGTH] = lcp = np.minimum(lcp, max_lcp)
    return lengths[order]
