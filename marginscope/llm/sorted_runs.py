"""Merge sorted runs of fixed-width byte strings using binary search."""

from __future__ import annotations

import numpy as np

from marginscope.llm.arrays import changes, run_starts

_PAIR_PREFIX_BYTES = 4


def merge_runs(
    values: np.ndarray, run_sizes: np.ndarray, run_groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each group's runs and return two masks: all duplicated values, and the first occurrence of each value.

    ``values`` is a byte matrix of concatenated runs. Each run must be sorted and deduplicated, and a group's runs must
    be adjacent. Each pass pairs up the runs and searches for one run's values in the other, vectorized over all pairs.
    """
    is_repeated = np.zeros(len(values), bool)
    is_first = np.ones(len(values), bool)
    group_of_run = np.cumsum(changes(run_groups)) - 1
    index_in_group = np.arange(len(run_sizes)) - run_starts(run_groups)[group_of_run]
    rows, group_ids, run_ids = (
        np.arange(len(values)),
        np.repeat(group_of_run, run_sizes),
        np.repeat(index_in_group, run_sizes),
    )
    while run_ids.any():
        needs_merge = np.isin(group_ids, group_ids[run_ids > 0], kind="table")
        rows, group_ids, run_ids = (
            rows[needs_merge],
            group_ids[needs_merge],
            run_ids[needs_merge],
        )

        pair_ids = np.cumsum(changes(group_ids, run_ids >> 1))
        left, right = np.flatnonzero(run_ids % 2 == 0), np.flatnonzero(run_ids % 2)
        left_keys, right_keys = (
            _build_search_keys(pair_ids[side], values[rows[side]])
            for side in (left, right)
        )
        positions = np.searchsorted(left_keys, right_keys)
        is_match = left_keys.take(positions, mode="clip") == right_keys

        is_repeated[rows[left[positions[is_match]]]] = is_repeated[
            rows[right[is_match]]
        ] = True
        is_first[rows[right[is_match]]] = False
        merged = np.insert(left, positions[~is_match], right[~is_match])
        rows, group_ids, run_ids = rows[merged], group_ids[merged], run_ids[merged] >> 1
    return is_repeated, is_first


def _build_search_keys(pair_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Prefix each value with its pair id so that the runs of all pairs form one sorted array."""
    keys = np.hstack(
        [
            pair_ids.astype(f">u{_PAIR_PREFIX_BYTES}")
            .view(np.uint8)
            .reshape(-1, _PAIR_PREFIX_BYTES),
            values,
        ]
    )
    return keys.view(f"S{keys.shape[1]}").ravel()
