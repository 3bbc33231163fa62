"""A hierarchical index for Hamming search over 64-bit fingerprints, based on the HA-Index (Tang et al., EDBT 2015).

Adjacent fingerprints in Gray code order share most of their leading bits. Each node stores the bits common to all
fingerprints in its subtree, excluding those already stored by an ancestor. A search accumulates the Hamming distance as
it descends, so each shared bit is compared once per subtree, and a subtree is pruned as soon as the distance exceeds the
limit. The remaining leaves are small, and each is compared in a single vectorized operation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from marginscope.llm.arrays import find_roots

_FAN_OUT = 4
_LEAF_ENTRIES = 32
_VISIT_BATCH_SIZE = 2**10


class GrayIndex:
    """An index of unsigned fingerprints. Results are exact for any input order; Gray code order prunes well."""

    def __init__(self, fingerprints: np.ndarray):
        self._levels = []
        self._entries = len(fingerprints)
        self._leaves = np.pad(
            fingerprints, (0, -len(fingerprints) % _LEAF_ENTRIES), "edge"
        ).reshape(-1, _LEAF_ENTRIES)
        node_and = np.bitwise_and.reduce(self._leaves, axis=1)
        node_or = np.bitwise_or.reduce(self._leaves, axis=1)
        while len(node_and) > 1:
            starts = np.arange(0, len(node_and), _FAN_OUT)
            parent_and = np.bitwise_and.reduceat(node_and, starts)
            parent_or = np.bitwise_or.reduceat(node_or, starts)
            parent_diff_mask = np.repeat(parent_and ^ parent_or, _FAN_OUT)[
                : len(node_and)
            ]
            self._levels.append((~(node_and ^ node_or) & parent_diff_mask, node_and))
            node_and, node_or = parent_and, parent_or
        self._levels.append((~(node_and ^ node_or), node_and))

    def search(
        self,
        queries: np.ndarray,
        max_distance: int,
        match_mask: np.uint64,
        entry_limits: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and entry indices for pairs within Hamming distance ``max_distance``.

        Pairs must also agree on every bit in ``match_mask``. If ``entry_limits`` is given, query ``i`` searches only
        the first ``entry_limits[i]`` entries.
        """
        limits = (
            np.full(len(queries), self._entries)
            if entry_limits is None
            else entry_limits
        )
        active = np.flatnonzero(limits)
        stack = [
            (
                len(self._levels) - 1,
                active,
                np.zeros_like(active),
                np.zeros(len(active), np.uint8),
            )
        ]
        while stack:
            level, query, node, distance = stack.pop()
            masks, patterns = self._levels[level]
            diff_bits = (queries[query] ^ patterns[node]) & masks[node]
            distance = distance + np.bitwise_count(diff_bits)
            candidates = np.flatnonzero(
                (distance <= max_distance) & (diff_bits & match_mask == 0)
            )
            if not level:
                query, leaf = query[candidates], node[candidates]
                diff_bits = (self._leaves[leaf] ^ queries[query, None]).ravel()
                candidates = np.flatnonzero(np.bitwise_count(diff_bits) <= max_distance)
                pair_index, leaf_offset = np.divmod(
                    candidates[diff_bits[candidates] & match_mask == 0], _LEAF_ENTRIES
                )
                query = query[pair_index]
                entry = leaf[pair_index] * _LEAF_ENTRIES + leaf_offset
                yield query[entry < limits[query]], entry[entry < limits[query]]
                continue
            for batch_start in range(0, len(candidates), _VISIT_BATCH_SIZE):
                parents = np.repeat(
                    candidates[batch_start : batch_start + _VISIT_BATCH_SIZE], _FAN_OUT
                )
                children = node[parents] * _FAN_OUT + np.arange(len(parents)) % _FAN_OUT
                in_bounds = (
                    children * _LEAF_ENTRIES * _FAN_OUT ** (level - 1)
                    < limits[query[parents]]
                )
                parents = parents[in_bounds]
                stack.append(
                    (level - 1, query[parents], children[in_bounds], distance[parents])
                )


def common_bit_pattern(fingerprints: np.ndarray) -> tuple[int, int]:
    """Return the mask and values of the bits on which all signed fingerprints agree."""
    common_ones = np.bitwise_and.reduce(fingerprints)
    return int(~(common_ones ^ np.bitwise_or.reduce(fingerprints))), int(common_ones)


def label_components(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component. Edge batches are streamed, not retained."""
    roots = np.arange(num_nodes)
    for src, dst in edge_batches:
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            roots = find_roots(roots)
    return roots
