"""An FM-index over one shard of word ids, with batched phrase search."""

from __future__ import annotations

import numpy as np

from marginscope.llm.arrays import sizes_to_bounds, concat_ranges
from marginscope.llm.suffix_array import suffix_array


class BitVector:
    """A bit vector with a cumulative popcount per 64-bit word for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._before = sizes_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level (the wavelet matrix layout).

    Each level stably partitions the symbols by one bit, zeros first, starting from the least significant bit, so the
    leaves are sorted. Mapping a position through the levels by a symbol's bits gives that symbol's rank plus the number
    of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=0)).bit_length()):
            is_set = (symbols & 1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits[positions] if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(is_set, bits.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of non-negative integers, with suffix positions sampled every ``sample_rate``."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        terminated = np.append(symbols + 1, 0).astype(np.int32)
        suffix_order = suffix_array(terminated)
        self._rows = len(suffix_order)
        self._alphabet = int(terminated.max())
        self._transform = WaveletTree(terminated[suffix_order - 1])
        is_sampled = np.zeros(len(suffix_order), bool)
        is_sampled[::sample_rate] = True
        is_sampled = is_sampled[suffix_order]
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_order.compress(is_sampled)

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and text position of every match of the phrases ``symbols[start : start + length]``."""
        low, high = self._backward_search(symbols, starts, lengths)
        return np.repeat(np.arange(len(starts)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _backward_search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the suffix array range matching each phrase, narrowing it from the last symbol to the first."""
        ranges = np.array(
            [np.zeros(len(starts), np.int64), np.full(len(starts), self._rows)]
        )
        active, steps = np.flatnonzero(lengths), 0
        while len(active):
            steps += 1
            symbol = symbols[starts[active] + lengths[active] - steps]
            in_alphabet = (symbol >= 0) & (symbol < self._alphabet)
            ranges[:, active] = low, high = (
                self._transform.sorted_rank(ranges[:, active], symbol + 1) * in_alphabet
            )
            active = active[(low < high) & (lengths[active] > steps)]
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._transform.sorted_rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
