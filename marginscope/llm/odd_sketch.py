"""MinHash signatures, LSH band keys and odd sketches, following Mitzenmacher, Pagh and Pham (WWW 2014).

Every MinHash sample flips one bit of a bitmap. Samples on which two sets agree cancel when their bitmaps are XORed, so
the remaining bits reflect only the mismatches. The estimate is therefore most precise for highly similar sets.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_HASH_BATCH_SIZE = 256


@dataclass(frozen=True)
class Sketcher:
    """Computes ``bands * band_rows`` MinHash samples of a set and compresses them into a sketch of ``bits`` bits."""

    bands: int = 48
    band_rows: int = 8
    bits: int = 512

    def __post_init__(self):
        if min(self.bands, self.band_rows, self.bits) < 1 or self.bits % 64:
            raise ValueError(
                "bands and their rows must be positive, and the bits a multiple of 64"
            )

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the odd 32-bit integers."""
        return (
            _mix_bits(np.arange(1, self.samples + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )

    def minima(self, elements: Collection[bytes]) -> np.ndarray:
        """Return the MinHash signature: the minimum hash of the elements under each permutation."""
        hashes = (
            np.fromiter(map(xxhash.xxh32_intdigest, elements), np.uint32, len(elements))
            | 1
        )
        signature = np.full(self.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            permuted = (
                hashes[start : start + _HASH_BATCH_SIZE, None] * self._permutations
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        return signature

    def fold(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the band keys and the odd sketch for each row of ``signatures``, both as signed 64-bit integers."""
        n_sets = len(signatures)
        sample_hashes = _mix_bits(
            signatures + (np.arange(self.samples, dtype=np.uint64) << 32)
        )
        band_keys = sample_hashes.reshape(n_sets, self.bands, self.band_rows).sum(
            axis=2
        )
        bit_indices = (sample_hashes % self.bits).astype(
            np.int64
        ) + self.bits * np.arange(n_sets)[:, None]
        parity = np.bincount(bit_indices.ravel(), minlength=n_sets * self.bits) % 2
        return band_keys.view(np.int64), np.packbits(parity).view("<i8").reshape(
            n_sets, -1
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between sketches."""
        even_bias = np.maximum(1 - 2 * distance / self.bits, np.finfo(float).tiny)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(even_bias), 0)

    def least_estimate(self, similarity: float, miss_prob: float) -> float:
        """Return a lower bound on the estimate for sets of this similarity, at confidence ``1 - miss_prob``.

        The number of mismatched samples is binomial, and each flips two bits at random, which gives the exact
        distribution of the Hamming distance.
        """
        ones_fraction = np.arange(self.bits + 1) / self.bits
        conditional_pmf = np.eye(1, self.bits + 1)[0]
        distance_pmf = np.zeros(self.bits + 1)
        mismatch_pmf = np.ones(1)
        for _ in range(self.samples):
            mismatch_pmf = np.convolve(mismatch_pmf, [similarity, 1 - similarity])
        for prob in mismatch_pmf:
            distance_pmf += prob * conditional_pmf
            for _ in range(2):
                conditional_pmf = np.roll(
                    conditional_pmf * (1 - ones_fraction), 1
                ) + np.roll(conditional_pmf * ones_fraction, -1)
        return float(
            self.similarity(np.searchsorted(np.cumsum(distance_pmf), 1 - miss_prob))
        )

    def band_miss(self, similarity: float) -> float:
        """Return the probability that sets of this similarity share no band."""
        return math.pow(1 - similarity**self.band_rows, self.bands)


def hamming_distances(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the number of bits in which each sketch differs from its counterpart."""
    return np.bitwise_count((sketches ^ others).view(np.uint64)).sum(
        axis=-1, dtype=np.int64
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    # The shifts and multipliers of the SplitMix64 finaliser.
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
