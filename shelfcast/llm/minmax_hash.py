"""Shingle sets and their min-max hash signatures.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps both the minimum and the maximum hash value of a
set under each random permutation. Each matches between two sets with probability equal to their
Jaccard similarity, so a signature needs half as many permutations as MinHash. The two values are sampled
without replacement, which also slightly reduces the variance of the estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import is_run_start, counts_to_offsets
from shelfcast.llm.words import TokenizedTexts, chain, sliding_hashes


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``shingle_size``-word shingles, lowercasing ASCII only.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    words = TokenizedTexts.of(texts, lower=True)
    # Zero-pad between texts so that a short text's first window does not include words from the next text.
    padded_hashes = np.zeros(len(words.starts) + shingle_size * len(texts), np.uint64)
    padded_hashes[np.arange(len(words.starts)) + shingle_size * words.texts()] = (
        words.hashes()
    )
    hashes = sliding_hashes(padded_hashes, shingle_size)
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    counts = np.maximum(words.counts - shingle_size + 1, np.minimum(words.counts, 1))
    sorted_shingles = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_shingles]


@dataclass(frozen=True)
class MinMaxHash:
    """LSH hasher with ``bands`` bands, each holding the minima and maxima of ``band_permutations`` permutations."""

    bands: int
    band_permutations: int = 3
    seed: int = 0

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> MinMaxHash:
        """Choose enough bands for a false negative rate of ``miss_rate`` on large sets at exactly ``similarity``."""
        permutations = 3 if similarity >= 0.75 else 2 if similarity >= 0.55 else 1
        band_mismatch_prob = 1 - similarity ** (2 * permutations)
        return cls(
            (
                math.ceil(math.log(miss_rate, band_mismatch_prob))
                if band_mismatch_prob
                else 1
            ),
            permutations,
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the signatures of non-empty sets, indexed by permutation, set, and 0 for minimum or 1 for maximum."""
        num_permutations = self.bands * self.band_permutations
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, num_permutations), dtype=np.uint32
        )
        values = np.concatenate([np.zeros(0, np.uint64), *shingle_sets]).astype(
            np.uint32
        )
        starts = counts_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        signatures = np.empty((num_permutations, len(shingle_sets), 2), np.uint32)
        permuted = np.empty_like(values)
        for min_max, multiplier, increment in zip(
            signatures, multipliers | 1, increments, strict=True
        ):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            min_max[:, 0] = np.minimum.reduceat(permuted, starts)
            min_max[:, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each non-empty set and band."""
        signatures = (
            self.signatures(shingle_sets)
            .view(np.uint64)
            .reshape(self.band_permutations, self.bands, len(shingle_sets))
        )
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for band_row in signatures:
            keys = chain(keys, band_row)
        return keys.T
