"""MinHash signatures over word shingles, with sequential Bayesian candidate pruning.

Two signatures match at each position with probability at least the Jaccard similarity of their
sets. They are compared in batches. After each batch, a pair is pruned if the posterior probability
that its similarity reaches the threshold is negligible (Satuluri and Parthasarathy, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import xxhash

# The LSH bands in which two documents collide are stored as a bitmask in a single integer.
_MAX_BANDS = 63
_MAX_BAND_ROWS = 8
_SHINGLE_BATCH_SIZE = 1024

# Odd multipliers derived from the golden ratio, used for hash bit mixing.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH scheme matching documents whose shingle Jaccard similarity reaches ``threshold``.

    A pair exactly at the threshold shares no band with probability at most ``miss_probability``.
    A pair is pruned only when its posterior match probability falls below the same bound.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-7
    batch_size: int = 32
    seed: int = 0

    def __post_init__(self):
        in_range = 0 < self.threshold <= 1 and 0 < self.miss_probability < 1
        if not in_range or self.shingle_words < 1 or self._bands_for(1) > _MAX_BANDS:
            raise ValueError(f"no banding of at most {_MAX_BANDS} bands meets {self}")

    @cached_property
    def band_rows(self) -> int:
        """The largest band size that satisfies ``miss_probability``, minimizing false positives."""
        band_sizes = range(1, _MAX_BAND_ROWS + 1)
        return max(
            n_rows for n_rows in band_sizes if self._bands_for(n_rows) <= _MAX_BANDS
        )

    @cached_property
    def bands(self) -> int:
        return self._bands_for(self.band_rows)

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text.

        Words are split on ASCII whitespace. Non-empty text with too few words yields one shingle.
        """
        words = text.encode().lower().split()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return hashes
        size = min(self.shingle_words, len(words))
        shingles = np.zeros(len(words) - size + 1, np.uint64)
        for offset in range(size):
            shingles = (shingles ^ hashes[offset : offset + len(shingles)]) * _MIX_64
            shingles ^= shingles >> np.uint64(29)
        shingles.sort()
        return shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return a signature of one byte per MinHash value. Collisions can only delay pruning."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = (
                values[start : start + _SHINGLE_BATCH_SIZE, None] * self._multipliers
            )
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return ((min_hashes * _MIX_32) >> np.uint32(24)).astype(np.uint8).tobytes()

    def survivors(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune candidate row indices against row ``query`` and return the rest, best first."""
        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.checkpoints:
            if not len(candidates):
                break
            matches += (
                signatures[candidates, start:end] == signatures[query, start:end]
            ).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
            start = end
        return candidates[np.argsort(-matches, kind="stable")]

    def is_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two ``shingles`` results against the threshold."""
        n_shared = len(np.intersect1d(left, right, assume_unique=True))
        return (
            n_shared > 0
            and n_shared / (len(left) + len(right) - n_shared) >= self.threshold
        )

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """Pruning checkpoints as (signature positions compared, minimum matches) pairs."""
        length = self.bands * self.band_rows
        batch_ends = [*range(self.batch_size, length, self.batch_size), length]
        return [(end, self._matches_needed(end)) for end in batch_ends]

    def _matches_needed(self, n_compared: int) -> int:
        # Under a uniform prior, the posterior probability that similarity >= t after m matches
        # in n positions equals the binomial CDF at m for n + 1 trials with success probability t.
        trials, t = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
            for m in range(n_compared)
        )
        return sum(posterior < self.miss_probability for posterior in accumulate(pmf))

    def _bands_for(self, n_rows: int) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-(self.threshold**n_rows))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        hash_indices = range(self.bands * self.band_rows)
        multipliers = [
            xxhash.xxh32_intdigest(str(i).encode(), self.seed) | 1 for i in hash_indices
        ]
        return np.array(multipliers, np.uint32)
