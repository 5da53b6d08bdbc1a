"""NumPy helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` consecutive values; none if there are fewer."""
    count = max(len(hashes) - width + 1, 0)
    runs = hashes[:count]
    for offset in range(1, width):
        runs = (runs ^ (runs >> np.uint64(29))) * HASH_MULTIPLIER + hashes[
            offset : offset + count
        ]
    return runs


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """``range(start, stop)`` for each pair of bounds, one after the other."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
