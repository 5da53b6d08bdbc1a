"""Word shingling, circulant MinHash signatures and exact Jaccard predicates for a text or a batch of texts.

A text's shingle set holds its distinct n-grams of ``width`` words, after lowercasing A-Z and splitting on ASCII
whitespace. A text with fewer words yields a single shingle of all its words, and one with none yields the empty set.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import count

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import concat_ranges, hash_ngrams, hash_words
from tallyhouse.llm.group_links import LinkPredicate

UNIVERSE_BITS = 20
SIGNATURE_LENGTH = 256
SHINGLES_PER_BATCH = 512


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022): coordinate k is the minimum ``pi[(sigma[x] + k) mod D]`` over a set's elements.

    The first permutation removes any structure in the input. The second is shifted by one position per coordinate,
    so a shingle's values for all coordinates form one contiguous window of it. Each coordinate keeps its low byte.
    """

    def __init__(self, width: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.width = width
        self.sigma = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        pi = rng.permutation(1 << UNIVERSE_BITS).astype(np.int32)
        self.wrapped_pi = np.concatenate([pi, pi[: SIGNATURE_LENGTH - 1]])

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return the size, 128-bit digest and signature of a text's shingle set, or ``(0, None, None)`` if empty."""
        hashes = hash_shingles(text, self.width)
        if not len(hashes):
            return 0, None, None
        signature = self.signature(hashes >> np.uint64(64 - UNIVERSE_BITS))
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            signature.astype(np.uint8).tobytes(),
        )

    def signature(self, elements: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self.wrapped_pi, SIGNATURE_LENGTH)
        offsets = self.sigma[elements]
        min_hashes = windows[offsets[0]]
        for start in range(0, len(offsets), SHINGLES_PER_BATCH):
            min_hashes = np.minimum(
                min_hashes,
                windows[offsets[start : start + SHINGLES_PER_BATCH]].min(axis=0),
            )
        return min_hashes


def agreement_test(signatures: Sequence[bytes], least: int) -> LinkPredicate:
    """Build a predicate that links signatures matching in ``least`` or more coordinates."""
    matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(
        len(signatures), SIGNATURE_LENGTH
    )
    return (
        lambda row, others: np.bitwise_count(
            (matrix[others] == matrix[row]).view(np.uint64)
        ).sum(axis=1)
        >= least
    )


def jaccard_test(
    texts: Sequence[bytes], width: int, threshold: Fraction
) -> LinkPredicate:
    """Build a predicate that links texts whose exact Jaccard similarity (on words, not hashes) meets the threshold.

    Each set is stored as a delta against the shingles found in a majority of ``texts``. This preserves every pairwise
    symmetric difference and leaves very little to compare for near duplicates.
    """
    shingle_ids: dict[tuple, int] = defaultdict(count().__next__)
    sets = [
        np.fromiter(
            map(shingle_ids.__getitem__, build_shingle_set(text, width)), np.int32
        )
        for text in texts
    ]
    is_majority = np.bincount(
        np.concatenate(sets), minlength=len(shingle_ids)
    ) * 2 > len(sets)
    majority_ids = np.flatnonzero(is_majority)
    deltas = [np.setxor1d(ids, majority_ids, assume_unique=True) for ids in sets]
    sizes = np.array([len(ids) for ids in sets])
    delta_sizes = np.array([len(delta) for delta in deltas])

    shingles = np.concatenate(deltas)
    postings = np.repeat(np.arange(len(sets)), delta_sizes)[np.argsort(shingles)]
    offsets = np.concatenate(
        [[0], np.cumsum(np.bincount(shingles, minlength=len(is_majority)))]
    )

    def meets_threshold(row: int, others: np.ndarray) -> np.ndarray:
        delta = deltas[row]
        overlap = np.bincount(
            postings[concat_ranges(offsets[delta], offsets[delta + 1])],
            minlength=len(sizes),
        )[others]
        num_diff = delta_sizes[row] + delta_sizes[others] - 2 * overlap
        num_shared = (sizes[row] + sizes[others] - num_diff) // 2
        return (num_shared > 0) & (
            num_shared * threshold.denominator
            >= (num_shared + num_diff) * threshold.numerator
        )

    return meets_threshold


def build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return a text's shingle set as distinct 64-bit hashes in ascending order."""
    words = text.lower().split()
    hashes = np.sort(hash_ngrams(hash_words(words), min(width, len(words))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
