"""An LSH Forest index (Bawa, Condie and Ganesan, 2005) over one shard of vectors.

Each tree hashes every vector to a string of random-hyperplane bits and stores the hashes in a sorted array, where a
prefix is a contiguous range. A search starts at the longest prefix that any tree shares with the query, then ascends
all trees in lockstep to the next longest. It uses the stopping rule of Aumüller et al. (2019): stop once any vector
closer than the current results would have been found with the target probability. At the roots, it is exhaustive.

The hyperplanes pass through the shard's median. Learned embeddings tend to share a large offset, and would all lie on
one side of a plane through the origin.

Most candidates are too distant to qualify. A single-precision dot product prunes them, with a margin for rounding
error, and only the remaining distances are computed in double precision. Pruning does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyhouse.llm.arrays import concat_ranges

HASH_BITS = 48
ROWS_PER_BATCH = 1024


class PrefixForest:
    """An LSH Forest that stores all trees in one sorted array, keyed by tree index followed by hash bits."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._trees = trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1], trees * HASH_BITS), np.float32
        )
        self._centre = np.median(
            vectors.astype(np.float64), axis=0, overwrite_input=True
        )
        norms, directions = zip(
            *(self._polar(vectors[batch]) for batch in _iter_batch_slices(len(vectors)))
        )
        self._norms = np.concatenate(norms)
        self._directions = np.concatenate(directions)
        self._norm_range = self._norms.min(), self._norms.max()
        keys = np.concatenate([self._hash(batch) for batch in directions]).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = (order // trees).astype(np.int32)

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        k: int,
        recall: float,
        radius: float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and distances of the ``k`` nearest vectors found within ``radius``, excluding ``query_id``."""
        (norm,), (direction,) = self._polar(query[None])
        ids = self._ids[:0]
        distances = np.empty(0)
        collision_prob = self._bit_agreement(norm, radius)
        for depth, rows in self._ascend(direction, unseen=self._ids != query_id):
            if (candidates := self._maybe_within(rows, norm, direction, radius)).size:
                all_distances = np.concatenate(
                    [distances, euclidean_distances(self._vectors[candidates], query)]
                )
                ids, distances = select_nearest(
                    np.concatenate([ids, self._ids[candidates]]),
                    all_distances,
                    k,
                    radius,
                )
                if len(ids) == k:
                    radius = distances[-1]
                    collision_prob = self._bit_agreement(norm, distances[-1])
            if (1 - collision_prob**depth) ** self._trees < 1 - recall:
                break
        return ids, distances

    def _ascend(
        self, direction: np.ndarray, unseen: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield decreasing prefix lengths down to 0, each with the unseen rows that match that prefix in any tree."""
        keys = self._hash(direction[None])[0]
        low = high = self._keys.searchsorted(keys)
        depth = self._longest_prefix(keys, low, high)
        while depth >= 0:
            suffix_mask = np.uint64((1 << (HASH_BITS - depth)) - 1)
            bounds = self._keys.searchsorted(
                keys & ~suffix_mask
            ), self._keys.searchsorted(keys | suffix_mask, "right")
            positions = concat_ranges(
                np.concatenate([bounds[0], high]), np.concatenate([low, bounds[1]])
            )
            low, high = bounds
            unseen_before = unseen.copy()
            unseen.put(self._rows.take(positions), False)
            depth = min(self._longest_prefix(keys, low, high), depth - 1)
            yield depth + 1, np.flatnonzero(unseen != unseen_before)

    def _maybe_within(
        self, rows: np.ndarray, norm: float, direction: np.ndarray, radius: float
    ) -> np.ndarray:
        """Filter out rows that the law of cosines puts beyond ``radius``, even after allowing for rounding error."""
        norms = self._norms.take(rows)
        cosines = np.empty(len(rows), np.float32)
        for batch in _iter_batch_slices(len(rows)):
            cosines[batch] = self._directions.take(rows[batch], axis=0) @ direction
        tolerance = (len(direction) + 4) * float(np.finfo(np.float32).eps)
        return rows[
            ~(
                (norms**2 + norm**2) * (1 - tolerance) - 2 * norm * norms * cosines
                > radius**2
            )
        ]

    def _polar(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's norm and single-precision unit direction, both relative to the centre."""
        norms = euclidean_distances(vectors, self._centre)
        return norms, (
            (vectors - self._centre) / np.where(norms > 0, norms, 1)[:, None]
        ).astype(np.float32)

    def _hash(self, directions: np.ndarray) -> np.ndarray:
        hashes = np.zeros((len(directions), self._trees, 8), np.uint8)
        hashes[:, :, : HASH_BITS // 8] = np.packbits(
            directions @ self._planes > 0
        ).reshape(*hashes.shape[:2], -1)
        return hashes.view("<u8")[:, :, 0] | np.arange(
            self._trees, dtype=np.uint64
        ) << np.uint64(HASH_BITS)

    def _longest_prefix(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the longest prefix length matched outside the ranges. Keys are sorted, so adjacent ones suffice."""
        differences = self._keys.take([low - 1, high], mode="wrap") ^ keys
        return max(HASH_BITS - int(differences.min()).bit_length(), 0)

    def _bit_agreement(self, norm: float, radius: float) -> float:
        """Return the minimum per-bit collision probability within ``radius`` of a query with the given ``norm``."""
        other_norm = np.clip(np.sqrt(max(norm**2 - radius**2, 0.0)), *self._norm_range)
        if norm * other_norm == 0:
            # The centre has no direction, so only an exact duplicate is guaranteed to hash to the same bits.
            return float(radius == 0)
        return (
            1
            - np.arccos(
                np.clip(
                    (norm**2 + other_norm**2 - radius**2) / (2 * norm * other_norm),
                    -1,
                    1,
                )
            )
            / np.pi
        )


def _iter_batch_slices(num_rows: int) -> Iterator[slice]:
    """Yield slices that cover ``num_rows`` rows in batches small enough to fit in the CPU cache."""
    return (
        slice(start, start + ROWS_PER_BATCH)
        for start in range(0, num_rows, ROWS_PER_BATCH)
    )


def euclidean_distances(vectors: np.ndarray, query: np.ndarray | float) -> np.ndarray:
    """Compute the Euclidean distance from each vector to ``query`` in double precision."""
    differences = np.subtract(vectors, query, dtype=np.float64)
    return np.sqrt(np.square(differences, out=differences).sum(axis=1))


def select_nearest(
    ids: np.ndarray, distances: np.ndarray, k: int, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids within ``radius`` and their distances, sorted by distance, then id."""
    ids = ids[distances <= radius]
    distances = distances[distances <= radius]
    limit = k
    while True:
        indices = np.flatnonzero(
            distances
            <= (np.partition(distances, limit)[limit] if limit < len(ids) else np.inf)
        )
        indices = indices[np.lexsort((ids[indices], distances[indices]))]
        indices = indices[np.sort(np.unique(ids[indices], return_index=True)[1])[:k]]
        if len(indices) == k or limit >= len(ids):
            return ids[indices], distances[indices]
        limit *= 4
