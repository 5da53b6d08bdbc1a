"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

The lowest-ranked adjacent pair is merged, leftmost first, until no pair has a rank. Each active token's leaf packs
(rank of its pair with the next token, position) into one integer, so the root is the leftmost minimum. A merge updates
three leaves, those of the removed token and its active neighbours, so a piece of n bytes takes O(n log n).
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping

import numpy as np

POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = 1 << 62
NO_TOKEN = -1


def merge_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids."""
    size = len(piece)
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))

    def encode_leaf(start: int) -> int:
        middle = next_pos[start]
        rank = ranks.get(piece[start : next_pos[middle]]) if middle < size else None
        return NO_PAIR if rank is None else rank << POSITION_BITS | start

    def set_leaf(position: int, value: int) -> None:
        node = size + position
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node >>= 1

    tree = [NO_PAIR] * size + [encode_leaf(start) for start in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != NO_PAIR:
        start = tree[1] & POSITION_MASK
        removed = next_pos[start]
        next_pos[start] = next_pos[removed]
        prev_pos[next_pos[start]] = start
        set_leaf(removed, NO_PAIR)
        if start:
            set_leaf(prev_pos[start], encode_leaf(prev_pos[start]))
        set_leaf(start, encode_leaf(start))

    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return token_ids


class PairRanks:
    """Vectorised lookup from a pair of token ids to the rank of their merged token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = sorted(
            (ranks[token[:split]] << POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._keys, self._ranks = np.array([*pairs, (NO_PAIR, 0)]).T.copy()

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        keys = left << POSITION_BITS | right
        indices = self._keys.searchsorted(keys)
        return np.where(
            self._keys[indices] == keys,
            self._ranks[indices] << POSITION_BITS | positions,
            NO_PAIR,
        )


def merge_pieces_batched(pieces: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply ``merge_piece`` to a batch of pieces, with one tree per piece and one merge per piece in each round.

    Each row holds a piece's single-byte token ids, padded with at least one ``NO_TOKEN`` to a power-of-two width.
    In the result, positions removed by a merge also hold ``NO_TOKEN``.
    """
    num_pieces, width = pieces.shape
    tokens = np.append(pieces, NO_TOKEN)
    positions = np.arange(num_pieces * width)
    next_pos, prev_pos = positions + 1, positions - 1
    trees = np.full((num_pieces, 2 * width), NO_PAIR)
    trees[:, width:] = pair_ranks.leaves(tokens[:-1], tokens[1:], positions).reshape(
        num_pieces, width
    )
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

    nodes = trees.ravel()
    roots = np.arange(num_pieces) * 2 * width + 1
    while (roots := roots[nodes[roots] != NO_PAIR]).size:
        best_pairs = nodes[roots]
        start = best_pairs & POSITION_MASK
        before, removed = prev_pos[start], next_pos[start]
        after = next_pos[removed]
        tokens[start], tokens[removed] = best_pairs >> POSITION_BITS, NO_TOKEN
        next_pos[start], prev_pos[after] = after, start

        active = np.stack([np.where(start % width, before, start), start])
        tree_offsets = roots - 1
        leaves = width + np.concatenate([active, [removed]]) % width
        nodes[tree_offsets + leaves[:2]] = pair_ranks.leaves(
            tokens[active], tokens[next_pos[active]], active
        )
        nodes[tree_offsets + leaves[2]] = NO_PAIR
        for level in range(1, width.bit_length()):
            parents = leaves >> level
            children = tree_offsets + 2 * parents
            nodes[tree_offsets + parents] = np.minimum(
                nodes[children], nodes[children + 1]
            )
    return tokens[:-1].reshape(num_pieces, width)
