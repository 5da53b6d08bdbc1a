"""Split a text into passages and encode each as a fixed-length feature vector."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from tallyhouse.llm.arrays import hash_ngrams, hash_words

MAX_PASSAGE_WORDS = 48
WORD_BUCKETS = 64
MAX_WORD_LENGTH = 16

# ASCII character classes. Two more classes cover the remaining ASCII bytes (symbols) and all non-ASCII bytes.
CHAR_CLASSES = (
    " \t",
    "\n\r\v\f",
    ascii_lowercase,
    ascii_uppercase,
    digits,
    ".?",
    "!",
    ",;:'\"()-",
)
NUM_CHAR_CLASSES = len(CHAR_CLASSES) + 2
CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (k for k, chars in enumerate(CHAR_CLASSES) if chr(b) in chars),
            NUM_CHAR_CLASSES - 2 + (b > 127),
        )
        for b in range(256)
    ],
    np.uint8,
)
LAST_WHITESPACE_CLASS = 1

NUM_FEATURES = NUM_CHAR_CLASSES * NUM_CHAR_CLASSES + MAX_WORD_LENGTH + WORD_BUCKETS + 5


def encode_passages(text: bytes) -> np.ndarray:
    """Split the text evenly into passages of at most ``MAX_PASSAGE_WORDS`` words and return a feature row for each.

    A row holds the relative frequencies of character-class bigrams, word lengths and hashed words, four repetition
    metrics, and the passage length. A text without words yields a single row of zeros.
    """
    words = text.lower().split()
    if not words:
        return np.zeros((1, NUM_FEATURES), np.float32)
    num_passages = -(-len(words) // MAX_PASSAGE_WORDS)
    passage_ids = np.arange(len(words)) * num_passages // len(words)
    sizes = np.bincount(passage_ids)

    classes = CHAR_CLASS_BY_BYTE[np.frombuffer(b"\n" + text + b"\n", np.uint8)]
    in_word = classes > LAST_WHITESPACE_CLASS
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    boundaries = np.concatenate(
        [[0], starts[np.cumsum(sizes)[:-1]], [len(classes) - 1]]
    )
    bigram_passage_ids = np.repeat(
        np.arange(num_passages), boundaries[1:] - boundaries[:-1]
    )

    hashes = hash_words(words)
    duplicate_indices = (
        np.flatnonzero(hashes[1:] == hashes[:-1]),
        _find_duplicate_indices(hashes + passage_ids.astype(np.uint64)),
        _find_duplicate_indices(hashes),
        _find_duplicate_indices(hash_ngrams(hashes, 3)),
    )
    word_counts = (
        _histograms(
            passage_ids,
            np.minimum(ends - starts, MAX_WORD_LENGTH) - 1,
            num_passages,
            MAX_WORD_LENGTH,
        ),
        _histograms(
            passage_ids,
            (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64),
            num_passages,
            WORD_BUCKETS,
        ),
        np.array(
            [
                np.bincount(passage_ids[indices], minlength=num_passages)
                for indices in duplicate_indices
            ]
        ).T,
    )
    bigram_counts = _histograms(
        bigram_passage_ids,
        classes[:-1] * NUM_CHAR_CLASSES + classes[1:],
        num_passages,
        NUM_CHAR_CLASSES * NUM_CHAR_CLASSES,
    )
    sizes = sizes[:, None]
    features = (
        bigram_counts / bigram_counts.sum(axis=1, keepdims=True),
        np.concatenate(word_counts, 1) / sizes,
        sizes / MAX_PASSAGE_WORDS,
    )
    return np.sqrt(np.concatenate(features, 1), dtype=np.float32)


def _histograms(
    row_ids: np.ndarray, values: np.ndarray, num_rows: int, width: int
) -> np.ndarray:
    return np.bincount(row_ids * width + values, minlength=num_rows * width).reshape(
        num_rows, width
    )


def _find_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that also occur earlier in the array."""
    order = np.argsort(values, kind="stable")
    return order[1:][values[order[1:]] == values[order[:-1]]]
