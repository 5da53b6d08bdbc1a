"""Byte-level BPE encoding and decoding using a rank file. Neither operation requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.llm.arrays import concat_ranges
from tallyhouse.llm.broadcasts import broadcast_helper
from tallyhouse.llm.columns import null_to_empty
from tallyhouse.llm.merge_trees import (
    NO_TOKEN,
    PairRanks,
    merge_pieces_batched,
    merge_piece,
)
from tallyhouse.runtime.files import Folder

# Pre-tokenisation pattern of the public 50k vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Minimum pieces per length bucket for a vectorised merge. Below this, a loop is faster and gives the same ids.
FEWEST_IN_STEP = 16

# Flush buffered pieces at this count to bound task memory regardless of the Arrow batch size.
PIECES_PER_BATCH = 250_000


class Vocabulary:
    """BPE encoder and decoder for Arrow batches. Pieces are deduplicated before merging."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise UsageError("a byte-level vocabulary must rank all 256 single bytes")
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise UsageError("the split pattern must not have capturing groups")
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_id.get, range(max(token_by_id) + 1)), pa.binary()
        )
        self._ranks = dict(ranks)
        self._pairs = PairRanks(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = []
        pending_pieces = []
        piece_counts = [0]
        for pieces in map(self._splitter.findall, texts.to_pylist()):
            pending_pieces += pieces
            piece_counts.append(len(pieces))
            if len(pending_pieces) >= PIECES_PER_BATCH:
                encoded_chunks.append(self._ids_of_each(pending_pieces))
                pending_pieces = []
        ids = pa.concat_arrays([*encoded_chunks, self._ids_of_each(pending_pieces)])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum(piece_counts)), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _ids_of_each(self, pieces: list[str]) -> pa.Array:
        dict_encoded = pa.array(pieces, pa.binary()).dictionary_encode()
        return self._merged(dict_encoded.dictionary).take(dict_encoded.indices)

    def _merged(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids: look up exact vocabulary matches and merge the rest in length buckets."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._byte_ids[np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)]
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(NO_TOKEN).to_numpy()
        exact_matches = np.flatnonzero((vocab_ids != NO_TOKEN) & (lengths > 0))
        ids[concat_ranges(offsets[exact_matches], offsets[exact_matches + 1])] = (
            NO_TOKEN
        )
        ids[offsets[exact_matches]] = vocab_ids[exact_matches]

        padded_widths = np.where(vocab_ids == NO_TOKEN, 1 << np.frexp(lengths)[1], 0)
        for width in np.unique(padded_widths[padded_widths > 2]).tolist():
            bucket = np.flatnonzero(padded_widths == width)
            padded_ids = np.full((len(bucket), width), NO_TOKEN)
            mask = np.arange(width) < lengths[bucket, None]
            positions = concat_ranges(offsets[bucket], offsets[bucket + 1])
            if len(bucket) >= FEWEST_IN_STEP:
                padded_ids[mask] = ids[positions]
                padded_ids = merge_pieces_batched(padded_ids, self._pairs)
            else:
                for row, piece in zip(padded_ids, pieces.take(bucket).to_pylist()):
                    merged_ids = merge_piece(piece, self._ranks)
                    row[: len(merged_ids)] = merged_ids
            ids[positions] = padded_ids[mask]
        token_positions = np.flatnonzero(ids != NO_TOKEN)
        return pa.ListArray.from_arrays(
            token_positions.searchsorted(offsets).astype(np.int32),
            ids[token_positions].astype(np.int32),
        )


class BytePairCodec:
    """BPE column functions. The vocabulary is broadcast because its size is independent of the data.

    The functions are row-wise, so they preserve duplicate rows and other columns, and accept empty DataFrames.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        self._vocabulary = broadcast_helper(spark, Vocabulary(ranks, pattern))

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a rank file (one base64 token and rank per line) from a driver-local path or Spark-accessible URI."""
        folder, _, filename = path.rpartition("/")
        content = (
            Folder(spark, folder).read_text(filename)
            if ":/" in path
            else Path(path).read_text()
        )
        entries = (line.split(" ") for line in content.splitlines() if line)
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in entries},
            pattern,
        )

    def encode(self, text: Column | str = "text") -> Column:
        """Encode text as token ids, without truncation or special tokens.

        Null or empty text returns an empty array. Invalid UTF-8 is replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        def encode_texts(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it in every expression that uses the ids.
        return F.arrow_udf(encode_texts, "array<int>").asNondeterministic()(
            F.make_valid_utf8(null_to_empty(text))
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, which may end mid-character. Return null for a null array or an unknown id."""
        vocabulary = self._vocabulary

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return F.arrow_udf(decode_ids, "binary")(ids)
