"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), as native Spark expressions.

Each k-mer is tagged with its occurrence number so that repeats count. Each coordinate selects the k-mers with the
smallest hashes, restores their text order, and hashes that tuple. Two texts match in a coordinate only if they share
those k-mers *and* their order, so reordering passages lowers the similarity, just as it raises the edit distance.

The coordinates' hash functions are rotations of one hash, so a text is sorted twice in total, not once per coordinate.
Each k-mer is packed into one integer: a hash in the upper 32 bits and its position in the lower 32.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.llm.columns import WORD_PATTERN, count_below, let, extract_matches

CHARACTER_PATTERN = "(?s)."
POSITION_MASK = (1 << 32) - 1
HASH_MASK = ~POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Builds Order MinHash signatures from k-mers of ``kmer_length`` consecutive matches of ``symbol``.

    Symbols are words by default; use ``CHARACTER_PATTERN`` for characters. The methods build column expressions, so
    duplicate rows, other columns and empty tables pass through unchanged.
    """

    kmer_length: int = 2
    tuple_length: int = 2
    coordinates: int = 64
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.kmer_length, self.tuple_length, self.coordinates) < 1:
            raise UsageError("k-mers, tuples and signatures need at least one element")

    def signature(self, text: Column | str = "text") -> Column:
        """Compute one integer per coordinate over the whole text in O(n log n). Equal texts have equal signatures.

        A text shorter than a k-mer is treated as one k-mer, as are null and empty texts, which share a signature.
        Hash ties between k-mers are broken by text order.
        """
        kmers = let(extract_matches(text, self.symbol), self._sorted_kmers)
        return let(let(kmers, self._ranked_occurrences), self._tuple_hashes)

    def _sorted_kmers(self, symbols: Column) -> Column:
        def encode_kmer(position: Column) -> Column:
            kmer_hash = F.xxhash64(
                *(
                    F.get(symbols, position + offset)
                    for offset in range(self.kmer_length)
                )
            )
            return kmer_hash.bitwiseAND(HASH_MASK).bitwiseOR(position.cast("bigint"))

        positions = F.sequence(
            F.lit(0), F.greatest(F.size(symbols) - self.kmer_length, F.lit(0))
        )
        return F.sort_array(F.transform(positions, encode_kmer))

    @staticmethod
    def _ranked_occurrences(kmers: Column) -> Column:
        """Rehash each k-mer with its occurrence number (its offset within a run of equal k-mers), then sort."""

        def hash_occurrence(kmer: Column, index: Column) -> Column:
            kmer_hash = kmer.bitwiseAND(HASH_MASK)
            occurrence = F.when(
                F.get(kmers, index - 1) >= kmer_hash,
                index - count_below(kmers, kmer_hash),
            ).otherwise(0)
            return (
                F.xxhash64(kmer_hash, occurrence)
                .bitwiseAND(HASH_MASK)
                .bitwiseOR(kmer.bitwiseAND(POSITION_MASK))
            )

        return F.sort_array(F.transform(kmers, hash_occurrence))

    def _tuple_hashes(self, ranked: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = [
                F.get(ranked, (start + offset) % F.size(ranked))
                for offset in range(self.tuple_length)
            ]
            position_first = [
                F.shiftleft(kmer, 32).bitwiseOR(F.shiftrightunsigned(kmer, 32))
                for kmer in min_kmers
            ]
            return F.hash(
                F.transform(
                    F.sort_array(F.array(*position_first)),
                    lambda kmer: F.shiftleft(kmer, 32),
                )
            )

        rotations = [
            (i << 64) // self.coordinates - (1 << 63) for i in range(self.coordinates)
        ]
        return F.transform(
            F.lit(rotations),
            lambda rotation: let(count_below(ranked, rotation), hash_tuple),
        )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of coordinates in which two signatures match, from 0 to 1."""
    matches = F.zip_with(left, right, lambda a, b: a == b)
    return F.size(F.array_remove(matches, False)) / F.size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as eight hexadecimal digits per coordinate."""
    return F.lower(
        F.array_join(
            F.transform(
                signature, lambda n: F.lpad(F.hex(n.bitwiseAND(POSITION_MASK)), 8, "0")
            ),
            "",
        )
    )
