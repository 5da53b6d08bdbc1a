"""Tests for Order MinHash: parity with a reference implementation and sensitivity to text changes."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.order_minhash import (
    CHARACTER_PATTERN,
    HASH_MASK,
    OrderMinHash,
    signature_to_hex,
    signature_similarity,
)
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, make_df


def compute_similarities(spark, hasher, pairs):
    signatures_df = make_df(spark, "a string, b string", pairs).select(
        *(hasher.signature(column).alias(column) for column in "ab")
    )
    return [
        row[0] for row in signatures_df.select(signature_similarity("a", "b")).collect()
    ]


def test_similarity_matches_reference_implementation(spark):
    hasher = OrderMinHash(
        kmer_length=2, tuple_length=3, coordinates=16, symbol=CHARACTER_PATTERN
    )
    rng = Random(7)
    kmers_df = make_df(
        spark,
        "a string, b string, n int",
        [(a, b, n) for a in "xyz" for b in "xyz" for n in range(40)],
    )
    hashed_rows = kmers_df.select(
        "*", F.xxhash64(F.xxhash64("a", "b").bitwiseAND(HASH_MASK), "n")
    ).collect()
    ranks = {(a + b, n): value + (1 << 63) for a, b, n, value in hashed_rows}

    def reference_signature(text):
        occurrences, kmers = Counter(), []
        for kmer in map("".join, zip(text, text[1:])):
            kmers.append((kmer, occurrences[kmer]))
            occurrences[kmer] += 1
        min_kmers = (
            sorted(
                kmers, key=lambda kmer: (ranks[kmer] - (coordinate << 60)) % (1 << 64)
            )[:3]
            for coordinate in range(16)
        )
        return [sorted(selected, key=kmers.index) for selected in min_kmers]

    pairs = [
        (text, text[offset:] + text[:offset])
        for offset in range(40)
        if (text := "".join(rng.choices("xyz", k=40)))
    ]
    expected = [
        np.mean(
            [
                left == right
                for left, right in zip(reference_signature(a), reference_signature(b))
            ]
        )
        for a, b in pairs
    ]
    assert (
        compute_similarities(spark, hasher, pairs) == expected
        and len(set(expected)) > 5
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = prose("text", 2000)
    pairs = [
        (text, replace_random_words(text, num_edits, 0))
        for num_edits in (0, 40, 200, 600, 2000)
    ]
    halves_swapped = text[len(text) // 2 :] + text[: len(text) // 2]
    lines_reversed = "\n".join(text.split("\n")[::-1])
    pairs += [
        (text, variant)
        for variant in (halves_swapped, f"{text} {text}", lines_reversed)
    ]
    *edit_scores, swap_score, repeat_score, reversal_score = compute_similarities(
        spark, OrderMinHash(coordinates=256), pairs
    )
    assert (
        edit_scores == sorted(set(edit_scores), reverse=True)
        and edit_scores[0] == 1
        and edit_scores[-1] == 0
    )
    assert [swap_score, repeat_score, reversal_score] == pytest.approx(
        [1 / 2, 1 / 4, 0], abs=0.1
    )


def test_edge_case_fingerprints_are_valid_and_match_only_for_equal_word_sequences(
    spark,
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    fingerprints = [
        row[0]
        for row in docs.select(signature_to_hex(OrderMinHash().signature())).collect()
    ]
    assert all(
        re.fullmatch("[0-9a-f]{512}", fingerprint) for fingerprint in fingerprints
    )
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        4,
        9,
    ]
    assert documents(spark, []).select(OrderMinHash().signature()).collect() == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, datasets):
    plan = get_executed_plan(queries.document_fingerprints(spark, datasets["sf0.001"]))
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
