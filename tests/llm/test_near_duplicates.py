"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.errors import UsageError
from tallyhouse.llm import near_duplicates, queries, sql
from tallyhouse.llm.group_links import spanning_links
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
)
from tallyhouse.llm.rare_shingles import by_rare_shingles
from tallyhouse.llm.shingles import (
    SIGNATURE_LENGTH,
    UNIVERSE_BITS,
    CirculantMinHash,
    jaccard_test,
)
from tallyhouse.runtime.scratch import Workspace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.samples import query_corpus
from tests.support import to_multiset, make_df


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_components(rows, width, threshold_pct):
    shingle_sets, roots = {doc_id: shingles(text, width) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold_pct * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Build rows with copies above and below the threshold, a chain of small edits, exact duplicates and boilerplate."""
    original = prose("original", 200)
    passage = prose("passage", 80)
    chain = [prose("chain", 200)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], 3, step))
    texts = [
        *(replace_random_words(original, n % 9, n) for n in range(120)),
        *chain,
        *(f"{passage} {prose(n, 3 + n)}" for n in range(40)),
        *(prose(n % 20, 50).upper() if n % 2 else prose(n % 21, 50) for n in range(60)),
        *EDGE_CASE_TEXTS * 2,
        replace_random_words(EDGE_CASE_TEXTS[-1], 300, "long"),
    ]
    return list(zip(Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("likeness", "percent"),
    [
        (SimilarityConfig(3, 0.85), 85),
        (SimilarityConfig(5, 0.8, block_documents=16, block_text_bytes=20_000), 80),
    ],
    ids=["whole groups", "groups cut into blocks"],
)
def test_components_match_brute_force(spark, likeness, percent):
    rows = make_near_duplicate_corpus()
    actual = find_near_duplicate_components(
        with_conflicting_columns(documents(spark, rows)), likeness
    )
    assert to_multiset(actual) == to_multiset(
        reference_components(rows, likeness.width, percent)
    )


def test_regrouping_templated_pages_preserves_components(spark, monkeypatch):
    template = prose("template", 150)
    regroup_counts = []
    texts = [f"{template} {prose(n, 10 + n % 40)}" for n in range(300)]
    rows = list(
        enumerate(
            [*texts, *(replace_random_words(text, 1, 0) for text in texts[20::25])]
        )
    )

    def spy_by_rare_shingles(*args):
        groups = by_rare_shingles(*args)
        regroup_counts.append((args[0].count(), groups.select("id").distinct().count()))
        return groups

    monkeypatch.setattr(
        "tallyhouse.llm.near_duplicates.by_rare_shingles", spy_by_rare_shingles
    )
    config = SimilarityConfig(3, 0.85, block_documents=4, block_text_bytes=9000)
    assert to_multiset(
        find_near_duplicate_components(documents(spark, rows), config)
    ) == to_multiset(reference_components(rows, 3, 85))
    assert len(regroup_counts) == 2 and all(
        output_count < input_count / 2 for input_count, output_count in regroup_counts
    )


def test_every_similar_pair_shares_a_rare_shingle_group(spark):
    rng = Random(2)
    word_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(300)]
    texts = make_df(
        spark,
        "id bigint, payload binary",
        [(n, " ".join(map(str, words))) for n, words in enumerate(word_sets)],
    )
    with Workspace(spark) as workspace:
        members = by_rare_shingles(texts, 1, Fraction(3, 4), workspace).collect()
    groups = [{group for group, member in members if member == n} for n in range(300)]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if len(word_sets[a] & word_sets[b]) >= 3 * len(word_sets[a] ^ word_sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )


def test_query_matches_reference_sql(spark, datasets):
    expected = query_corpus(datasets["sf0.01"], sql.NEAR_DUPLICATE_GROUPS)
    assert to_multiset(
        queries.near_duplicate_groups(spark, datasets["sf0.01"])
    ) == to_multiset(expected)


def test_jaccard_threshold_is_inclusive():
    texts = [" ".join(map(str, range(size))).encode() for size in (20, 17, 16)]
    assert jaccard_test(texts, 1, Fraction(85, 100))(0, np.array([1, 2])).tolist() == [
        True,
        False,
    ]


def test_minhash_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    hasher = CirculantMinHash(1, seed=3)
    universe_size = 1 << UNIVERSE_BITS
    positions = hasher.sigma[np.arange(1500)]
    expected = [
        hasher.wrapped_pi[(positions + shift) % universe_size].min()
        for shift in range(SIGNATURE_LENGTH)
    ]
    assert hasher.signature(np.arange(1500)).tolist() == expected
    assert np.mean(hasher.signature(np.arange(500, 2000)) == expected) == pytest.approx(
        0.5, abs=0.1
    )


def test_large_duplicate_group_needs_about_one_comparison_per_member(spark):
    comparisons = spark.sparkContext.accumulator(0)
    members = spark.range(5000).selectExpr("0L AS grp", "id", "1 AS weight")

    def make_matcher(payloads):
        assert len(payloads) < 200
        return lambda index, candidates: comparisons.add(len(candidates)) or np.ones(
            len(candidates), bool
        )

    with Workspace(spark) as workspace:
        edges = spanning_links(
            members,
            members.selectExpr("id", "X'00' AS payload"),
            make_matcher,
            100,
            workspace,
        ).collect()
    assert (
        len({edge.root for edge in edges}) == 1
        and len({edge.id for edge in edges}) == 5000
    )
    assert comparisons.value < 5500


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = prose("text", 100)
    rows = [
        *make_edge_case_rows(),
        (None, "nobody wrote this text"),
        (21, text),
        (20, replace_random_words(text, 1, 0)),
        (20, "zzz another"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [*enumerate(EDGE_CASE_TEXTS), rows[-2], rows[-4], rows[-4]]
    )


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert find_near_duplicate_components(documents(spark, [])).collect() == []
    with pytest.raises(UsageError):
        SimilarityConfig(threshold=85)


def test_each_text_is_verified_once_despite_duplicate_ids_and_rows(spark, monkeypatch):
    texts = [prose(n, 120) for n in range(300)]
    max_payloads_per_id = []
    original_spanning_links = near_duplicates.spanning_links

    def spy_spanning_links(members, payloads, *args, **kwargs):
        max_payloads_per_id.append(
            payloads.groupBy("id").count().selectExpr("max(count)").first()[0]
        )
        return original_spanning_links(members, payloads, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "spanning_links", spy_spanning_links)
    same_id_rows = [(7, text) for text in texts[:200]]
    duplicate_rows = [(8, texts[200])] * 200
    near_duplicate_rows = [(1000 + n, f"{text} more") for n, text in enumerate(texts)]
    actual = find_near_duplicate_components(
        documents(spark, same_id_rows + duplicate_rows + near_duplicate_rows)
    )
    expected = {7: 7, 8: 8} | {
        1000 + n: 7 if n < 200 else 8 if n == 200 else 1000 + n for n in range(300)
    }
    assert {
        row.doc_id: row.component_id for row in actual.collect()
    } == expected and max_payloads_per_id == [1, 1]
