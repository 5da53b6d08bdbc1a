"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from tallyhouse.llm import prefix_forest, queries
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.neighbours import (
    ForestSearchConfig,
    find_approximate_neighbours,
    find_exact_neighbours,
    compute_recall,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df

SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(points, query_ids):
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(points.astype(float) - points[query_id]).sum(axis=1)
        )
        nearest = sorted(
            (distance, vec_id)
            for vec_id, distance in enumerate(distances)
            if vec_id != query_id
        )[:10]
        yield from (
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


def test_query_recall_is_at_least_90_percent(spark, datasets):
    vectors = read_corpus(spark, datasets["sf0.1"], "embeddings")
    exact = find_exact_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    assert (
        compute_recall(queries.nearest_embeddings(spark, datasets["sf0.1"]), exact)
        >= 0.9
    )


def test_sharding_and_query_batching_preserve_recall_with_many_identical_vectors(spark):
    rng = np.random.default_rng(0)
    points = (rng.normal(size=(900, 12)) * rng.lognormal(size=(900, 1)) + 2).astype(
        np.float32
    )
    points[::3] = points[0]
    vectors = with_conflicting_columns(
        make_df(spark, SCHEMA, enumerate(points.tolist()))
    )
    query_df = vectors.where("vec_id < 320")
    expected = to_multiset(brute_force_neighbours(points, range(320)))
    assert (
        to_multiset(find_exact_neighbours(vectors, query_df, shard_rows=300))
        == expected
    )
    actual = to_multiset(
        find_approximate_neighbours(
            vectors, query_df, search=ForestSearchConfig(shard_rows=300)
        )
    )
    pairs, true_pairs = (
        {(query_id, vec_id, distance) for query_id, _, vec_id, distance in rows}
        for rows in (actual, expected)
    )
    assert actual.total() == 3200 and len(pairs & true_pairs) >= 0.95 * 3200


def test_later_shard_batches_preserve_closer_neighbours_and_ties(spark):
    points = np.random.default_rng(3).integers(1, 6, size=(800, 4)).astype(np.float32)
    vectors = make_df(spark, SCHEMA, enumerate(points.tolist()))
    query_df = vectors.where("vec_id < 100")
    expected = to_multiset(brute_force_neighbours(points, range(100)))
    assert (
        to_multiset(find_exact_neighbours(vectors, query_df, shard_rows=40)) == expected
    )
    assert (
        to_multiset(
            find_approximate_neighbours(
                vectors, query_df, search=ForestSearchConfig(recall=1, shard_rows=40)
            )
        )
        == expected
    )


def test_meets_target_recall_across_three_shard_batches(spark):
    points = np.random.default_rng(4).normal(size=(7000, 16)).astype(np.float32)
    vectors = make_df(spark, SCHEMA, enumerate(points.tolist()))
    actual = find_approximate_neighbours(
        vectors, vectors.where("vec_id < 60"), search=ForestSearchConfig(shard_rows=100)
    )
    expected = brute_force_neighbours(points, range(60))
    pairs, true_pairs = (
        {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
        for rows in (to_multiset(actual), expected)
    )
    assert len(pairs) == 600 and len(pairs & true_pairs) >= 0.95 * 600


@pytest.fixture
def looked_at(monkeypatch):
    """Record the number of candidate rows scanned at each search level."""
    counts = []
    original_prefilter = prefix_forest.PrefixForest._maybe_within

    def spy_prefilter(forest, rows, *query_args):
        counts.append(len(rows))
        return original_prefilter(forest, rows, *query_args)

    monkeypatch.setattr(prefix_forest.PrefixForest, "_maybe_within", spy_prefilter)
    return counts


@pytest.mark.parametrize("offset", [0, 50])
def test_search_on_clustered_vectors_scans_few_candidates_regardless_of_offset(
    looked_at, offset
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(400, 32)).repeat(25, axis=0)
        + 0.1 * rng.normal(size=(10_000, 32))
        + offset
    )
    forest = prefix_forest.PrefixForest(np.arange(10_000), points, trees=32, seed=0)
    actual = {
        (query_id, vec_id)
        for query_id in range(0, 10_000, 500)
        for vec_id in forest.nearest(query_id, points[query_id], 10, 0.95)[0]
    }
    assert (
        len(
            actual
            & {
                (query_id, vec_id)
                for query_id, _, vec_id, _ in brute_force_neighbours(
                    points, range(0, 10_000, 500)
                )
            }
        )
        >= 185
    )
    assert sum(looked_at) < 20 * 100


def test_radius_prunes_search_and_returns_nothing_without_closer_vectors(looked_at):
    query, *points = np.random.default_rng(5).normal(size=(5001, 32))
    forest = prefix_forest.PrefixForest(
        np.arange(5000), np.array(points), trees=64, seed=0
    )
    _, distances = forest.nearest(-1, query, 10, 0.95)
    baseline_scanned = sum(looked_at)
    ids, _ = forest.nearest(-1, query, 10, 0.95, radius=0.7 * distances[0])
    assert len(ids) == 0 and sum(looked_at) - baseline_scanned < baseline_scanned / 2


def test_distinguishes_distances_too_close_for_float32():
    rng = np.random.default_rng(2)
    points = 1000 * rng.normal(size=(5, 24)).repeat(100, axis=0) + 1e-6 * rng.normal(
        size=(500, 24)
    )
    points += rng.normal(size=(500, 24)) * (np.arange(500) % 50 == 0)[:, None] * 300
    forest = prefix_forest.PrefixForest(np.arange(500), points, trees=4, seed=0)
    actual = [
        vec_id
        for query_id in range(0, 500, 25)
        for vec_id in forest.nearest(query_id, points[query_id], 10, recall=1)[0]
    ]
    assert actual == [
        vec_id for _, _, vec_id, _ in brute_force_neighbours(points, range(0, 500, 25))
    ]


@pytest.mark.filterwarnings("error")
def test_vector_at_centroid_works_as_query_and_neighbour():
    points = np.array([[x, y] for x in range(1, 6) for y in range(1, 6)], np.float32)
    forest = prefix_forest.PrefixForest(np.arange(25), points, trees=64, seed=0)
    centre_and_adjacent_ids = [12, 7, 11, 13, 17]
    actual = [
        vec_id
        for query_id in centre_and_adjacent_ids
        for vec_id in forest.nearest(query_id, points[query_id], 10, 0.95)[0]
    ]
    assert actual == [
        vec_id
        for _, _, vec_id, _ in brute_force_neighbours(points, centre_and_adjacent_ids)
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        *[(2, [2, 1])] * 2,
        (4, [1, 5]),
        (4, [1, 4]),
        (5, [1, 1, 1]),
        (None, [1, 1]),
    ]
    vectors = make_df(spark, SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    actual = find_approximate_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id > 4")
    )
    assert to_multiset(actual) == to_multiset(
        [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, 3.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    actual = find_approximate_neighbours(
        make_df(spark, SCHEMA, rows), make_df(spark, SCHEMA, rows)
    )
    assert actual.collect() == [] and compute_recall(actual, actual) == 1
