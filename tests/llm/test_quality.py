"""Tests for the quality classifier: gradients, attention and accuracy on held-out labels."""

from zlib import crc32

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.attention import TrainingConfig, fit, forward, compute_gradients
from tallyhouse.llm.passages import NUM_FEATURES, MAX_PASSAGE_WORDS, encode_passages
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.sources.dataset import table_path
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.samples import query_corpus
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id bigint, label int"
SHORT_TRAINING = TrainingConfig(steps=400)


def with_one_bad_passage(key):
    """Build a synthetic document row with ten passages, one of which is corrupted if ``key`` is odd."""
    passages = [prose((key, n), MAX_PASSAGE_WORDS) for n in range(10)]
    if key % 2:
        passages[key % 10] = " ".join(
            f"{word}$$$" for word in passages[key % 10].split()
        )
    return key, " ".join(passages)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*map(with_one_bad_passage, range(10, 310)), *make_edge_case_rows()]
        )
    )
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(10, 310)),
        (0, 0),
        (4, 1),
        (4, 0),
        (5, None),
        (None, 1),
        (999, 1),
    ]
    return QualityClassifier.fit(
        docs, make_df(spark, LABEL_SCHEMA, labels), training=SHORT_TRAINING
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bag_sizes = np.array([1, 4, 2])
    labels = np.array([1, 0, 0.5])
    instances = rng.normal(size=(7, 5))
    initial_weights = fit([], labels[:0], 5, TrainingConfig(hidden=4, attention=3))
    weights = {
        name: rng.normal(size=values.shape) for name, values in initial_weights.items()
    }

    def compute_loss(name, delta):
        scores = forward(
            {**weights, name: weights[name] + delta}, instances, bag_sizes
        ).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_identifies_corrupted_passage_using_only_document_labels(
    spark, classifier
):
    test_docs = documents(spark, map(with_one_bad_passage, range(400, 460)))
    for doc_id, (score, num_passages, key_passage) in test_docs.select(
        "doc_id", classifier.assess()
    ).collect():
        assert num_passages == 10 and (score < 0.5) == doc_id % 2
        assert key_passage == doc_id % 10 or not doc_id % 2


def test_quality_scores_are_accurate_on_held_out_labels(spark, datasets):
    labels = dict(
        query_corpus(datasets["sf0.01"], "SELECT doc_id, quality FROM labels")
    )
    scored_rows = queries.quality_scores(spark, datasets["sf0.01"]).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, datasets, tmp_path):
    data_dir = datasets["sf0.001"]
    (tmp_path / "documents.parquet").symlink_to(table_path(data_dir, "documents"))
    flip_held_out_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    labels_df.selectExpr("doc_id", flip_held_out_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        queries.quality_scores(spark, data_dir)
    )


def test_edge_case_rows_are_scored_without_truncation_and_reloaded_model_matches(
    spark, classifier, tmp_path
):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    classifier.save(spark, str(tmp_path))
    models = classifier, QualityClassifier.load(spark, str(tmp_path))
    results, reloaded_results = zip(
        *docs.select(*(model.assess() for model in models)).collect()
    )
    assert results == reloaded_results and all(0 <= row.score <= 1 for row in results)
    assert results[0] == results[1] == results[2] and results[7].n_passages == 834
    assert to_multiset(classifier.accepted(docs, 0.0)) == to_multiset(docs)


def test_passage_features_are_finite_for_arbitrary_bytes():
    rng = np.random.default_rng(1)
    for size in range(300):
        features = encode_passages(rng.bytes(size) + b" x" * (size % 7) * 20)
        assert features.shape[1] == NUM_FEATURES and np.isfinite(features).all()


@pytest.mark.parametrize(
    ("count", "bounds", "score"),
    [
        (0, {}, 1 / 2),
        (6, {"max_documents": 4}, 5 / 6),
        (6, {"max_passages": 25}, 3 / 4),
    ],
)
def test_single_class_labels_yield_smoothed_prior_within_sample_limits(
    spark, count, bounds, score
):
    docs = documents(spark, map(with_one_bad_passage, range(count)))
    model = QualityClassifier.fit(
        docs,
        make_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(count)]),
        **bounds,
    )
    assert documents(spark, [(1, "text")]).select(model.assess()).first()[
        0
    ].score == pytest.approx(score)


def test_oversized_documents_do_not_exclude_others_from_training_sample(spark):
    oversized_rows = [
        (doc_id, prose(doc_id, 60 * MAX_PASSAGE_WORDS)) for doc_id in range(4, 24)
    ]
    docs = documents(spark, [*map(with_one_bad_passage, range(4)), *oversized_rows])
    model = QualityClassifier.fit(
        docs,
        make_df(spark, LABEL_SCHEMA, [(doc_id, 1) for doc_id in range(24)]),
        max_passages=50,
    )
    assert documents(spark, [(1, "text")]).select(model.assess()).first()[
        0
    ].score == pytest.approx(5 / 6)
