"""A document quality classifier that learns passage-level attention from document-level labels alone."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.attention import TrainingConfig, Weights, fit, forward
from tallyhouse.llm.columns import apply_text_udf
from tallyhouse.llm.passages import NUM_FEATURES, encode_passages
from tallyhouse.llm.sampling import bounded_sample
from tallyhouse.runtime.files import Folder
from tallyhouse.runtime.scratch import Workspace

MODEL_FILE = "quality-classifier.json"


@dataclass(frozen=True)
class QualityClassifier:
    """Scores whole documents from 0 to 1 using only their text. Scoring requires no shuffle."""

    weights: Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 12_000,
        max_passages: int = 150_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on ``docs`` (doc_id, text) and ``labels`` (doc_id, label), where 1 is good and 0 is bad.

        Executors encode a hash-based sample of at most ``max_documents`` labelled documents. A single task then
        trains on as many whole documents as fit within ``max_passages`` passages (370 bytes each). A document that
        needs over half of that budget is skipped so that it cannot dominate the sample. Null ids and labels are
        ignored, and multiple labels for one id are averaged. Without any labels, every text scores 0.5.
        """
        avg_labels = (
            labels.select("doc_id", "label")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg("label").alias("label"))
        )
        bag = apply_text_udf(
            lambda text: encode_passages(text).astype(np.float16).tobytes(),
            "text",
            "binary",
        )
        with Workspace(docs.sparkSession) as workspace:
            matched = workspace.store(
                avg_labels.join(
                    docs.select("doc_id").distinct(), "doc_id", "left_semi"
                ),
                "labels",
            )
            sampled_labels = F.broadcast(
                bounded_sample(matched, "doc_id", max_documents)
            )
            labelled_docs = (
                docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
            )
            sort_key = F.xxhash64("doc_id", "text").alias("lot")
            bags = workspace.store(
                labelled_docs.select(sort_key, "label", bag.alias("bag")), "bags"
            )
            num_passages = F.expr(f"length(bag) div {2 * NUM_FEATURES}")
            bags = bags.where(2 * num_passages <= max_passages)
            bag_sizes = (
                bags.select("lot", num_passages).orderBy("lot").take(max_documents)
            )
            num_selected = np.searchsorted(
                np.cumsum([size for _, size in bag_sizes]), max_passages, side="right"
            )
            if not num_selected:
                return cls(fit([], np.empty(0), NUM_FEATURES, training))
            sample = bags.where(
                F.col("lot") <= bag_sizes[num_selected - 1].lot
            ).groupBy()
            weights_df = sample.applyInArrow(
                lambda table: _train(table, training), "weights string"
            )
            return cls(_weights_from_json(weights_df.collect()[0].weights))

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score``, ``n_passages`` and ``key_passage``.

        ``key_passage`` is the zero-based index of the passage with the highest attention, taking the first on ties.
        Null text is treated as empty, which yields one passage with no features. Long texts are not truncated.
        """
        weights = self.weights

        def assess_text(data: bytes) -> tuple[float, int, int]:
            passages = encode_passages(data)
            output = forward(weights, passages, np.array([len(passages)]))
            return (
                float(output.scores[0]),
                len(passages),
                int(output.attention.argmax()),
            )

        return apply_text_udf(
            assess_text, text, "score double, n_passages int, key_passage int"
        )

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows whose ``text`` scores at least ``min_score``, preserving all columns and duplicates."""
        return docs.where(self.assess()["score"] >= min_score)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the weights as JSON. An existing model in ``model_dir`` is never overwritten."""
        Folder(spark, model_dir).create_text(MODEL_FILE, _weights_to_json(self.weights))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> QualityClassifier:
        return cls(_weights_from_json(Folder(spark, model_dir).read_text(MODEL_FILE)))


def _train(sample: pa.Table, training: TrainingConfig) -> pa.Table:
    sample = sample.sort_by("lot")
    bags = [
        np.frombuffer(bag, np.float16).reshape(-1, NUM_FEATURES)
        for bag in sample["bag"].to_pylist()
    ]
    return pa.table(
        {
            "weights": [
                _weights_to_json(
                    fit(bags, sample["label"].to_numpy(), NUM_FEATURES, training)
                )
            ]
        }
    )


def _weights_to_json(weights: Weights) -> str:
    return json.dumps({name: values.tolist() for name, values in weights.items()})


def _weights_from_json(text: str) -> Weights:
    return {name: np.array(values) for name, values in json.loads(text).items()}
