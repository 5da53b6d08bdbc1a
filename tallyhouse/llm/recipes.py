"""Configuration and models shared by the queries and the corpus pipeline."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import SparkSession

from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.mixing import MixtureConfig, Source, Weights
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.secret_ledger import SecretLedger
from tallyhouse.runtime.scratch import allocate_scratch_folder

IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"
MIN_QUALITY_SCORE = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def repeating_weights(sources: Sequence[Source]) -> Weights:
    return dict(zip(sources, cycle((3, 1, 2))))


MIXTURE_CONFIG = MixtureConfig(repeating_weights, budget=1.5, max_passes=2)


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a classifier on the corpus's quality labels, excluding the 20% holdout defined by ``IS_HOLDOUT``."""
    labels = (
        read_corpus(spark, data_dir, "labels")
        .where(f"NOT ({IS_HOLDOUT})")
        .selectExpr("doc_id", "quality AS label")
    )
    return QualityClassifier.fit(read_corpus(spark, data_dir, "documents"), labels)


def load_multilingual_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the codec from ``RANK_FILE`` in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return BytePairCodec.from_file(
        spark, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def open_secret_ledger(spark: SparkSession, path: str | None) -> SecretLedger:
    """Open the ledger at ``path`` or, if no path is given, a temporary one that lasts until the process exits."""
    return SecretLedger(spark, path or allocate_scratch_folder(spark, "secret-ledger"))
