"""Turn raw documents into training tokens: filter by quality, deduplicate, mask secrets, mix sources, tokenise.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, corpus folder) and processes the full output of the previous stage. All but the last
return the ``documents`` schema and drop any other input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipes
from tallyhouse.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tallyhouse.llm.mixing import CorpusMixture
from tallyhouse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.secret_rules import mask_spans
from tallyhouse.runtime.scratch import Workspace
from tallyhouse.runtime.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels.

    Null text is scored as empty text, the threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return recipes.quality_classifier(spark, sf_dir).accepted(
        docs.select(*DOCUMENT_COLUMNS), recipes.MIN_QUALITY_SCORE
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster linked by 80% five-word shingle similarity.

    Documents with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(width=5, threshold=0.8)
    )


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger: str | None = None
) -> DataFrame:
    """Mask each detected secret. No rows are dropped, and rows with no secrets or null text are unchanged."""
    scanned = recipes.open_secret_ledger(spark, ledger).scan(
        docs.select(*DOCUMENT_COLUMNS)
    )
    masked = scanned.withColumn("text", mask_spans(F.col("text"), F.col("secrets")))
    return masked.withColumn(
        "n_chars", F.expr("IF(size(secrets) > 0, length(text), n_chars)")
    ).drop("secrets")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears at most twice, in full or as its sampled blocks.

    A null source is ordered last for weighting, duplicate rows count separately, and texts with no words are never sampled.
    """
    mixed = CorpusMixture(
        docs.select(*DOCUMENT_COLUMNS), recipes.MIXTURE_CONFIG
    ).documents()
    return mixed.withColumn("n_chars", F.length("text").cast("bigint"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, lang, source, token ids and n_tokens for each row. Null or empty text yields no tokens."""
    token_ids = recipes.load_multilingual_codec(spark).encode("text").alias("ids")
    return docs.select("doc_id", "lang", "source", token_ids).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus. Each stage's output is materialised, then deleted once the next one is written."""
    docs = read_corpus(spark, sf_dir, "documents")
    input_workspace = Workspace.until_exit(spark)
    output_workspace = Workspace.until_exit(spark)
    for name, stage in PIPELINE_STAGES:
        docs = output_workspace.store(stage(spark, docs, sf_dir), name)
        input_workspace.clear()
        input_workspace, output_workspace = output_workspace, input_workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
