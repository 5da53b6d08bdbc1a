"""Schemas and readers for a corpus, stored as a directory with one Parquet file or subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime.session import SPLIT_SKEWED_JOINS, apply_defaults
from tallyhouse.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

CORPUS_SPARK_CONF = {
    **SPLIT_SKEWED_JOINS,
    # Limit batches by bytes: a Python worker holds several copies of a batch, and row count is a poor proxy for size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's Parquet input, first applying any ``CORPUS_SPARK_CONF`` options not already set on the session."""
    apply_defaults(spark, CORPUS_SPARK_CONF)
    return spark.read.parquet(path)


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return open_table(spark, table_path(data_dir, table))
