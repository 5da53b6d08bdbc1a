"""Queries that run each operator over a corpus directory and return one row per document, page or result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipes
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.licenses import BASE_NOTICES, LicenseScanner
from tallyhouse.llm.main_text import MainTextExtractor
from tallyhouse.llm.mixing import CorpusMixture
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_components,
)
from tallyhouse.llm.neighbours import find_approximate_neighbours
from tallyhouse.llm.order_minhash import OrderMinHash, signature_to_hex
from tallyhouse.llm.secret_rules import BASE_RULES


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    return CorpusMixture(
        read_corpus(spark, sf_dir, "documents"), recipes.MIXTURE_CONFIG
    ).account()


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint."""
    fingerprint = signature_to_hex(OrderMinHash().signature("text"))
    return read_corpus(spark, sf_dir, "documents").select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate."""
    pages = read_corpus(spark, sf_dir, "pages")
    text = MainTextExtractor().fit(pages).main_text("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of the token ids and the decoded bytes."""
    codec = recipes.load_multilingual_codec(spark)
    encoded = read_corpus(spark, sf_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def secret_findings(
    spark: SparkSession, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest for the base rules, and spans for all rules."""
    docs = read_corpus(spark, sf_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return (
        recipes.open_secret_ledger(spark, ledger_path)
        .scan(docs)
        .select(
            "doc_id",
            *(
                F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ),
            F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
            format_spans("secrets").alias("spans"),
        )
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, and whether it is in the holdout set."""
    assessment = recipes.quality_classifier(spark, sf_dir).assess("text")
    scored_docs = read_corpus(spark, sf_dir, "documents").select(
        "doc_id", assessment.alias("it")
    )
    return scored_docs.selectExpr(
        "doc_id",
        f"{recipes.IS_HOLDOUT} AS held_out",
        "it.score",
        f"int(it.score >= {recipes.MIN_QUALITY_SCORE}d) AS predicted",
        "it.n_passages",
        "it.key_passage",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licence notices, the positions of base phrase matches, and the combined terms."""
    reports = read_corpus(spark, sf_dir, "documents").select(
        "doc_id", LicenseScanner().scan("text").alias("it")
    )
    return reports.withColumn(
        "base", F.filter("it.hits", lambda hit: hit["phrase"].isin(*BASE_NOTICES))
    ).selectExpr(
        "doc_id",
        "it.n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(it.labels, ',') AS labels",
        "it.score",
        "it.expression",
        "it.terms",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_corpus(spark, sf_dir, "embeddings")
    return find_approximate_neighbours(
        vectors, vectors.where("vec_id % 100 = 0"), count=10
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on three-word shingles."""
    return find_near_duplicate_components(
        read_corpus(spark, sf_dir, "documents"),
        SimilarityConfig(width=3, threshold=0.85),
    )
