"""CLI commands that apply one operator to Parquet data and publish the result. Each returns the rows to print."""

import json
from collections.abc import Sequence
from pathlib import Path
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.llm import neighbours, recipes, tool_calls
from tallyhouse.llm.bpe import BytePairCodec
from tallyhouse.llm.corpus import open_table
from tallyhouse.llm.licenses import LicenseScanner
from tallyhouse.llm.main_text import MainTextExtractor
from tallyhouse.llm.mixing import CorpusMixture, MixtureConfig
from tallyhouse.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.order_minhash import OrderMinHash
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.secret_ledger import SecretLedger
from tallyhouse.llm.secret_rules import mask_spans
from tallyhouse.sources.sinks import publish_parquet

DocumentsPath = Annotated[
    str, "Parquet data with doc_id and text; its other columns are carried along"
]
OutputPath = Annotated[str, "the Parquet folder to write"]
RankFilePath = Annotated[str, "a file with one base64 token and its rank per line"]
ModelPath = Annotated[str, "the folder of the quality classifier"]


def extract_text(
    spark: SparkSession,
    source: Annotated[str, "Parquet data with page_id and html"],
    output: OutputPath,
) -> DataFrame:
    """Replace each page's html with its main text."""
    pages_df = open_table(spark, source)
    extracted_df = pages_df.withColumn(
        "text", MainTextExtractor().fit(pages_df).main_text()
    ).drop("html")
    return _publish(extracted_df, output, without_text="count_if(text = '')")


def train_quality(
    spark: SparkSession,
    source: DocumentsPath,
    labels: Annotated[str, "Parquet data with doc_id and quality"],
    model: ModelPath,
) -> None:
    """Train and save a quality classifier on documents labelled 1 (good) or 0 (bad)."""
    labels_df = open_table(spark, labels).selectExpr("doc_id", "quality AS label")
    QualityClassifier.fit(open_table(spark, source), labels_df).save(spark, model)


def filter_quality(
    spark: SparkSession,
    source: DocumentsPath,
    model: ModelPath,
    output: OutputPath,
    least_score: Annotated[
        float, "the score, from 0 to 1, that a document must reach"
    ] = recipes.MIN_QUALITY_SCORE,
) -> DataFrame:
    """Filter documents by quality score using a saved classifier."""
    return _publish(
        QualityClassifier.load(spark, model).accepted(
            open_table(spark, source), least_score
        ),
        output,
    )


def deduplicate(
    spark: SparkSession,
    source: DocumentsPath,
    output: OutputPath,
    width: Annotated[int, "the words per shingle"] = SimilarityConfig.width,
    threshold: Annotated[
        float, "the Jaccard similarity that links two documents"
    ] = SimilarityConfig.threshold,
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return _publish(
        drop_near_duplicates(
            open_table(spark, source), SimilarityConfig(width, threshold)
        ),
        output,
    )


def fingerprint(
    spark: SparkSession, source: DocumentsPath, output: OutputPath
) -> DataFrame:
    """Replace each text with its Order MinHash signature."""
    return _publish(
        open_table(spark, source)
        .withColumn("signature", OrderMinHash().signature())
        .drop("text"),
        output,
    )


def scan_secrets(
    spark: SparkSession,
    source: Annotated[str, "Parquet data with one text per path and revision"],
    ledger: Annotated[
        str, "the folder that remembers what has been scanned; it is created if absent"
    ],
    output: OutputPath,
) -> DataFrame:
    """Mask secrets in all texts and record their spans, scanning only content not already in the ledger."""
    scanned_df = SecretLedger(spark, ledger).scan(open_table(spark, source))
    masked_df = scanned_df.withColumn(
        "text", mask_spans(F.col("text"), F.col("secrets"))
    )
    return _publish(masked_df, output, with_secrets="count_if(size(secrets) > 0)")


def scan_licenses(
    spark: SparkSession, source: DocumentsPath, output: OutputPath
) -> DataFrame:
    """Annotate each document with its detected licences and licence category."""
    scanned_df = open_table(spark, source).withColumn(
        "license", LicenseScanner().scan()
    )
    return _publish(
        scanned_df,
        output,
        stated="count(license.terms)",
        permissive="count_if(license.terms = 'permissive')",
    )


def encode(
    spark: SparkSession, source: DocumentsPath, ranks: RankFilePath, output: OutputPath
) -> DataFrame:
    """Replace each text with its token ids."""
    encoded_df = open_table(spark, source).withColumn(
        "ids", BytePairCodec.from_file(spark, ranks).encode()
    )
    return _publish(encoded_df.drop("text"), output, tokens="nvl(sum(size(ids)), 0)")


def decode(
    spark: SparkSession,
    source: Annotated[str, "Parquet data with ids"],
    ranks: RankFilePath,
    output: OutputPath,
) -> DataFrame:
    """Replace token ids with their text."""
    text = F.make_valid_utf8(
        BytePairCodec.from_file(spark, ranks).decode("ids").cast("string")
    )
    return _publish(
        open_table(spark, source).withColumn("text", text).drop("ids"), output
    )


def mix(
    spark: SparkSession,
    source: Annotated[str, "Parquet data with doc_id, source and ids"],
    weights: Annotated[Sequence[str], "each source that is wanted, as name=weight"],
    output: OutputPath,
    budget: Annotated[
        float, "the size of the mix, as a multiple of all tokens"
    ] = MixtureConfig.budget,
    max_passes: Annotated[
        int, "how often a source may be gone through"
    ] = MixtureConfig.max_passes,
    block_tokens: Annotated[int, "the tokens per block"] = MixtureConfig.block_tokens,
    seed: Annotated[
        int, "another seed gives another mix with the same weights"
    ] = MixtureConfig.seed,
) -> DataFrame:
    """Sample encoded documents by target source weights and pack them into sharded token blocks."""
    try:
        source_weights = {
            name: float(weight)
            for name, weight in (entry.rsplit("=", 1) for entry in weights)
        }
    except ValueError as error:
        raise UsageError("give each weight as name=number") from error
    config = MixtureConfig(source_weights, budget, max_passes, block_tokens, seed=seed)
    blocks_df = CorpusMixture(open_table(spark, source), config, F.col("ids")).blocks()
    return _publish(blocks_df, output, tokens="nvl(sum(size(tokens)), 0)")


def format_chats(
    spark: SparkSession,
    source: Annotated[
        str, "Parquet data with conv_id, turn, role, text, tool_calls and tool_call_id"
    ],
    tools: Annotated[
        str,
        "a JSON file on this machine that gives each tool's argument schema by its name",
    ],
    output: OutputPath,
) -> DataFrame:
    """Write each conversation as canonical JSON, with its tool calls linked, ordered and validated."""
    messages_df = tool_calls.format_messages(
        open_table(spark, source), json.loads(Path(tools).read_text())
    )
    return _publish(
        tool_calls.build_transcripts(messages_df),
        output,
        with_problems="count_if(n_problems > 0)",
    )


def find_neighbours(
    spark: SparkSession,
    source: Annotated[str, "Parquet data with vec_id and embedding"],
    queries: Annotated[str, "the vectors to search for, likewise"],
    output: OutputPath,
    count: Annotated[int, "the neighbours per query"] = 10,
    measure: Annotated[
        bool, "also search by brute force, and report the recall"
    ] = False,
) -> DataFrame:
    """Find each query's approximate nearest neighbours by Euclidean distance."""
    vectors_df = open_table(spark, source)
    queries_df = open_table(spark, queries)
    neighbours_df = neighbours.find_approximate_neighbours(
        vectors_df, queries_df, count
    )
    summary_df = _publish(neighbours_df, output)
    if not measure:
        return summary_df
    recall = neighbours.compute_recall(
        neighbours_df, neighbours.find_exact_neighbours(vectors_df, queries_df, count)
    )
    return summary_df.withColumn("recall", F.lit(recall))


def _publish(rows: DataFrame, output: str, **metrics: str) -> DataFrame:
    """Write ``rows`` to Parquet and return a single-row summary with the row count and metrics."""
    result = publish_parquet(rows, output, metrics)
    summary = {"rows": result.row_count, **result.metrics}
    return rows.sparkSession.range(1).select(
        *(F.lit(value).alias(name) for name, value in summary.items())
    )
