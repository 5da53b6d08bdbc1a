"""Validate source files before ingestion."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import VerificationError
from tallyhouse.quality.landing import validate_headers, find_malformed_lines
from tallyhouse.sources.feeds import CsvFeed
from tallyhouse.sources.sinks import publish_parquet

log = logging.getLogger(__name__)


def inspect_source_files(
    spark: SparkSession, source_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Write header validation results for all source files to ``headers`` and malformed lines to ``quarantine``.

    Returns the headers that do not match the declared columns. A positional load would misread those files, so
    any mismatch fails the job when ``strict`` is set.
    """
    lines = CsvFeed(spark, source_dir).lines()
    headers = publish_parquet(
        validate_headers(lines),
        f"{output_dir}/headers",
        {"odd": "count_if(verdict != 'ok')"},
    )
    malformed = publish_parquet(find_malformed_lines(lines), f"{output_dir}/quarantine")
    invalid_header_count = headers.metrics["odd"]
    log.info(
        "%d files, %d odd headers, %d malformed lines",
        headers.row_count,
        invalid_header_count,
        malformed.row_count,
    )
    if invalid_header_count and strict:
        raise VerificationError(
            f"{invalid_header_count} files have unexpected headers; see {output_dir}/headers"
        )
    return headers.rows.where("verdict != 'ok'")
