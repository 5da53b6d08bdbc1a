"""Rewrite a table as evenly sized Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.profile import count_rows_per_key
from tallyhouse.sources.sinks import publish_parquet

MIN_FILES = 8
ROWS_PER_FILE = 1_000_000
COMPACTION_FACTOR = 4


def count_rows_per_file(stored_df: DataFrame, num_files: int) -> DataFrame:
    """Count the rows in each of the ``num_files`` expected output files, reporting 0 for empty tasks."""
    counts = count_rows_per_key(stored_df.select("_metadata.file_name"), "file_name")
    actual = counts.selectExpr(
        "int(regexp_extract(file_name, '^part-([0-9]+)')) AS file_no", "row_count"
    )
    expected = stored_df.sparkSession.range(num_files).selectExpr(
        "int(id) AS file_no", "0L AS row_count"
    )
    return (
        expected.union(actual)
        .groupBy("file_no")
        .agg(F.expr("sum(row_count) AS row_count"))
    )


def write_round_robin(df: DataFrame, path: str, num_files: int) -> DataFrame:
    """Write ``num_files`` files using round-robin partitioning, so key skew cannot unbalance them."""
    return publish_parquet(df.repartition(num_files), path).rows


def compact_files(stored_df: DataFrame, path: str, num_files: int) -> DataFrame:
    """Compact stored data into at most ``num_files`` files, none exceeding twice the mean row count.

    Coalescing is tried first because it avoids a shuffle. It cannot divide an input split and favours locality over
    balance, so the output is checked and repartitioned only if it is skewed.
    """
    coalesced = publish_parquet(stored_df.coalesce(num_files), path)
    max_rows_per_file = 2 * math.ceil(coalesced.row_count / num_files)
    if (
        count_rows_per_file(coalesced.rows, num_files)
        .where(f"row_count > {max_rows_per_file}")
        .isEmpty()
    ):
        return coalesced.rows
    return write_round_robin(stored_df, path, num_files)


def rebalance(
    df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write a ``spread`` layout and a ``compact`` one with a quarter as many files. Return row counts per file."""
    num_spread_files = max(MIN_FILES, math.ceil(df.count() / rows_per_file))
    num_compact_files = math.ceil(num_spread_files / COMPACTION_FACTOR)
    spread_df = write_round_robin(df, f"{output_dir}/spread", num_spread_files)
    compact_df = compact_files(spread_df, f"{output_dir}/compact", num_compact_files)
    return (
        count_rows_per_file(spread_df, num_spread_files)
        .selectExpr("'spread' AS layout", "*")
        .unionByName(
            count_rows_per_file(compact_df, num_compact_files).selectExpr(
                "'compact' AS layout", "*"
            )
        )
    )
