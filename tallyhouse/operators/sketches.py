"""Approximate aggregations using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so that no single task has to read all of them.
MERGE_GROUPS = 256


def find_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find values in at least ``share`` of a column's non-null rows. Returns ``key_value, estimated_rows, total_rows``.

    Uses a frequent-items sketch in one pass, without shuffling keys. Counts are never underestimated, and are
    overestimated by at most ``error * total_rows``. If ``error <= share / 2``, no frequent value is missed.
    """
    max_items_tracked = math.ceil(3.5 / error)
    partial_sketches = (
        df.where(f"{column} IS NOT NULL")
        .selectExpr(
            f"{column} AS value",
            f"pmod(spark_partition_id(), {MERGE_GROUPS}) AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS seen"),
        )
    )
    # Group by a constant so that empty input, which has no sketch to read, produces no rows.
    merged = partial_sketches.groupBy(F.lit(column)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.expr("sum(seen) AS total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / (share - error))}))",
            "total_rows",
        )
        .where(f"count >= total_rows * {share:.12f}")
        .selectExpr("item AS key_value", "count AS estimated_rows", "total_rows")
    )
