"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_HASH_BUCKETS = 1 << 53


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, so the result is independent of partitioning.

    Rows are pre-filtered within each partition; otherwise every partition would send ``max_rows`` rows to the limit.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUM_HASH_BUCKETS))
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(bucket < int(fraction * NUM_HASH_BUCKETS))
        .orderBy(bucket, key)
        .limit(max_rows)
    )
