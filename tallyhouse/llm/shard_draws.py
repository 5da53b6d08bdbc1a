"""Assign mixture slots to output shards by multinomial sampling, while meeting every source's quota exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import OrderedGroups


def sample_slots(
    spark: SparkSession, quotas: np.ndarray, shard_slots: int, seed: int
) -> DataFrame:
    """Return (shard, source_no, draw) for each slot, where ``draw`` is its zero-based index within the source's quota.

    Sampling must not change the totals, so each source is capped at its quota and any remaining slots are assigned
    round-robin to a few tail shards. No shard exceeds ``shard_slots``, regardless of the mixture's size.
    """
    num_shards = int(quotas.sum()) // shard_slots
    counts = _multinomial_counts(spark, quotas, num_shards, shard_slots, seed)
    remaining = quotas.copy()
    for source, num_sampled in counts.groupBy("source_no").sum("count").collect():
        remaining[source] = max(quotas[source] - num_sampled, 0)
    num_tail_shards = max(-(-int(remaining.sum()) // shard_slots), 1)

    columns = [
        np.arange(len(quotas), dtype=np.int32),
        quotas,
        remaining,
        np.cumsum(remaining),
    ]
    sources = spark.createDataFrame(
        pa.table(columns, ["source_no", "quota", "left_over", "left_so_far"])
    )
    within_quota = counts.join(F.broadcast(sources), "source_no").where(
        "drawn - count < quota"
    )
    sampled = within_quota.selectExpr(
        "shard",
        "source_no",
        "explode(sequence(drawn - count, least(drawn, quota) - 1)) AS draw",
    )
    tail = sources.where("left_over > 0").selectExpr(
        "*", "explode(sequence(quota - left_over, quota - 1)) AS draw"
    )
    round_robin_expr = (
        f"{num_shards} + (left_so_far - quota + draw) % {num_tail_shards} AS shard"
    )
    return sampled.union(tail.selectExpr(round_robin_expr, "source_no", "draw"))


def _multinomial_counts(
    spark: SparkSession,
    quotas: np.ndarray,
    num_shards: int,
    shard_slots: int,
    seed: int,
) -> DataFrame:
    """Return (shard, source_no, count, drawn): each shard's sampled counts and their running total per source."""
    probabilities = quotas / max(quotas.sum(), 1)

    def sample_counts(shard_ids: pa.Array) -> pa.Array:
        samples = []
        for shard in shard_ids.to_pylist():
            counts = np.random.default_rng([seed, shard]).multinomial(
                shard_slots, probabilities
            )
            samples.append(
                [(source, counts[source]) for source in np.flatnonzero(counts)]
            )
        return pa.array(
            samples,
            pa.list_(pa.struct([("source_no", pa.int32()), ("count", pa.int64())])),
        )

    counts = F.arrow_udf(sample_counts, "array<struct<source_no: int, count: bigint>>")(
        "id"
    )
    shard_counts = spark.range(num_shards).select(
        F.col("id").alias("shard"), F.inline(counts)
    )
    return (
        OrderedGroups.of(shard_counts, ["source_no"], ["shard"])
        .with_running_sum("drawn", "count")
        .rows
    )
