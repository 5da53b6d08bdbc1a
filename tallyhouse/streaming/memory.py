"""Streaming state tables, bucketed so that a micro-batch reads only the state for its own keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import semi_join_if_small
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.lineage import get_input_paths
from tallyhouse.sources.table_files import rebalance_by_partition
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runner import MicroBatch

NUM_BUCKETS = 16


class BucketedStateStore:
    """A table hash-bucketed and sorted by an integer key. ``buckets`` applies only when the table is created.

    A lookup reads only the buckets for its keys and uses Parquet statistics to skip data outside their key ranges.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, buckets: int = NUM_BUCKETS
    ) -> None:
        self.table = VersionedTable(spark, path)
        self._key = key
        self._bucket = (
            self.table.latest.partition_by or f"pmod(xxhash64({key}), {buckets})"
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys_df``. May include extra rows if ``keys_df`` is very large."""
        key_ranges = self._spans(keys_df)
        range_filter = (
            " OR ".join(
                f"{self._key} BETWEEN {key_range.low} AND {key_range.high}"
                for key_range in key_ranges
            )
            or "false"
        )
        candidates_df = self.table.read(
            partitions={key_range.bucket for key_range in key_ranges}
        ).where(range_filter)
        return semi_join_if_small(candidates_df, keys_df, self._key)

    def buckets_of(self, df: DataFrame) -> set[str]:
        return {key_range.bucket for key_range in self._spans(df)}

    def remember(
        self, df: DataFrame, micro_batch: MicroBatch, replacing: Collection[str] = ()
    ) -> None:
        """Append rows once per micro-batch, overwriting the buckets listed in ``replacing``."""
        if micro_batch.is_due(self.table):
            self.table.tidy()
            self.table.append(
                self._gathered(df),
                self._bucket,
                replacing,
                properties=micro_batch.mark,
                sort_by=self._key,
            )

    def mirror(self, source_df: DataFrame) -> None:
        """Store a bucketed copy of a static table, skipping the rewrite if its source files are unchanged."""
        checksum = _input_files_checksum(source_df)
        if (
            checksum is None
            or self.table.latest.properties.get("source_state") != checksum
        ):
            self.table.overwrite(
                self._gathered(source_df),
                self._bucket,
                {"source_state": checksum},
                sort_by=self._key,
            )

    def _gathered(self, df: DataFrame) -> DataFrame:
        return rebalance_by_partition(df, {"_bucket": self._bucket})

    def _spans(self, df: DataFrame) -> list[Row]:
        """Return the minimum and maximum key of ``df`` for each bucket it maps to."""
        grouped = df.where(f"{self._key} IS NOT NULL").groupBy(
            F.expr(f"string({self._bucket}) AS bucket")
        )
        return grouped.agg(
            F.min(self._key).alias("low"), F.max(self._key).alias("high")
        ).collect()


def _input_files_checksum(df: DataFrame) -> int | None:
    """Return a checksum of the input files' paths, sizes and modification times, or None if there are no files."""
    paths = [escape_glob(path) for path in get_input_paths(df)]
    if not paths:
        return None
    files_df = df.sparkSession.read.format("binaryFile").load(paths)
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
