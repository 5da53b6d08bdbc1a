"""Parquet storage layer for a versioned table."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.text import quoted
from tallyhouse.operators.joins import hint_join_by_key_count
from tallyhouse.runtime.files import FolderAllocator, escape_glob
from tallyhouse.sources.schemas import create_empty_df
from tallyhouse.sources.version_log import Version, filter_by_partitions, partition_of

# The table version that wrote each row. External data has no version and is treated as older than all versions.
VERSION_COLUMN = "_table_version"

# Use small pages in sorted files, because a lookup on the sort column reads whole pages.
SORTED_FILE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

# Unsorted partitioned tables hold full history and are read in bulk, so they default to a high-compression codec.
BULK_CODEC = "zstd"


def add_version_field(fields: Iterable[StructField]) -> StructType:
    return StructType([*fields, StructField(VERSION_COLUMN, IntegerType())])


def rebalance_by_partition(
    df: DataFrame, partition_exprs: Mapping[str, str]
) -> DataFrame:
    """Rebalance by partition columns so that tasks do not each write to every partition. Large partitions are split."""
    if not partition_exprs:
        return df
    return (
        with_partition_columns(df, partition_exprs)
        .hint("rebalance", *partition_exprs)
        .drop(*partition_exprs)
    )


def with_partition_columns(
    df: DataFrame, partition_exprs: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in partition_exprs.items())
    )


class TableFiles:
    """Reads and writes a table's files. Paths are relative so the table can be moved; external data uses full URIs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = FolderAllocator(spark, path)

    def write(self, df: DataFrame, version: Version) -> list[str]:
        """Write a version's rows to one new directory per partition and return the paths."""
        return self.write_nested(
            with_partition_columns(
                df, {VERSION_COLUMN: str(version.number), **version.layout}
            ),
            version,
            [],
        )

    def write_nested(
        self, df: DataFrame, version: Version, outer_partition_cols: Sequence[str]
    ) -> list[str]:
        """Write rows that already have version and partition columns, partitioned first by ``outer_partition_cols``."""
        if VERSION_COLUMN in version.schema.names:
            raise SchemaMismatchError(
                VERSION_COLUMN, "has a name that the table needs for itself"
            )
        paths, partition_cols = [self._folder.new_subfolder("rows")], [
            *outer_partition_cols,
            *version.layout,
        ]
        writer = df.write
        if version.sort_by:
            writer = df.sortWithinPartitions(
                *partition_cols, quoted(version.sort_by)
            ).write.options(**SORTED_FILE_OPTIONS)
        elif version.partition_by:
            writer = writer.options(
                compression=self._spark.conf.get(
                    "spark.sql.parquet.compression.codec", BULK_CODEC
                )
            )
        writer.partitionBy(*partition_cols).parquet(self._location(paths[0]))
        for _ in partition_cols:
            paths = [
                f"{path}/{name}" for path in paths for name in self._folder.names(path)
            ]
        return paths

    def scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        """Read all rows under ``paths``. Columns missing from a file are read as null."""
        if not paths:
            return create_empty_df(self._spark, schema)
        uris = (escape_glob(self._location(path)) for path in sorted(paths))
        return self._spark.read.schema(schema).parquet(*uris)

    def live_rows(self, version: Version, data_paths: Collection[str]) -> DataFrame:
        """Read a version's rows from ``data_paths``, excluding those updated or deleted by a later merge."""
        mask_paths = filter_by_partitions(
            version.masks, set(map(partition_of, data_paths))
        )
        if not mask_paths:
            return self.scan(data_paths, version.schema)
        mask_df = hint_join_by_key_count(
            self.masked_keys(version, mask_paths).toDF("_masked_key", "_masked_by"),
            version.masked_rows,
        )
        is_masked = F.expr(
            f"{quoted(version.mask_key)} = _masked_key AND nvl({VERSION_COLUMN}, -1) < _masked_by"
        )
        return (
            self.scan(data_paths, add_version_field(version.schema))
            .join(mask_df, is_masked, "left_anti")
            .drop(VERSION_COLUMN)
        )

    def masked_keys(self, version: Version, mask_paths: Collection[str]) -> DataFrame:
        return self.scan(
            mask_paths, add_version_field([version.schema[version.mask_key]])
        )

    def size(self, path: str) -> float:
        """Return the directory size in bytes, or infinity for external data so it is never treated as small."""
        return float("inf") if _is_external(path) else self._folder.size(path)

    def release(self, paths: Collection[str]) -> list[str]:
        """Delete any of ``paths`` written by this run, and return the URIs of the remaining non-external ones."""
        managed_paths = [
            path
            for path in sorted(paths)
            if not _is_external(path) and self._folder.exists(path)
        ]
        retained_uris = [
            self._location(path)
            for path in managed_paths
            if not self._folder.owns(path)
        ]
        for path in filter(self._folder.owns, managed_paths):
            self._folder.remove(path)
        return retained_uris

    def _location(self, path: str) -> str:
        return path if _is_external(path) else f"{self._folder.uri}/{path}"


def _is_external(path: str) -> bool:
    return ":/" in path
