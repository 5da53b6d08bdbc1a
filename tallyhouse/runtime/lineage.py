"""Inspect a DataFrame's logical plan for its input sources, size and partitioning."""

from __future__ import annotations

from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# Catalyst tree patterns for operators whose output may be partitioned by key.
PARTITIONING_PATTERNS = (
    "AGGREGATE",
    "JOIN",
    "DISTINCT_LIKE",
    "WINDOW",
    "REPARTITION_OPERATION",
)

UNKNOWN_SIZE = 2**63 - 1


def may_be_partitioned(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    patterns = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(
        plan.containsPattern(patterns.withName(name)) for name in PARTITIONING_PATTERNS
    )


def get_input_paths(df: DataFrame) -> set[str]:
    """Return the root paths passed to the DataFrame's file readers, unlike ``inputFiles``, which lists every file."""
    root_paths = (
        relation.location().rootPaths() for relation in _get_file_relations(df)
    )
    return {path for paths in root_paths for path in paths.mkString("\n").splitlines()}


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input files, ignoring column pruning and filters."""
    return sum(relation.sizeInBytes() for relation in _get_file_relations(df))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, or 0 if unknown. A micro-batch has an estimate but exposes no input files."""
    estimate = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return estimate if estimate < UNKNOWN_SIZE else 0


def count_parquet_rows(df: DataFrame) -> int:
    """Count the rows in the DataFrame's Parquet input files without reading any columns or evaluating ``df``."""
    spark = df.sparkSession
    relations = (
        relation
        for relation in _get_file_relations(df)
        if relation.fileFormat().toString() == "Parquet"
    )
    scans = [
        DataFrame(
            spark._jsparkSession.baseRelationToDataFrame(relation), spark
        ).select()
        for relation in relations
    ]
    return reduce(DataFrame.union, scans).count() if scans else 0


def _get_file_relations(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = map(leaves.apply, range(leaves.size()))
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    return [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
