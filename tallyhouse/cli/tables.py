"""CLI commands for versioned tables. Write commands return the table history."""

from collections.abc import Sequence
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.options import Multiline, InputPath, TablePath
from tallyhouse.operators.diff import diff_column_values
from tallyhouse.plans.table_care import (
    overwrite_from_file,
    get_write_history,
    get_write_modes,
)
from tallyhouse.sources.feeds import read_rows
from tallyhouse.sources.versioned import VersionedTable

KeyColumn = Annotated[str, "the key column"]
VersionNumber = Annotated[int | None, "a version number; by default the latest"]
MergeSchema = Annotated[bool, "let this one write add columns to the table"]


def table_overwrite(
    spark: SparkSession,
    table: TablePath,
    source: InputPath,
    replace_schema: Annotated[
        bool, "let this one write change the table's columns"
    ] = False,
    multiline: Multiline = False,
) -> DataFrame:
    """Overwrite a table, creating it if it does not exist. Earlier versions remain readable."""
    overwrite_from_file(
        VersionedTable(spark, table),
        source,
        replace_schema=replace_schema,
        multiline=multiline,
    )
    return table_history(spark, table)


def table_append(
    spark: SparkSession,
    table: TablePath,
    source: InputPath,
    allow_new_columns: MergeSchema = False,
    multiline: Multiline = False,
) -> DataFrame:
    """Append rows with schema enforcement, creating the table if it does not exist."""
    target = VersionedTable(spark, table)
    target.append(
        read_rows(spark, source, target.latest.schema, multiline),
        allow_new_columns=allow_new_columns,
    )
    return table_history(spark, table)


def table_merge(
    spark: SparkSession,
    table: TablePath,
    source: InputPath,
    key: KeyColumn,
    newer_by: Annotated[
        Sequence[str], "the columns by which the greatest row of a key wins"
    ] = (),
    allow_new_columns: MergeSchema = False,
    multiline: Multiline = False,
) -> DataFrame:
    """Upsert rows by key, creating the table if it does not exist."""
    target = VersionedTable(spark, table)
    target.merge(
        read_rows(spark, source, target.latest.schema, multiline),
        key,
        newer_by,
        allow_new_columns,
    )
    return table_history(spark, table)


def table_show(
    spark: SparkSession, table: TablePath, version: VersionNumber = None
) -> DataFrame:
    """Show a table as of the given version, or the latest version by default."""
    return VersionedTable(spark, table).read(version)


def table_history(spark: SparkSession, table: TablePath) -> DataFrame:
    """List a table's versions, newest first, with the mode and result of each write."""
    target = VersionedTable(spark, table)
    return (
        get_write_modes(target)
        .join(get_write_history(target), ["version", "operation"])
        .orderBy("version", ascending=False)
    )


def table_diff(
    spark: SparkSession,
    table: TablePath,
    key: KeyColumn,
    old: Annotated[int, "the earlier version (default: 0)"] = 0,
    new: VersionNumber = None,
    columns: Annotated[
        Sequence[str], "the columns to compare; by default all that both versions have"
    ] = (),
) -> DataFrame:
    """Show old and new values side by side for rows that differ between two versions."""
    target = VersionedTable(spark, table)
    return diff_column_values(target.read(old), target.read(new), key, columns).orderBy(
        key
    )


def table_restore(
    spark: SparkSession,
    table: TablePath,
    version: Annotated[int, "the version to go back to"],
) -> DataFrame:
    """Restore a table to an earlier version, rolling back later writes."""
    VersionedTable(spark, table).restore(version)
    return table_history(spark, table)


def table_compact(
    spark: SparkSession,
    table: TablePath,
    cluster_by: Annotated[
        str | None, "give each file one range of this column, for filters to skip by"
    ] = None,
) -> DataFrame:
    """Compact a table into evenly sized files, dropping superseded rows."""
    VersionedTable(spark, table).compact(cluster_by)
    return table_history(spark, table)


def table_expire(
    spark: SparkSession,
    table: TablePath,
    keep: Annotated[int, "how many versions stay readable"],
) -> None:
    """Expire old table versions and print the unreferenced directories for manual deletion."""
    for path in VersionedTable(spark, table).expire(keep):
        print(path)
