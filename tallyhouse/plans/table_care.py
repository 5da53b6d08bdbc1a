"""Versioned table maintenance: schema enforcement, schema evolution, idempotency checks and history reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaMismatchError, VerificationError
from tallyhouse.operators.diff import verify_same_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.merge import CHANGE_TYPES
from tallyhouse.sources.feeds import read_rows
from tallyhouse.sources.schemas import resolve_write_schema
from tallyhouse.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def try_append(table: VersionedTable, df: DataFrame) -> str | None:
    """Append ``df``. On a schema mismatch, leave the table unchanged and return the offending column name."""
    try:
        table.append(df)
    except SchemaMismatchError as exc:
        log.info("append to %s refused: %s", table.path, exc)
        return exc.column
    return None


def verify_append_rejected(table: VersionedTable, df: DataFrame) -> None:
    """Raise ``VerificationError`` if the table accepts an append with the schema of ``df``. No rows are written."""
    if try_append(table, df.limit(0)) is None:
        raise VerificationError(
            f"{table.path} accepts rows with the columns {', '.join(df.columns)}"
        )


def try_appends(table: VersionedTable, batches: Mapping[str, DataFrame]) -> DataFrame:
    """Try to append each named batch in order, and report the outcome and table state after each attempt."""
    outcomes = []
    for attempt_no, (name, df) in enumerate(batches.items(), start=1):
        offending_column = try_append(table, df)
        outcome_df = df.agg(F.count("*").alias("offered_rows")).select(
            F.lit(attempt_no).alias("attempt_no"),
            F.lit(name).alias("attempt"),
            F.lit(offending_column is None).alias("accepted"),
            F.lit(offending_column).cast("string").alias("offending_column"),
            "offered_rows",
            table.read().agg(F.count("*")).scalar().alias("table_rows"),
            F.lit(table.latest.number).alias("table_version"),
        )
        outcomes.append(outcome_df)
    return union_all(outcomes)


def overwrite_from_file(
    table: VersionedTable,
    source_path: str,
    schema_overrides: StructType | None = None,
    replace_schema: bool = False,
    multiline: bool = False,
) -> None:
    """Overwrite a table from a Parquet or CSV file, creating the table if needed. Earlier versions are retained.

    CSV column types come from ``schema_overrides``, then the table schema, and are otherwise inferred. The file
    must have exactly the table's columns unless ``replace_schema`` is set for this write.
    """
    df = read_rows(
        table.spark,
        source_path,
        StructType([*table.latest.schema, *(schema_overrides or ())]),
        multiline,
    )
    if table.exists() and not replace_schema:
        resolve_write_schema(
            table.latest.schema, df.schema, allow_missing_columns=False
        )
        table.overwrite(df.to(table.latest.schema), table.latest.partition_by)
    else:
        table.overwrite(df)


def add_columns(table: VersionedTable, template_df: DataFrame) -> None:
    """Add the new columns of ``template_df`` with an empty append, and verify that the row count is unchanged."""
    count_before = table.latest.row_count
    table.append(template_df.limit(0), allow_new_columns=True)
    count_after = table.read().count()
    if count_after != count_before:
        raise VerificationError(
            f"adding columns to {table.path} changed its rows from {count_before} to {count_after}"
        )


def merge_and_verify_idempotent(
    table: VersionedTable, source_df: DataFrame, merge_key: str
) -> None:
    """Merge ``source_df`` twice, and raise an error if the second merge changes any rows."""
    merged = table.merge(source_df, merge_key)
    replayed = table.merge(source_df, merge_key)
    verify_same_rows(
        table.read(merged.number),
        table.read(replayed.number),
        f"replayed merge into {table.path}",
    )


def get_write_history(table: VersionedTable) -> DataFrame:
    """Return each version's size and its matched, inserted and updated row counts from the table history."""
    return table.history().selectExpr(
        "version",
        "operation",
        "row_count AS table_rows",
        "column_count",
        "nvl(metrics.update + metrics.unchanged + metrics.stale + metrics.delete, 0) AS rows_matched",
        "nvl(metrics.insert, 0) AS rows_inserted",
        "nvl(metrics.update, 0) AS rows_changed",
    )


def get_write_modes(table: VersionedTable) -> DataFrame:
    """Return each version's operation, write mode, merge key and source row count from the table history."""
    total = " + ".join(f"nvl(metrics.{change_type}, 0)" for change_type in CHANGE_TYPES)
    return table.history().selectExpr(
        "version",
        "operation",
        "parameters.mode AS write_mode",
        "parameters.key AS merge_key",
        f"{total} source_rows",
    )


def get_readable_versions(table: VersionedTable) -> DataFrame:
    """Read each unexpired version and return its row and column counts."""
    versions = {
        number: table.read(number)
        for number in range(table.log.oldest_readable(), table.latest.number + 1)
    }
    return union_all(
        df.selectExpr(
            f"{number} AS version",
            "count(*) AS table_rows",
            f"{len(df.columns)} AS column_count",
        )
        for number, df in versions.items()
    )


def build_retention_report(table: VersionedTable) -> DataFrame:
    """Report every version's row count at write time and, if it is still readable, its actual row count."""
    return (
        table.history()
        .join(get_readable_versions(table), "version", "left")
        .selectExpr(
            "version",
            "properties.batch_id AS batch_id",
            "row_count AS recorded_rows",
            "table_rows IS NOT NULL AS readable",
            "table_rows AS rows_read",
        )
    )
