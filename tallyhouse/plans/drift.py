"""Handle CSV schema drift by resolving columns by header name instead of position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.functions.csv_text import split_fields
from tallyhouse.functions.text import literal
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.bronze import ingest_bronze
from tallyhouse.quality.landing import DECLARED_NAMES, HEADER_NAMES
from tallyhouse.runtime.scratch import Workspace
from tallyhouse.sources.csv import apply_types
from tallyhouse.sources.feeds import (
    list_batch_ids,
    partition_by_batch_and_entity,
    filter_data_lines,
    filter_by_batch,
    read_landing_lines,
)
from tallyhouse.sources.versioned import VersionedTable

UNDECLARED_TABLE = "undeclared_fields"
LINEAGE_COLUMNS = ["line_id", "batch_id", "source_file"]


class HeaderFeed:
    """Feed that parses landing lines once and resolves fields by header name. Column renames are not inferred."""

    def __init__(self, lines: DataFrame, workspace: Workspace) -> None:
        lines = lines.selectExpr("*", "struct(file_id, source_file) AS file")
        headers = (
            lines.where("line_no = 1")
            .groupBy("file")
            .agg(F.expr(f"min_by({HEADER_NAMES}, line_id) AS header"))
        )
        parsed_lines = join_lookup(
            filter_data_lines(lines, *ENTITIES), headers, "file", "left"
        ).selectExpr(
            *LINEAGE_COLUMNS,
            f"nvl(header, {DECLARED_NAMES}) AS header",
            f"{split_fields('line_text')} AS fields",
        )
        self._lines = partition_by_batch_and_entity(parsed_lines, workspace)

    def batches(self) -> list[str]:
        return list_batch_ids([self._lines])

    def read(self, entity: Entity, batch_id: str | None = None) -> DataFrame:
        lines = filter_by_batch(self._lines, batch_id).where(
            F.col("source_file") == entity.file_name
        )
        column_exprs = (
            f"{_field_by_name_expr('header', literal(name))} AS {name}"
            for name in entity.columns
        )
        return apply_types(
            lines.selectExpr(*column_exprs, "source_file", "batch_id"), entity.raw_types
        )

    def misreadings(self) -> DataFrame:
        """Return values that differ when read by position and by name, per line and declared or header column."""
        drifted_lines = self._lines.selectExpr(
            "*", f"{DECLARED_NAMES} AS declared"
        ).where("header != declared")
        comparison = drifted_lines.selectExpr(
            "*", "explode(array_union(declared, header)) AS column_name"
        ).selectExpr(
            *LINEAGE_COLUMNS,
            "column_name",
            f"{_field_by_name_expr('declared', 'column_name')} AS positional_text",
            f"{_field_by_name_expr('header', 'column_name')} AS named_text",
        )
        return comparison.where("NOT positional_text <=> named_text")

    def undeclared_fields(self) -> DataFrame:
        """Return populated fields that are not in the declared schema, as text."""
        undeclared = self.misreadings().where(
            f"NOT array_contains({DECLARED_NAMES}, column_name)"
        )
        return undeclared.selectExpr(
            *LINEAGE_COLUMNS, "column_name", "named_text AS text"
        )


def _field_by_name_expr(header_expr: str, name_expr: str) -> str:
    return f"get(fields, int(array_position({header_expr}, {name_expr})) - 1)"


def load_by_header(spark: SparkSession, source: str, bronze_dir: str) -> DataFrame:
    """Ingest new batches into bronze by header name, storing extra fields in ``undeclared_fields``.

    Returns the values that a positional load would have misread or dropped.
    """
    feed = HeaderFeed(read_landing_lines(spark, source), Workspace.until_exit(spark))
    undeclared_table = VersionedTable(spark, f"{bronze_dir}/{UNDECLARED_TABLE}")
    undeclared_table.append(
        feed.undeclared_fields(), "batch_id", replace_partitions=feed.batches()
    )
    ingest_bronze(spark, feed, bronze_dir)
    return feed.misreadings()
