"""Row-level change classification for merging a source into a keyed target table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.text import quoted

CHANGE_TYPES = ("insert", "update", "delete", "unchanged", "stale", "skipped")

IS_DATA_CHANGE = "change_type IN ('insert', 'update', 'delete')"


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging source rows into a target, and the metadata to record.

    ``delete_when`` and ``skip_when`` are SQL predicates on the source row. ``notes`` are columns stored with the
    changes but not added to the table schema, and ``metrics`` are counters for the table history; both are SQL
    expressions over the result of ``classify_changes``. If ``is_complete`` is set, the source is a full snapshot
    and target keys missing from it are deleted.
    """

    key: str
    newer_by: Sequence[str] = ()
    delete_when: str = "false"
    skip_when: str = "false"
    is_complete: bool = False
    notes: Mapping[str, str] = field(default_factory=dict)
    metrics: Mapping[str, str] = field(default_factory=dict)


def compare_with_previous(columns: Sequence[str], operator: str) -> str:
    """Build SQL comparing a source row to its target row column by column. Nulls sort first and equal each other."""
    previous_cols = ", ".join(f"previous.{quoted(name)}" for name in columns)
    return f"(struct({', '.join(map(quoted, columns))}) {operator} struct({previous_cols}))"


def classify_changes(
    target: DataFrame, source: DataFrame, spec: MergeSpec
) -> DataFrame:
    """Return each source row with its matching target row as the struct ``previous``, and a ``change_type``.

    ``stale``      the target row is newer by ``newer_by``, so the source row arrived late
    ``delete``     the source row matches ``delete_when``, or the key is missing from a full snapshot
    ``skipped``    the source row matches ``skip_when``, or there is no target row to delete
    ``insert``     the key is new
    ``unchanged``  all shared columns are equal
    ``update``     anything else

    Both sides have at most one row per key, so the join cannot be skewed.
    """
    for reserved_col in ("previous", "change_type"):
        if reserved_col in source.columns:
            raise SchemaMismatchError(
                reserved_col, "has a name that a merge needs for itself"
            )
    shared_cols = [name for name in target.columns if name in source.columns]
    is_stale = compare_with_previous(spec.newer_by, "<") if spec.newer_by else "false"
    change_type = f"""
        CASE
            WHEN _in_source IS NULL THEN 'delete'
            WHEN previous IS NOT NULL AND {is_stale} THEN 'stale'
            WHEN previous IS NOT NULL AND ({spec.delete_when}) THEN 'delete'
            WHEN ({spec.delete_when}) OR ({spec.skip_when}) THEN 'skipped'
            WHEN previous IS NULL THEN 'insert'
            WHEN {compare_with_previous(shared_cols, "<=>")} THEN 'unchanged'
            ELSE 'update'
        END"""
    stored = target.selectExpr(quoted(spec.key), "struct(*) AS previous")
    joined = source.selectExpr("*", "true AS _in_source").join(
        stored, spec.key, "full" if spec.is_complete else "left"
    )
    return joined.selectExpr(
        *map(quoted, source.columns), "previous", f"{change_type} AS change_type"
    )
