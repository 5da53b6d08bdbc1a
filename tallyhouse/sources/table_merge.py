"""Merge into a versioned table with one join and one write of the changed rows (merge-on-read).

Inserted and updated rows are written to a new directory. Superseded keys are written to a *mask* (equality deletes),
which readers anti-join. Write volume therefore scales with the source, regardless of key distribution.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.functions.text import quoted
from tallyhouse.operators.joins import prefilter_by_keys
from tallyhouse.operators.merge import CHANGE_TYPES, MergeSpec, classify_changes
from tallyhouse.runtime.metrics import observe_metrics
from tallyhouse.sources.table_files import (
    VERSION_COLUMN,
    TableFiles,
    rebalance_by_partition,
    with_partition_columns,
)
from tallyhouse.sources.version_log import Version

# Rewrite an unpartitioned table when its ratio of superseded to live rows exceeds this value. This bounds wasted
# storage and keeps the rewrite cost to a constant multiple of the changes since the last rewrite.
MAX_SUPERSEDED_RATIO = 0.15

# Maps each change type to its output directories. Unchanged and stale rows are not written.
CHANGE_ROLES_EXPR = """
    CASE change_type
        WHEN 'insert' THEN array('row')
        WHEN 'update' THEN array('row', 'mask')
        WHEN 'delete' THEN array('aside', 'mask')
        WHEN 'skipped' THEN array('aside')
    END"""


@dataclass(frozen=True)
class PendingMerge:
    """A merge whose changes are written but not yet committed. ``draft.metrics`` holds the change counts."""

    files: TableFiles
    draft: Version
    change_schema: StructType
    new_masks: list[str]

    @property
    def changes(self) -> DataFrame:
        """The inserted, updated, deleted and skipped source rows, with ``change_type`` and ``MergeSpec.notes``."""
        return self.files.scan(self.draft.change_parts, self.change_schema)

    @property
    def set_aside(self) -> DataFrame:
        """The deleted and skipped rows from ``changes``."""
        return self.files.scan(
            set(self.draft.change_parts) - set(self.draft.parts), self.change_schema
        )

    def stage(self) -> Version:
        """Return the version to commit, first rewriting an unpartitioned table if it has too many superseded rows."""
        draft = self.draft
        if (
            draft.partition_by
            or draft.masked_rows <= MAX_SUPERSEDED_RATIO * draft.row_count
        ):
            return draft
        rewritten_paths = self.files.write(
            self.files.live_rows(draft, draft.parts), draft
        )
        self.files.release(self.new_masks)
        return replace(draft, parts=rewritten_paths, masks=[], masked_rows=0)


def write_changes(
    files: TableFiles,
    draft: Version,
    source_df: DataFrame,
    source_keys_df: DataFrame,
    spec: MergeSpec,
) -> PendingMerge:
    """Join the source to the live rows of ``draft`` and write the resulting changes.

    Unless ``spec.is_complete`` is set, the target is prefiltered by broadcasting the source keys or a bitmap of them,
    to avoid shuffling the rest of the table.
    """
    target_df = with_partition_columns(
        files.live_rows(draft, draft.parts), draft.layout
    )
    if not spec.is_complete:
        target_df = prefilter_by_keys(target_df, source_keys_df, spec.key)
    classified_df, observation = observe_metrics(
        rebalance_by_partition(
            classify_changes(target_df, source_df, spec), draft.layout
        ),
        {
            **{name: f"count_if(change_type = '{name}')" for name in CHANGE_TYPES},
            **spec.metrics,
        },
    )
    column_exprs = {
        name: quoted(name) for name in [*draft.schema.names, "change_type"]
    } | dict(spec.notes)
    changes_df = classified_df.selectExpr(
        "*", f"explode({CHANGE_ROLES_EXPR}) AS change_role"
    ).selectExpr(
        *(
            sql if name == spec.key else _value_by_role_expr(sql, "NULL", name)
            for name, sql in column_exprs.items()
        ),
        *(
            _value_by_role_expr(sql, f"previous.{name}", name)
            for name, sql in draft.layout.items()
        ),
        f"{draft.number} AS {VERSION_COLUMN}",
        "change_role",
    )
    paths = files.write_nested(changes_df, draft, ["change_role"])
    data_paths, change_only_paths, mask_paths = (
        [p for p in paths if f"/change_role={role}" in p]
        for role in ("row", "aside", "mask")
    )
    metrics = dict(observation.get)
    draft = replace(
        draft,
        parts=[*draft.parts, *data_paths],
        masks=[*draft.masks, *mask_paths],
        mask_key=spec.key,
        masked_rows=draft.masked_rows + metrics["update"] + metrics["delete"],
        change_parts=[*data_paths, *change_only_paths],
        metrics=metrics,
        row_count=draft.row_count + metrics["insert"] - metrics["delete"],
    )
    return PendingMerge(
        files, draft, changes_df.schema[: len(column_exprs)], mask_paths
    )


def _value_by_role_expr(value_expr: str, mask_expr: str, alias: str) -> str:
    return f"IF(change_role = 'mask', {mask_expr}, {value_expr}) AS {quoted(alias)}"
