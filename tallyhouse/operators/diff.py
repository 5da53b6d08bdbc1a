"""Null-safe comparison of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import VerificationError
from tallyhouse.functions.text import quoted


def find_count_mismatches(
    df: DataFrame, columns: Sequence[str], old_filter: str, new_filter: str
) -> DataFrame:
    """Count each value of ``columns`` under both filters; return those where ``old_copies != new_copies``."""
    counts = df.groupBy(*map(quoted, columns)).agg(
        F.expr(f"count_if({old_filter}) AS old_copies"),
        F.expr(f"count_if({new_filter}) AS new_copies"),
    )
    return counts.where("old_copies != new_copies")


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between the tables, using one shuffle for both directions."""
    combined = old.selectExpr("*", "true AS _old").unionByName(
        new.selectExpr("*", "false AS _old")
    )
    return find_count_mismatches(combined, old.columns, "_old", "NOT _old")


def verify_same_rows(old: DataFrame, new: DataFrame, label: str) -> None:
    mismatch_count = multiset_diff(old, new).count()
    if mismatch_count:
        raise VerificationError(f"{label}: {mismatch_count} rows differ")


def diff_column_values(
    old: DataFrame, new: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return paired ``old_`` and ``new_`` values for keys in both tables that differ in any of ``columns``.

    All shared columns are compared by default. Each table must have one row per key.
    """
    columns = columns or [
        name for name in old.columns if name != key and name in new.columns
    ]
    alias_pairs = [(quoted(f"old_{name}"), quoted(f"new_{name}")) for name in columns]
    old_values, new_values = (
        df.selectExpr(
            quoted(key),
            *(
                f"{quoted(name)} AS {pair[side]}"
                for name, pair in zip(columns, alias_pairs)
            ),
        )
        for side, df in enumerate((old, new))
    )
    is_unchanged = " AND ".join(
        f"{old_col} <=> {new_col}" for old_col, new_col in alias_pairs
    )
    output_cols = [name for pair in alias_pairs for name in pair]
    return (
        old_values.join(new_values, key)
        .where(f"NOT ({is_unchanged})")
        .select(quoted(key), *output_cols)
    )


def compute_row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the row-level changes from ``old`` to ``new``, labelled with ``change_type``.

    Inserts and updates carry the new values; deletes carry the old values.
    Each table must have one row per key. A column missing from one table is treated as null on that side.
    """
    old = old.selectExpr("*", "true AS _old")
    new = new.selectExpr("*", "false AS _old")
    combined = old.unionByName(new, allowMissingColumns=True)
    row = f"struct({', '.join(map(quoted, combined.drop('_old').columns))})"
    paired = combined.groupBy(quoted(key)).agg(
        F.expr(f"first({row}) FILTER (WHERE _old) AS _was"),
        F.expr(f"first({row}) FILTER (WHERE NOT _old) AS _now"),
    )
    change_type = "CASE WHEN _was IS NULL THEN 'insert' WHEN _now IS NULL THEN 'delete' ELSE 'update' END"
    changed = paired.where("NOT _was <=> _now").selectExpr(
        "nvl(_now, _was) AS _row", f"{change_type} AS change_type"
    )
    return changed.select("_row.*", "change_type")
