"""Key-based deduplication and conflict detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Null keys form a single group.

    Ties are broken by the highest remaining values in column order, with nulls lowest, so the result is independent
    of input order. Uses an aggregate instead of a window so that each task reduces a hot key to one row before the
    shuffle. If given, ``count_as`` names an extra column holding the row count per key.
    """
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    latest = df.groupBy(*map(quoted, keys)).agg(
        F.expr(f"max(struct({', '.join(map(quoted, sort_columns))})) AS _survivor"),
        F.expr("count(*) AS _rows"),
    )
    columns = [
        quoted(name) if name in keys else f"_survivor.{quoted(name)}"
        for name in df.columns
    ]
    return latest.selectExpr(*columns, *([f"_rows AS {count_as}"] if count_as else []))


def find_conflicting_keys(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return keys whose rows differ in ``value_columns``, with their ``row_count`` and ``variant_count``."""
    variants = df.groupBy(*keys, *value_columns).count()
    key_counts = variants.groupBy(*keys).agg(
        F.expr("sum(count) AS row_count"), F.expr("count(*) AS variant_count")
    )
    return key_counts.where("variant_count > 1")
