"""SCD Type 2 history and point-in-time lookups built from a change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import get_latest_per_key
from tallyhouse.operators.ordered import OrderedGroups


def build_validity_periods(
    df: DataFrame, key: str, tracked_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Build a Type 2 slowly changing dimension: one row per key and period in which ``tracked_cols`` are unchanged.

    ``order`` lists the change timestamp (null for an initial state), followed by tie-breaker columns.
    ``valid_to`` is exclusive, and null for the current period. A key may have any number of changes.
    """
    time_col, *tie_breakers = order
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    timeline = get_latest_per_key(
        df.select(key, *order, *tracked_cols), [key, time_col], tie_breakers
    )
    periods = (
        OrderedGroups.of(timeline, [key], [time_col])
        .with_previous("before", tracked_struct)
        .where(f"NOT before <=> {tracked_struct}")
        .with_next("valid_to", time_col)
        .with_running_sum("period_no", "1")
    )
    return periods.rows.selectExpr(
        key,
        "CAST(period_no AS int) AS period_no",
        *tracked_cols,
        f"{time_col} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def value_as_of(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    day: str,
    column: str,
    order: Sequence[str],
) -> DataFrame:
    """Replace ``column`` in each fact with its value from the key's latest change before the start of ``day``, if any.

    ``order`` lists the change timestamp, followed by tie-breaker columns. Facts should be pre-aggregated per key and
    day. Changes are deduplicated to the same grain and sorted together with the facts, so each fact matches at most
    one change, and even a hot key's window partition is bounded by the number of days.
    """
    effective = changes.where(f"{key} IS NOT NULL").selectExpr(
        key, f"date_add(CAST({order[0]} AS date), 1) AS {day}", *order, column
    )
    daily = get_latest_per_key(effective, [key, day], order).selectExpr(
        key, day, f"struct({column}) AS _change"
    )
    window_spec = (
        f"PARTITION BY {key} ORDER BY {day}, _change IS NULL ROWS UNBOUNDED PRECEDING"
    )
    return (
        facts.unionByName(daily, allowMissingColumns=True)
        .selectExpr("*", f"last(_change, true) OVER ({window_spec}) AS _in_force")
        .where("_change IS NULL")
        .withColumn(
            column, F.expr(f"IF(_in_force IS NULL, {column}, _in_force.{column})")
        )
        .drop("_change", "_in_force")
    )
