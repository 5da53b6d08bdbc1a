"""Data profiling: column statistics, key skew, orphaned rows and partition sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import percentage
from tallyhouse.functions.text import literal, quoted
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.session import get_shuffle_partitions


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact null, blank, distinct and duplicate counts, computed in one scan."""
    dtypes = dict(df.dtypes)

    def build_stats_expr(name: str) -> str:
        blank_count = (
            f"count_if(trim({quoted(name)}) = '')" if dtypes[name] == "string" else "0L"
        )
        return f"""struct(
            {literal(name)} AS column_name, count(*) AS row_count, count(*) - count({quoted(name)}) AS null_count,
            {blank_count} AS blank_count, count(DISTINCT {quoted(name)}) AS distinct_count)"""

    profiles = df.agg(
        F.expr(f"array({', '.join(map(build_stats_expr, columns))}) AS profiles")
    )
    return profiles.selectExpr("inline(profiles)").selectExpr(
        "*", "row_count - null_count - distinct_count AS repeat_count"
    )


def count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.expr("count(*) AS row_count"))


def compute_key_skew(counts: DataFrame, key: str) -> DataFrame:
    """Add each key's row percentage and rank to ``count_rows_per_key`` output. Ties sort by key, nulls last."""
    sortable = counts.selectExpr(
        key, "row_count", "-row_count AS _fewer", f"{key} IS NULL AS _is_null"
    )
    ordered = OrderedGroups.of(sortable, [], ["_fewer", "_is_null", key])
    ranked = _with_row_percentage(
        ordered.with_running_sum("skew_rank", "1").rows, ordered.rows
    )
    return ranked.selectExpr(
        key, "row_count", "pct_of_rows", "CAST(skew_rank AS int) AS skew_rank"
    )


def find_hottest_key(counts: DataFrame, key: str) -> DataFrame:
    """Return the key that ``compute_key_skew`` would rank first, without ranking the others."""
    top_key = counts.orderBy(F.desc("row_count"), F.asc_nulls_last(key)).limit(1)
    return _with_row_percentage(top_key, counts).select(key, "row_count", "pct_of_rows")


def _with_row_percentage(df: DataFrame, counts: DataFrame) -> DataFrame:
    pct_expr = percentage("row_count", "_all_rows", places=2)
    with_total = df.withColumn("_all_rows", counts.agg(F.sum("row_count")).scalar())
    return with_total.selectExpr("*", f"CAST({pct_expr} AS double) AS pct_of_rows")


def profile_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of null and unmatched foreign keys. Child rows are aggregated before the join."""
    parent_keys = parents.selectExpr(key, "true AS known").distinct()
    is_unmatched = f"{key} IS NOT NULL AND known IS NULL"
    return (
        count_rows_per_key(children, key)
        .join(parent_keys, key, "left")
        .selectExpr(
            "nvl(sum(row_count), 0) AS child_rows",
            f"nvl(sum(row_count) FILTER (WHERE {key} IS NULL), 0) AS null_references",
            f"nvl(sum(row_count) FILTER (WHERE {is_unmatched}), 0) AS unknown_references",
            "nvl(sum(row_count) FILTER (WHERE known IS NULL), 0) AS orphan_rows",
            f"count_if({is_unmatched}) AS unknown_keys",
        )
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty partition, to inspect the result of a scan, repartition or coalesce."""
    return count_rows_per_key(
        df.selectExpr("spark_partition_id() AS partition_no"), "partition_no"
    )


def compare_partitionings(df: DataFrame, key: str, try_out: bool = False) -> DataFrame:
    """Count rows per partition for each ``layout`` in one pass: as ``scanned``, and hash-partitioned ``by_key``.

    Hash partitioning is simulated with Spark's own hash function, so hot keys show up without causing stragglers.
    ``try_out`` adds two layouts at one extra pass each: ``even`` (round-robin) and ``coalesced`` (to a quarter of the
    shuffle partition count).
    """
    keys = df.select(key)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partition_ids = keys.selectExpr(
        "spark_partition_id() AS scanned",
        f"pmod(hash({key}), {num_partitions}) AS by_key",
    )
    by_layout = partition_ids.unpivot([], None, "layout", "partition_no").groupBy(
        "layout", "partition_no"
    )
    layouts = {
        "even": keys.repartition(num_partitions),
        "coalesced": keys.coalesce(math.ceil(num_partitions / 4)),
    }
    profiles = (
        partition_profile(layout).selectExpr(f"'{name}' AS layout", "*")
        for name, layout in layouts.items()
    )
    return union_all(
        [by_layout.agg(F.expr("count(*) AS row_count")), *(profiles if try_out else ())]
    )
