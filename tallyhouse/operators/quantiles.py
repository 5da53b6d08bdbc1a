"""Medians, quantiles and quantile scores computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordered import OrderedGroups
from tallyhouse.runtime.scratch import materialise

COMPARISON_TYPE = "decimal(32,4)"

# Below this limit, a value with four decimal places round-trips through a double without losing precision.
EXACT_DOUBLE_LIMIT = 10**11


def compute_cut_points(df: DataFrame, key: str, column: str, parts: int) -> DataFrame:
    """Compute the exact cut points that split each key's rows into ``parts`` equal-frequency buckets.

    Returns ``key``, ``cut_no`` and ``column``. Cut k is the value at position ``ceil(k * n / parts)`` among the
    key's n rows in ascending order. Keys and values must be non-null.
    """
    histogram = OrderedGroups.of(
        df.groupBy(key, column).agg(F.expr("count(*) AS _rows")), [key], [column]
    )
    group_sizes = histogram.rows.groupBy(key).agg(F.expr("sum(_rows) AS _size"))
    cumulative = join_lookup(
        histogram.with_running_sum("_through", "_rows").rows, group_sizes, key
    )
    contains_cut = f"k -> (_through - _rows) * {parts} < k * _size AND k * _size <= _through * {parts}"
    return cumulative.selectExpr(
        key,
        f"explode(filter(sequence(1, {parts - 1}), {contains_cut})) AS cut_no",
        column,
    )


def lower_median(df: DataFrame, key: str, column: str, output_col: str) -> DataFrame:
    return compute_cut_points(df, key, column, parts=2).selectExpr(
        key, f"{column} AS {output_col}"
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score per non-null numeric measure: ``1 + floor(levels * p)``, where p is the fraction of smaller values.

    This equals 1 plus the number of cut points below the value, so the rows themselves are never ranked or
    shuffled; only ``levels - 1`` cut points per measure are collected to the driver.
    """
    cast_exprs = {
        name: f"CAST({sql} AS {COMPARISON_TYPE})" for name, sql in measures.items()
    }
    stack_args = ", ".join(f"'{name}', {sql}" for name, sql in cast_exprs.items())
    stacked = df.selectExpr(
        f"stack({len(cast_exprs)}, {stack_args}) AS (measure, value)"
    )
    score_terms = {name: ["1"] for name in cast_exprs}
    for cut in compute_cut_points(stacked, "measure", "value", levels).collect():
        score_terms[cut.measure].append(
            f"IF({cast_exprs[cut.measure]} > {cut.value:f}BD, 1, 0)"
        )
    return df.selectExpr(
        "*", *(f"{' + '.join(terms)} AS {name}" for name, terms in score_terms.items())
    )


def approximate_quantiles(
    df: DataFrame,
    key: str,
    column: str,
    quantiles: Mapping[str, float],
    count_as: str,
    accuracy: int = 2000,
) -> DataFrame:
    """Return the row count and approximate quantiles per key, with a relative rank error of at most ``1 / accuracy``.

    Each quantile is an actual input value. Spark's sketch stores doubles, so if an estimate is large enough to lose
    precision, a second pass replaces it with the nearest input value.
    """
    fractions = ", ".join(map(str, quantiles.values()))
    aggregated = df.groupBy(key).agg(
        F.expr(f"count(*) AS {count_as}"),
        F.expr(f"approx_percentile({column}, array({fractions}), {accuracy}) AS _q"),
    )
    aliased = aggregated.selectExpr(
        key,
        count_as,
        *(f"_q[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )
    estimates = materialise(aliased, "quantiles")
    if estimates.where(
        " OR ".join(f"abs({name}) >= {EXACT_DOUBLE_LIMIT}" for name in quantiles)
    ).isEmpty():
        return estimates
    nearest_exprs = [
        F.expr(f"min_by({column}, abs({column} - {name})) AS {name}")
        for name in quantiles
    ]
    return (
        join_lookup(df, estimates, key, match_nulls=True)
        .groupBy(key, count_as)
        .agg(*nearest_exprs)
    )
