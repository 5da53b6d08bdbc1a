"""Reproducible random sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.operators.joins import join_lookup


def sample_per_group(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` distinct rows per group (all if there are fewer) and add the group's ``population_rows``.

    The rows with the smallest hashes are selected, so the sample is uniform and independent of input order.
    Spark applies the limit in every task before the shuffle, so a large group is never sent in full to one task.
    """
    population = df.distinct()
    row_json = f"to_json(struct({', '.join(map(quoted, df.columns))}))"
    hashed = population.selectExpr(
        "*", f"sha2(concat('{seed}', {row_json}), 256) AS _ticket"
    )
    ranked = hashed.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY _ticket) AS _draw"
    )
    group_sizes = population.groupBy(key).agg(F.expr("count(*) AS population_rows"))
    return join_lookup(
        ranked.where(f"_draw <= {size}").drop("_ticket", "_draw"),
        group_sizes,
        key,
        match_nulls=True,
    )
