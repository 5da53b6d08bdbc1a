"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    IntegralType,
    NumericType,
    StringType,
)

from tallyhouse.functions.text import quoted
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.runtime.lineage import (
    get_input_bytes,
    may_be_partitioned,
    count_parquet_rows,
)
from tallyhouse.runtime.scratch import materialise
from tallyhouse.runtime.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20
BYTES_PER_NUMERIC_KEY = 32

# A narrow row takes about 128 bytes in a broadcast hash table. Inputs up to SMALL_INPUT_BYTES skip the row count.
MAX_BROADCAST_ROWS = BROADCAST_LIMIT_BYTES // 128
SMALL_INPUT_BYTES = 1 << 20

# Keys with at least this share of the rows are salted, so there are at most about a thousand of them.
HOT_KEY_SHARE = 0.001


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup`` so that Spark can split skewed partitions. The columns of ``df`` come first.

    Spark broadcasts ``lookup`` if it is under the session's threshold and shuffles both sides otherwise.
    Adaptive query execution then splits skewed partitions, but only if both sides come directly from a shuffle. A
    lookup already partitioned by the join key would skip its shuffle, so it is joined on an equivalent expression that
    Spark does not recognise as that key. A plain scan uses the key as is, so filters from the other side propagate.
    """
    key_col = quoted(key)
    value_cols = [quoted(column) for column in lookup.columns if column != key]
    key_expr = (
        f"greatest({key_col}, {key_col})" if may_be_partitioned(lookup) else key_col
    )
    alias = "_lookup_key"
    while alias in (*df.columns, *lookup.columns):
        alias += "_"
    condition = F.expr(f"{key_col} {'<=>' if match_nulls else '='} {alias}")
    return df.join(
        lookup.selectExpr(f"{key_expr} AS {alias}", *value_cols), condition, how
    ).drop(alias)


def hint_join_by_key_count(keys: DataFrame, key_count: int) -> DataFrame:
    """Hint the cheapest join strategy for a single-column DataFrame of at most ``key_count`` keys.

    Spark plans by file size, which ignores filters, so it would otherwise shuffle a large table to join a few keys.
    """
    if key_count == 0:
        return keys.limit(0)
    return F.broadcast(keys) if keys_fit_broadcast(keys, key_count) else keys


def exceeds_broadcast_rows(df: DataFrame) -> bool:
    """Return whether the underlying Parquet files contain too many rows to broadcast."""
    return (
        get_input_bytes(df) > SMALL_INPUT_BYTES
        and count_parquet_rows(df) > MAX_BROADCAST_ROWS
    )


def hint_merge_join_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if ``exceeds_broadcast_rows`` is true; otherwise let Spark choose the strategy.

    Spark estimates the size of a projection as a fraction of the compressed file size. By that estimate ten million
    keys fit a 10 MB broadcast, while their hash table takes several hundred MB.
    """
    return df.hint("merge") if exceeds_broadcast_rows(df) else df


def semi_join_if_small(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_df`` if they fit a broadcast; otherwise return it unchanged.

    Use before joining a small batch to a large table. With a larger batch, the join has to shuffle the table anyway.
    """
    keys = filter_df.select(key)
    return (
        df.join(F.broadcast(keys), key, "left_semi")
        if keys_fit_broadcast(keys, filter_df.count())
        else df
    )


def prefilter_by_keys(df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``filter_df``, allowing false positives for large key sets.

    Integer key sets too large to broadcast are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is
    broadcast instead. The false positive rate rises as the bitmap fills, but there are no false negatives.
    """
    key_col = quoted(key)
    keys = filter_df.select(key_col)
    if not exceeds_broadcast_rows(keys):
        return df.join(keys.distinct(), key, "left_semi")
    if not all(
        isinstance(side.select(key_col).schema[0].dataType, IntegralType)
        for side in (df, keys)
    ):
        return df.join(keys.distinct().hint("merge"), key, "left_semi")
    key_hash = f"xxhash64(bigint({key_col}))"
    word = f"pmod(shiftright({key_hash}, 6), {MAX_BROADCAST_ROWS})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = keys.groupBy(F.expr(f"{word} AS _screen_word")).agg(
        F.expr(f"bit_or({bit}) AS _screen_bits")
    )
    is_set = F.expr(f"{word} = _screen_word AND (_screen_bits & {bit}) != 0")
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


def keys_fit_broadcast(keys: DataFrame, count: int) -> bool:
    return (
        isinstance(keys.schema[0].dataType, NumericType)
        and count * BYTES_PER_NUMERIC_KEY <= BROADCAST_LIMIT_BYTES
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size by scanning the rows, since compressed file sizes understate it."""
    size_exprs = [str(16 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0L)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(8L * octet_length(to_json({quoted(field.name)})), 0L)"
            )
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Inner join with salting, spreading each hot key across tasks in proportion to its share of the fact rows.

    Hot keys are found with a fixed-size sketch, and only their dimension rows are replicated. The salt is a hash
    of ``row_id``, so partition assignment is deterministic across task retries.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    hot_keys = find_frequent_values(
        facts, key, HOT_KEY_SHARE, error=HOT_KEY_SHARE / 2
    ).selectExpr(
        f"key_value AS {key}",
        f"ceil({4 * num_partitions} * estimated_rows / total_rows) AS _salts",
    )
    salts = F.broadcast(materialise(hot_keys, "hot-keys"))
    salted = facts.join(salts, key, "left").withColumn(
        "_salt", F.expr(f"pmod(xxhash64({row_id}), nvl(_salts, 1))")
    )
    replicas = dimension.join(salts, key, "left").withColumn(
        "_salt", F.expr("explode(sequence(0L, nvl(_salts, 1) - 1))")
    )
    return (
        salted.drop("_salts")
        .join(replicas.drop("_salts").hint("merge"), [key, "_salt"])
        .drop("_salt")
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    row_id: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Inner join a dimension: broadcast it if its measured size fits ``broadcast_limit``, otherwise salt hot keys."""
    if measure_size_bytes(dimension) <= broadcast_limit:
        joined = facts.join(F.broadcast(dimension), key)
    else:
        joined = salted_join(facts, dimension, key, row_id)
    return joined.select(
        *facts.columns, *(name for name in dimension.columns if name != key)
    )
