"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` (words by default). Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _powers_of_two_up_to(limit: Column) -> Column:
    max_exponent = F.length(F.bin(limit)) - 1
    return F.transform(
        F.sequence(max_exponent, F.lit(0), F.lit(-1)),
        lambda n: F.call_function("shiftleft", F.lit(1), n),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    return F.aggregate(
        _powers_of_two_up_to(F.size(sorted_array)),
        F.lit(0),
        lambda count, step: F.when(
            F.get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count),
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums in O(log n) passes. Appending one at a time would be quadratic."""
    return let(
        numbers.cast("array<int>"),
        lambda values: F.aggregate(
            _powers_of_two_up_to(F.size(values)),
            values,
            lambda sums, step: F.transform(
                sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0))
            ),
        ),
    )


def apply_text_udf(
    func: Callable[[bytes], object], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text using an Arrow UDF. Nulls are treated as empty strings."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(data) for data in texts.to_pylist()], arrow_type)

    return F.arrow_udf(process_batch, spark_type)(null_to_empty(text).cast("binary"))
