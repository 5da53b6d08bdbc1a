"""CSV reading, parsing and writing in one dialect: header row, comma delimiter and quotes escaped by doubling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain, repeat

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import to_ddl
from tallyhouse.functions.csv_text import try_cast_field
from tallyhouse.sources.csv_records import (
    RECORD_SEPARATOR,
    has_open_quotes,
    stage_records,
)
from tallyhouse.sources.sinks import replacing_output

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_string_schema(types: Mapping[str, str]) -> str:
    return to_ddl(dict.fromkeys(types, "string"))


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types. Unparseable values become null; no rows are dropped."""
    return df.withColumns(
        {name: F.expr(try_cast_field(name, dtype)) for name, dtype in types.items()}
    )


def split_lines(
    lines_df: DataFrame, types: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns followed by the declared columns, parsed from ``line_text`` as strings.

    The ``inline`` generator blocks predicate pushdown. With a plain projection, a downstream filter would be pushed
    below it and re-parse each line for every field it references.
    """
    return lines_df.select(
        *keep,
        F.inline(F.array(F.from_csv("line_text", build_string_schema(types), DIALECT))),
    )


def parse_lines(
    lines_df: DataFrame, types: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a DataFrame of CSV lines into typed columns, with the same semantics as ``read_csv``."""
    return apply_types(split_lines(lines_df, types, keep), types)


def read_csv(
    spark: SparkSession, path: str | list[str], types: Mapping[str, str]
) -> DataFrame:
    """Read possibly malformed CSV with an explicit schema, one record per line.

    Fields map to columns by position and are not trimmed. Missing, empty and unparseable fields become null, and
    extra fields are dropped. Large files are split across tasks.
    """
    return apply_types(
        spark.read.options(header=True, **DIALECT)
        .schema(build_string_schema(types))
        .csv(path),
        types,
    )


def read_extract(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    strict: bool = False,
    multiline: bool = False,
    known_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV with a header. Files remain splittable and are parsed the same way regardless of size.

    Without ``types``, names come from the header and types are inferred from all rows, with ``known_types`` taking
    precedence. A value that does not match its type becomes null or, with ``strict``, fails the job.

    By default each line is one record, so an unbalanced quote cannot corrupt other rows. With ``multiline``, quoted
    fields may span lines and an unclosed quote fails the job.
    """
    options = {
        "header": True,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        **DIALECT,
    }
    header_names = None
    may_have_strings = types is None or "string" in types.values()
    if multiline and may_have_strings and has_open_quotes(spark, path):
        header_names = spark.read.csv(path, **options).columns
        path = stage_records(spark, path)
        options = {**options, "header": False, "lineSep": RECORD_SEPARATOR}
    if types is None:
        inferred_types = dict(spark.read.csv(path, inferSchema=True, **options).dtypes)
        dtypes = zip(
            header_names or inferred_types,
            chain(inferred_types.values(), repeat("string")),
        )
        types = {name: (known_types or {}).get(name, dtype) for name, dtype in dtypes}
    return spark.read.csv(path, to_ddl(types) or None, **options)


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV that round-trips through a multiline ``read_extract``, except for empty strings."""
    with replacing_output(rows, path):
        rows.write.mode("overwrite").options(header=True, emptyValue="", **DIALECT).csv(
            path
        )
