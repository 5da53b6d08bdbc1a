"""SQL expressions for parsing a single CSV line."""

from __future__ import annotations

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def try_cast_field(field: str, dtype: str) -> str:
    """Cast a field to ``dtype``, or null if malformed or out of range. Whitespace-padded numbers count as malformed."""
    if dtype == "string":
        return field
    if dtype == "date":
        return f"try_cast({field} AS date)"
    pattern = DECIMAL_PATTERN if dtype.startswith("decimal") else INTEGER_PATTERN
    return rf"IF(rlike({field}, r'\A{pattern}\z'), try_cast({field} AS {dtype}), NULL)"


def count_fields(line: str) -> str:
    """Count the fields in a line: the number of commas outside double quotes, plus one."""
    return f"""(length(regexp_replace({line}, '"[^"]*"|[^,"]+', '')) + 1)"""


def split_fields(line: str) -> str:
    """Split a line with any number of fields into an array of unquoted strings. Empty fields become null."""
    unquoted = """IF(startswith(field, '"'), replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]++|"")*+"|[^,]*+),')"""
    return f"transform({fields}, field -> nullif({unquoted}, ''))"


def is_blank(line: str) -> str:
    return rf"(NOT rlike({line}, r'\S'))"
