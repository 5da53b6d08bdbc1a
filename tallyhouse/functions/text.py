"""SQL expressions for normalising strings and dates."""

from __future__ import annotations

from collections.abc import Mapping

# Must match the entire email address after lowercasing.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"


def quoted(column: str) -> str:
    """Quote an arbitrary column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Build a SQL string literal. Dollar signs are also escaped to prevent Spark's ``${name}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def trim_spaces(expr: str) -> str:
    """Trim leading and trailing spaces, but not tabs or non-breaking spaces. Blank strings become empty, not null."""
    return f"trim({expr})"


def normalise_lowercase(expr: str) -> str:
    return f"lower({trim_spaces(expr)})"


def normalise_title_case(expr: str, synonyms: Mapping[str, str] | None = None) -> str:
    """Trim and title-case a string, then map variant spellings to canonical values using ``synonyms``.

    ``initcap`` is slow. Handling null explicitly lets the optimizer null-check the result without evaluating it.
    """
    normalised = f"initcap({trim_spaces(expr)})"
    if synonyms:
        branches = " ".join(
            f"WHEN {literal(variant)} THEN {literal(canonical)}"
            for variant, canonical in synonyms.items()
        )
        normalised = f"CASE {normalised} {branches} ELSE {normalised} END"
    return f"IF({expr} IS NULL, NULL, nvl({normalised}, ''))"


def is_email(expr: str) -> str:
    return rf"rlike({expr}, r'\A{EMAIL_PATTERN}\z')"


def try_parse_date(expr: str) -> str:
    """Parse a date from a string such as ``2026-03-07``, ``2026-3-7 09:41`` or ``2026-03``; null if invalid."""
    return f"try_cast({expr} AS date)"


def decode_uri_component(expr: str) -> str:
    """Percent-decode a file URI component. Unlike form decoding, this preserves plus signs."""
    return f"url_decode(replace({expr}, '+', '%2B'))"


def format_year_month(date: str) -> str:
    return f"date_format({date}, 'yyyy-MM')"
