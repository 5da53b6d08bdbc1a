"""Validation of raw CSV landing data before ingestion."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.functions.csv_text import count_fields, try_cast_field
from tallyhouse.functions.text import literal, normalise_lowercase
from tallyhouse.sources.csv import split_lines
from tallyhouse.sources.feeds import filter_data_lines

LINE_COLUMNS = ["line_id", "batch_id", "source_file", "line_text"]

# Use the widest entity's field count so that lines from all entities can be split in a single scan.
FIELDS = {
    f"field_{position}": "string"
    for position in range(max(len(entity.types) for entity in ENTITIES))
}


def _case_by_entity(expr_fn: Callable[[Entity], object]) -> str:
    """Build a CASE expression on ``source_file`` with one branch per entity. Unknown files evaluate to null."""
    return f"CASE source_file {' '.join(f'WHEN {literal(e.file_name)} THEN {expr_fn(e)}' for e in ENTITIES)} END"


DECLARED_NAMES = _case_by_entity(
    lambda entity: f"array({', '.join(map(literal, entity.columns))})"
)
HEADER_NAMES = (
    f"transform(split(line_text, ','), name -> {normalise_lowercase('name')})"
)


def _first_unparseable_column_expr(entity: Entity) -> str:
    branches = " ".join(
        f"WHEN {field} IS NOT NULL AND {try_cast_field(field, data_type)} IS NULL THEN '{name}'"
        for field, (name, data_type) in zip(FIELDS, entity.raw_types.items())
        if data_type != "string"
    )
    return f"CASE {branches} END"


def find_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return lines that do not match their declared schema, to distinguish unparseable values from missing ones.

    ``problem`` is ``too_few_fields``, ``too_many_fields`` or ``bad_number``. For ``bad_number``, ``bad_column``
    names the first column that failed to parse.
    """
    field_count_diff = f"{count_fields('line_text')} - {_case_by_entity(lambda entity: len(entity.types))}"
    data_lines_df = filter_data_lines(lines_df, *ENTITIES).selectExpr(
        "*", f"{field_count_diff} AS surplus"
    )
    checked_df = split_lines(
        data_lines_df, FIELDS, keep=[*LINE_COLUMNS, "surplus"]
    ).selectExpr(
        "*",
        f"IF(surplus = 0, {_case_by_entity(_first_unparseable_column_expr)}, NULL) AS bad_column",
    )
    problem_expr = "CASE sign(surplus) WHEN -1 THEN 'too_few_fields' WHEN 1 THEN 'too_many_fields' ELSE 'bad_number' END"
    malformed_df = checked_df.where("surplus != 0 OR bad_column IS NOT NULL")
    return malformed_df.selectExpr(
        *LINE_COLUMNS, f"{problem_expr} AS problem", "bad_column"
    )


def validate_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's header with the declared columns to detect files that a positional load would misread.

    The comparison ignores case and padding. ``verdict`` is ``ok``, ``reordered`` or ``mismatch``.
    """
    df = lines_df.where("line_no = 1").selectExpr(
        "*", f"{DECLARED_NAMES} AS declared", f"{HEADER_NAMES} AS given"
    )
    return df.where("declared IS NOT NULL").selectExpr(
        "line_id",
        "file_id",
        "batch_id",
        "source_file",
        "array_join(filter(declared, name -> NOT array_contains(given, name)), ',') AS missing_columns",
        "array_join(filter(given, name -> NOT array_contains(declared, name)), ',') AS extra_columns",
        """CASE
            WHEN given = declared THEN 'ok'
            WHEN sort_array(given) = sort_array(declared) THEN 'reordered'
            ELSE 'mismatch'
        END AS verdict""",
    )
