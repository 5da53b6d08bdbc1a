"""Schema enforcement and evolution for table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.errors import SchemaMismatchError
from tallyhouse.functions.text import quoted


def resolve_write_schema(
    target: StructType,
    source: StructType,
    allow_new_columns: bool = False,
    allow_missing_columns: bool = True,
) -> StructType:
    """Return the ``target`` schema merged with ``source``, or raise an error naming the first incompatible column.

    Columns are matched by name and types must match exactly; there is no implicit casting.
    """
    target_fields = {field.name.lower(): field for field in target}
    new_fields = []
    for field in source:
        existing = target_fields.get(field.name.lower())
        if existing is None and not allow_new_columns:
            raise SchemaMismatchError(field.name, "is not in the table")
        if existing is None:
            new_fields.append(field)
        elif existing.simpleString() != field.simpleString():
            raise SchemaMismatchError(
                field.name,
                f"is stored as {existing.simpleString()}, not {field.simpleString()}",
            )
    missing_columns = [name for name in target.names if name not in source.names]
    if missing_columns and not allow_missing_columns:
        raise SchemaMismatchError(missing_columns[0], "is missing")
    return StructType([*target, *new_fields]).toNullable()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation, so joins with it are eliminated."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
