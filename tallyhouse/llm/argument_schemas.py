"""JSON Schema validation using native Spark expressions on variant columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.errors import UsageError
from tallyhouse.llm.columns import let

Schema = Mapping[str, Any]

# Maps each min/max keyword to the JSON type it applies to and the comparison that detects a violation.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}
VALIDATION_KEYWORDS = {
    *BOUND_KEYWORDS,
    *"type enum const pattern uniqueItems anyOf oneOf allOf not required properties additionalProperties items".split(),
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "deprecated",
    "examples",
    "format",
}
DEFINITION_KEYWORDS = ("$defs", "definitions")

# JSON type by the first character of the serialised value. Anything else is a number.
JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def inline_refs(schema: Schema) -> Schema:
    """Inline each ``$ref`` to a local definition. Raise ``UsageError`` for recursive or other references."""
    definitions = {
        f"#/{section}/{name}": child
        for section in DEFINITION_KEYWORDS
        for name, child in schema.get(section, {}).items()
    }

    def resolve(subschema: Schema, active_refs: frozenset[str]) -> Schema:
        resolved = {}
        for keyword, constraint in subschema.items():
            if keyword in ("anyOf", "oneOf", "allOf"):
                resolved[keyword] = [
                    resolve(child, active_refs) for child in constraint
                ]
            elif keyword == "properties":
                resolved[keyword] = {
                    name: resolve(child, active_refs)
                    for name, child in constraint.items()
                }
            elif keyword in ("items", "not", "additionalProperties") and isinstance(
                constraint, Mapping
            ):
                resolved[keyword] = resolve(constraint, active_refs)
            elif keyword not in ("$ref", *DEFINITION_KEYWORDS):
                resolved[keyword] = constraint
        if (ref := subschema.get("$ref")) is not None:
            if ref in active_refs or ref not in definitions:
                raise UsageError(
                    f"the reference {ref} is recursive, or not among the schema's own definitions"
                )
            resolved["allOf"] = [
                resolve(definitions[ref], active_refs | {ref}),
                *resolved.get("allOf", []),
            ]
        return resolved

    return resolve(schema, frozenset())


def find_violations(value: Column, schema: Schema, path: Column) -> Column:
    """Return a variant's schema violations as an array of "path: keyword". Unsupported keywords raise ``UsageError``."""
    if unsupported := schema.keys() - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS:
        raise UsageError(
            f"schema keywords that are not supported: {', '.join(sorted(unsupported))}"
        )

    def build_violations(json_text: Column) -> Column:
        value_violations = [
            F.when(failed, F.concat(path, F.lit(f": {keyword}")))
            for keyword, failed in _build_value_checks(value, json_text, schema)
        ]
        violations = F.array(
            F.array_compact(F.array(*value_violations).cast("array<string>")),
            *_nested(value, schema, path),
        )
        return F.flatten(F.array_compact(violations))

    return let(F.coalesce(F.to_json(value), F.lit("null")), build_violations)


def _build_value_checks(
    value: Column, json_text: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield (keyword, failure condition) for each constraint on the value itself."""
    type_lookup = F.create_map(
        *(F.lit(part) for entry in JSON_TYPE_BY_FIRST_CHAR.items() for part in entry)
    )
    json_type = F.coalesce(
        F.try_element_at(type_lookup, F.left(json_text, F.lit(1))), F.lit("number")
    )
    number = json_text.try_cast("double")
    string = value.try_cast("string")
    items = value.try_cast("array<variant>")
    members = value.try_cast("map<string, variant>")
    operands = {
        "number": number,
        "string": F.length(string),
        "array": F.size(items),
        "object": F.size(members),
    }

    def count_matches(*subschemas: Schema) -> Column:
        return sum(
            (
                (F.size(find_violations(value, subschema, F.lit(""))) == 0).cast("int")
                for subschema in subschemas
            ),
            F.lit(0),
        )

    for keyword, constraint in schema.items():
        if keyword in BOUND_KEYWORDS:
            applies_to, violates_bound = BOUND_KEYWORDS[keyword]
            yield keyword, (json_type == applies_to) & violates_bound(
                operands[applies_to], constraint
            )
        elif keyword == "type":
            allowed_types = (
                [constraint] if isinstance(constraint, str) else list(constraint)
            )
            is_integer = (
                F.lit("integer" in allowed_types)
                & (json_type == "number")
                & (F.rint(number) == number)
            )
            yield keyword, ~(json_type.isin(allowed_types) | is_integer)
        elif keyword in ("enum", "const"):
            choices = constraint if keyword == "enum" else [constraint]
            yield keyword, ~json_text.isin(
                [
                    F.to_json(F.parse_json(F.lit(json.dumps(choice))))
                    for choice in choices
                ]
            )
        elif keyword == "pattern":
            yield keyword, (json_type == "string") & ~string.rlike(constraint)
        elif keyword == "anyOf":
            yield keyword, count_matches(*constraint) == 0
        elif keyword == "oneOf":
            yield keyword, count_matches(*constraint) != 1
        elif keyword == "not":
            yield keyword, count_matches(constraint) == 1
        elif keyword == "uniqueItems" and constraint:
            yield keyword, F.size(
                F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
            ) < F.size(items)


def _nested(value: Column, schema: Schema, path: Column) -> Iterator[Column]:
    """Yield violation arrays for ``allOf``, array items and object properties; null where the type does not apply."""
    for subschema in schema.get("allOf", ()):
        yield find_violations(value, subschema, path)

    if "items" in schema:

        def find_item_violations(item: Column, index: Column) -> Column:
            return find_violations(
                item, schema["items"], F.format_string("%s[%d]", path, index)
            )

        yield F.flatten(
            F.transform(value.try_cast("array<variant>"), find_item_violations)
        )

    members = value.try_cast("map<string, variant>")
    if schema.get("required"):
        missing = F.array_except(F.lit(list(schema["required"])), F.map_keys(members))
        yield F.transform(
            missing, lambda name: F.format_string("%s.%s: required", path, name)
        )
    if schema.keys() & {"properties", "additionalProperties"}:
        yield F.flatten(
            F.transform(
                F.map_entries(members),
                lambda member: _find_member_violations(member, schema, path),
            )
        )


def _find_member_violations(member: Column, schema: Schema, path: Column) -> Column:
    path = F.concat(path, F.lit("."), member["key"])
    additional_properties = schema.get("additionalProperties", True)
    if isinstance(additional_properties, Mapping):
        violations = find_violations(member["value"], additional_properties, path)
    else:
        violations = (
            F.array().cast("array<string>")
            if additional_properties
            else F.array(F.concat(path, F.lit(": additionalProperties")))
        )
    for name, subschema in schema.get("properties", {}).items():
        violations = F.when(
            member["key"] == name, find_violations(member["value"], subschema, path)
        ).otherwise(violations)
    return violations
