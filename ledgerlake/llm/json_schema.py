"""JSON Schema validation as Spark expressions over variant values.

Supports the keywords used in tool definitions. Any other validation keyword raises an error when the expression is
built, so no part of a schema is silently ignored.
"""

import json
from collections.abc import Iterator, Mapping
from operator import ge, gt, le, lt
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
)

Schema = Mapping[str, Any]

_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}
# Maps each keyword to the type it applies to and the operator that compares the value or its length to the bound.
_BOUND_KEYWORDS = {
    "minimum": ("number", ge),
    "maximum": ("number", le),
    "exclusiveMinimum": ("number", gt),
    "exclusiveMaximum": ("number", lt),
    "minLength": ("string", ge),
    "maxLength": ("string", le),
    "minItems": ("array", ge),
    "maxItems": ("array", le),
}
_STRUCTURAL_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_read(value, "double") % 1 == 0)
    return substring(to_json(value), 1, 1).isin(*_FIRST_CHARS_BY_TYPE[json_type])


def _read(value: Column, spark_type: str) -> Column:
    return try_variant_get(value, "$", spark_type)


def _get_value_or_length(value: Column, json_type: str) -> Column:
    if json_type == "number":
        return _read(value, "double")
    return (
        length(_read(value, "string"))
        if json_type == "string"
        else size(_read(value, "array<variant>"))
    )


def _format_violation(path: Column, keyword: str) -> Column:
    return concat(path, lit(f": {keyword}"))


def _build_keyword_checks(
    value: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, is_valid)`` for each keyword that constrains the value itself rather than its children."""
    for keyword, constraint in schema.items():
        if keyword == "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            yield keyword, array_contains(
                array(*(_has_type(value, name) for name in type_names)), True
            )
        elif keyword in ("enum", "const"):
            choices = constraint if keyword == "enum" else [constraint]
            yield keyword, to_json(value).isin(
                *(to_json(parse_json(lit(json.dumps(choice)))) for choice in choices)
            )
        elif keyword == "pattern":
            yield keyword, ~_has_type(value, "string") | _read(value, "string").rlike(
                constraint
            )
        elif keyword == "anyOf":
            yield keyword, array_contains(
                array(
                    *(
                        size(find_violations(value, subschema))
                        for subschema in constraint
                    )
                ),
                0,
            )
        elif keyword in _BOUND_KEYWORDS:
            json_type, compare = _BOUND_KEYWORDS[keyword]
            yield keyword, ~_has_type(value, json_type) | compare(
                _get_value_or_length(value, json_type), constraint
            )
        elif keyword not in _STRUCTURAL_KEYWORDS | _ANNOTATION_KEYWORDS:
            raise ValueError(f"the schema keyword {keyword!r} is not supported")


def _find_property_violations(
    members: Column, schema: Schema, path: Column
) -> Iterator[Column]:
    def build_child_path(name: Column) -> Column:
        return concat(path, lit("."), name)

    properties = schema.get("properties", {})
    additional_properties = schema.get("additionalProperties", True)
    for name in schema.get("required", []):
        yield when(
            ~map_contains_key(members, name),
            array(_format_violation(build_child_path(lit(name)), "required")),
        )
    for name, subschema in properties.items():
        yield when(
            map_contains_key(members, name),
            find_violations(members[name], subschema, build_child_path(lit(name))),
        )
    extra_keys = F.filter(map_keys(members), lambda name: ~name.isin(*properties))
    if additional_properties is False:
        yield transform(
            extra_keys,
            lambda name: _format_violation(
                build_child_path(name), "additionalProperties"
            ),
        )
    elif additional_properties is not True:
        yield flatten(
            transform(
                extra_keys,
                lambda name: find_violations(
                    members[name], additional_properties, build_child_path(name)
                ),
            )
        )


def find_violations(
    value: Column, schema: Schema, path: Column | None = None
) -> Column:
    """Validate a non-null variant and return an array of violations such as ``$.limit: maximum`` (empty if valid)."""
    path = lit("$") if path is None else path
    violations = [
        when(~is_valid, array(_format_violation(path, keyword)))
        for keyword, is_valid in _build_keyword_checks(value, schema)
    ]
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        violations += _find_property_violations(
            _read(value, "map<string, variant>"), schema, path
        )
    if "items" in schema:

        def validate_item(item: Column, index: Column) -> Column:
            return find_violations(
                item,
                schema["items"],
                concat(path, lit("["), index.cast("string"), lit("]")),
            )

        violations.append(
            flatten(transform(_read(value, "array<variant>"), validate_item))
        )
    return flatten(array_compact(array(array().cast("array<string>"), *violations)))
