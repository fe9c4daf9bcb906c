"""Column expressions that validate VARIANT values against a JSON Schema.

The ``SUPPORTED_KEYWORDS`` are checked at any nesting depth. A schema that uses any other validation keyword, such
as ``$ref``, is rejected, so a value is never reported as valid because a rule was skipped.
"""

import json
import operator
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    concat,
    flatten,
    format_string,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    to_json,
    transform,
    when,
)

from tradegrid.llm.json_text import canonical

Schema = Mapping[str, Any] | bool

# Regexes matching the start of a serialized value of each JSON type.
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "number": r"-?\d",
    "boolean": "true|false",
    "null": "null",
}
# Maps each limit keyword to the JSON type it applies to and the comparison that detects a violation.
_LIMIT_KEYWORDS = {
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
SUPPORTED_KEYWORDS = {
    *_LIMIT_KEYWORDS,
    *"type enum const pattern items uniqueItems properties required additionalProperties allOf anyOf oneOf not".split(),
}
# Annotation keywords, which do not affect validation.
_ANNOTATION_KEYWORDS = set(
    "$comment $id $schema default deprecated description examples format title".split()
)


def violation_if(condition: Column, message: Column | str) -> Column:
    """Return an array containing ``message`` where ``condition`` is true, and an empty array otherwise."""
    return when(condition, array(lit(message))).otherwise(array().cast("array<string>"))


def has_type(value: Column, *type_names: str) -> Column:
    """Check whether a VARIANT value has one of the given JSON types. The result is null for a missing value."""
    patterns = [
        r"-?\d+$" if name == "integer" else _TYPE_PATTERNS[name] for name in type_names
    ]
    return (canonical(value) if "integer" in type_names else to_json(value)).rlike(
        f"^({'|'.join(patterns)})"
    )


def _cast_if_type(value: Column, type_name: str) -> Column:
    sql_types = {
        "object": "map<string, variant>",
        "array": "array<variant>",
        "string": "string",
        "number": "double",
    }
    return when(has_type(value, type_name), value.try_cast(sql_types[type_name]))


def _is_one_of(value: Column, options: list) -> Column:
    canonical_options = transform(
        parse_json(lit(json.dumps(options))).cast("array<variant>"), canonical
    )
    return array_contains(canonical_options, canonical(value))


def _object_violations(fields: Column, schema: Schema, path: Column) -> list[Column]:
    def field_path(name: Column | str) -> Column:
        return concat(path, lit("."), lit(name))

    properties = schema.get("properties", {})
    extra_schema = schema.get("additionalProperties", True)
    violations = [
        violation_if(
            ~map_contains_key(fields, name),
            format_string("missing %s", field_path(name)),
        )
        for name in schema.get("required", ())
    ]
    violations += [
        find_violations(fields[name], subschema, field_path(name))
        for name, subschema in properties.items()
    ]
    if extra_schema is not True:
        extra_keys = array_except(
            map_keys(fields), lit(list(properties)).cast("array<string>")
        )
        violations.append(
            flatten(
                transform(
                    extra_keys,
                    lambda key: find_violations(
                        fields[key], extra_schema, field_path(key)
                    ),
                )
            )
        )
    return violations


def _value_violation_conditions(
    value: Column, schema: Schema
) -> list[tuple[Column, str]]:
    """Return (violation condition, message template) pairs for the value as a whole. Each template takes its path."""

    def count_matches(subschemas: list[Schema]) -> Column:
        matches = [
            (size(find_violations(value, subschema)) == 0).cast("int")
            for subschema in subschemas
        ]
        return when(value.isNotNull(), sum(matches))

    def violates_uniqueness(require_unique: bool) -> Column:
        items = transform(_cast_if_type(value, "array"), canonical)
        return lit(require_unique) & (size(array_distinct(items)) < size(items))

    checks = {
        "type": (
            lambda names: ~has_type(
                value, *([names] if isinstance(names, str) else names)
            ),
            "wrong type of %s",
        ),
        "enum": (lambda options: ~_is_one_of(value, options), "unlisted value of %s"),
        "const": (
            lambda expected: ~_is_one_of(value, [expected]),
            "unlisted value of %s",
        ),
        "pattern": (
            lambda pattern: ~_cast_if_type(value, "string").rlike(pattern),
            "wrong form of %s",
        ),
        "uniqueItems": (violates_uniqueness, "repeated item in %s"),
        "anyOf": (
            lambda subschemas: count_matches(subschemas) == 0,
            "%s fits no alternative",
        ),
        "oneOf": (
            lambda subschemas: count_matches(subschemas) != 1,
            "%s fits no single alternative",
        ),
        "not": (
            lambda subschema: count_matches([subschema]) == 1,
            "excluded value of %s",
        ),
    }
    conditions = [
        (check(schema[keyword]), template)
        for keyword, (check, template) in checks.items()
        if keyword in schema
    ]
    for keyword, (type_name, violates) in _LIMIT_KEYWORDS.items():
        if keyword in schema:
            typed = _cast_if_type(value, type_name)
            actual = (
                typed
                if type_name == "number"
                else length(typed) if type_name == "string" else size(typed)
            )
            conditions.append(
                (
                    typed.isNotNull() & violates(actual, float(schema[keyword])),
                    "%s out of range",
                )
            )
    return conditions


def find_violations(value: Column, schema: Schema, path: Column | str = "$") -> Column:
    """Return an array of messages describing how ``value`` violates ``schema``; empty if it is valid or missing."""
    path = lit(path)
    if isinstance(schema, bool):
        return violation_if(
            value.isNotNull() & (not schema), format_string("unexpected %s", path)
        )
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"schema keywords that cannot be checked: {', '.join(sorted(unsupported))}"
        )
    violations = [
        violation_if(condition, format_string(template, path))
        for condition, template in _value_violation_conditions(value, schema)
    ]
    violations += _object_violations(_cast_if_type(value, "object"), schema, path)
    violations += [
        find_violations(value, subschema, path) for subschema in schema.get("allOf", ())
    ]
    if "items" in schema:
        items = _cast_if_type(value, "array")
        item_path = concat(path, lit("[]"))
        violations.append(
            flatten(
                transform(
                    items,
                    lambda item: find_violations(item, schema["items"], item_path),
                )
            )
        )
    return flatten(array_compact(array(*violations).cast("array<array<string>>")))
