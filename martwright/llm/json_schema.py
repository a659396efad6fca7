"""Validate JSON values with Spark expressions against the subset of JSON Schema used by tool definitions."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    length,
    lit,
    map_filter,
    map_keys,
    map_values,
    parse_json,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

KEYWORDS = frozenset(
    "additionalProperties enum items maxItems maxLength maximum minItems minLength minimum pattern properties required "
    "type".split()
)
ANNOTATIONS = frozenset("$schema default description examples format title".split())

# Regexes matching the start of each JSON type's canonical serialization.
_TYPE_PATTERNS = {
    "array": r"\[",
    "boolean": "true|false",
    "integer": r"-?\d+$",
    "null": "null",
    "number": r"-?\d",
    "object": r"\{",
    "string": '"',
}


def violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return the schema violations of a variant ``value``, each as ``<path>: <keyword>``. A missing value has none.

    Unsupported keywords raise ``ValueError`` so that no constraint is silently skipped.
    """
    if unsupported := set(schema) - KEYWORDS - ANNOTATIONS:
        raise ValueError(
            f"The schema of {path} has unsupported keywords: {', '.join(sorted(unsupported))}"
        )
    keyword_errors = [
        when(~is_valid, f"{path}: {keyword}")
        for keyword, is_valid in _keyword_conditions(value, schema)
    ]
    errors = [array_compact(array(*keyword_errors).cast("array<string>"))]

    fields = _cast_variant(value, "object", "map<string,variant>")
    properties = schema.get("properties", {})
    for name, subschema in properties.items():
        errors.append(
            violations(try_element_at(fields, lit(name)), subschema, f"{path}.{name}")
        )
    if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
        additional_values = map_values(
            map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        errors.append(
            _validate_elements(additional_values, additional_schema, f"{path}.*")
        )
    if "items" in schema:
        errors.append(
            _validate_elements(
                _cast_variant(value, "array", "array<variant>"),
                schema["items"],
                f"{path}[]",
            )
        )
    return concat(*errors)


def _keyword_conditions(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield each keyword's condition on the value itself, which is null if the keyword applies to another type."""
    text = _cast_variant(value, "string", "string")
    keys = map_keys(_cast_variant(value, "object", "map<string,variant>"))
    if "type" in schema:
        yield "type", _is_json_type(
            value,
            *([schema["type"]] if isinstance(schema["type"], str) else schema["type"]),
        )
    if "enum" in schema:
        allowed = [
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        ]
        yield "enum", to_json(value).isin(allowed)
    if "pattern" in schema:
        yield "pattern", text.rlike(schema["pattern"])
    for name in schema.get("required", ()):
        yield f"required {name}", array_contains(keys, name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", forall(
            keys, lambda name: name.isin(list(schema.get("properties", ())))
        )
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", _cast_variant(value, "number", "double")),
        ("minLength", "maxLength", length(text)),
        (
            "minItems",
            "maxItems",
            array_size(_cast_variant(value, "array", "array<variant>")),
        ),
    ):
        if min_keyword in schema:
            yield min_keyword, actual >= schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual <= schema[max_keyword]


def _validate_elements(values: Column, schema: Mapping, path: str) -> Column:
    errors = array_distinct(
        flatten(transform(values, lambda element: violations(element, schema, path)))
    )
    return coalesce(errors, array().cast("array<string>"))


def _is_json_type(value: Column, *json_types: str) -> Column:
    return to_json(value).rlike(
        f"^(?:{'|'.join(_TYPE_PATTERNS[json_type] for json_type in json_types)})"
    )


def _cast_variant(value: Column, json_type: str, sql_type: str) -> Column:
    return when(_is_json_type(value, json_type), try_variant_get(value, "$", sql_type))
