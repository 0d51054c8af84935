"""Compile JSON Schemas to column expressions that validate variant values in the JVM."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

_VALIDATION_KEYWORDS = frozenset(
    "type enum minimum maximum minLength maxLength pattern minItems maxItems items "
    "required properties additionalProperties".split()
)
_ANNOTATION_KEYWORDS = frozenset(
    "$schema title description default examples format".split()
)


def first_violation(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return `<path>: <violated keyword>`, or null if the variant `value` is absent or valid.

    Raises ValueError for unsupported keywords, so that no constraint is silently skipped.
    """
    if unknown := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported keywords at {path}: {', '.join(sorted(unknown))}"
        )
    errors = [
        F.when(failed, f"{path}: {keyword}")
        for keyword, failed in _keyword_checks(value, schema)
    ]
    return F.coalesce(
        *errors, *_nested_violations(value, schema, path), F.lit(None).cast("string")
    )


def _keyword_checks(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    text = F.to_json(value)
    number = F.when(text.rlike("^[-0-9]"), _try_cast_variant(value, "double"))
    string = F.when(text.startswith('"'), _try_cast_variant(value, "string"))
    elements = _try_cast_variant(value, "array<variant>")
    members = _try_cast_variant(value, "map<string,variant>")

    if "type" in schema:
        is_type = {
            "object": text.startswith("{"),
            "array": text.startswith("["),
            "string": text.startswith('"'),
            "number": number.isNotNull(),
            "integer": (number % 1).eqNullSafe(0),
            "boolean": text.isin("true", "false"),
            "null": text == "null",
        }
        names = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield "type", text.isNotNull() & ~F.array_max(
            F.array(*(is_type[name] for name in names))
        )
    if "enum" in schema:
        allowed = (
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        )
        yield "enum", ~text.isin(*allowed)
    for lower, upper, actual in (
        ("minimum", "maximum", number),
        ("minLength", "maxLength", F.length(string)),
        ("minItems", "maxItems", F.array_size(elements)),
    ):
        if lower in schema:
            yield lower, actual < schema[lower]
        if upper in schema:
            yield upper, actual > schema[upper]
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    for name in schema.get("required", ()):
        yield f"required {name}", ~F.map_contains_key(members, name)
    if schema.get("additionalProperties") is False:
        yield "additionalProperties", F.array_size(
            _additional_property_values(members, schema)
        ) > 0


def _nested_violations(value: Column, schema: Schema, path: str) -> Iterator[Column]:
    members = _try_cast_variant(value, "map<string,variant>")
    for name, subschema in schema.get("properties", {}).items():
        yield first_violation(members[name], subschema, f"{path}.{name}")
    if isinstance(extra_schema := schema.get("additionalProperties"), Mapping):
        yield _any_violation(
            _additional_property_values(members, schema), extra_schema, f"{path}.*"
        )
    if "items" in schema:
        yield _any_violation(
            _try_cast_variant(value, "array<variant>"), schema["items"], f"{path}[]"
        )


def _any_violation(values: Column, schema: Schema, path: str) -> Column:
    return F.array_min(
        F.transform(values, lambda value: first_violation(value, schema, path))
    )


def _additional_property_values(members: Column, schema: Schema) -> Column:
    declared = list(schema.get("properties", {}))
    return F.map_values(F.map_filter(members, lambda name, _: ~name.isin(declared)))


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return F.try_variant_get(value, "$", data_type)
