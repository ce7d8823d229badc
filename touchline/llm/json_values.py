"""Strict parsing, canonical serialisation and schema validation for small JSON values, such as tool call arguments."""

import json
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import chain, repeat
from operator import ge, gt, le, lt

Schema = Mapping | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Supported JSON Schema keywords: range and size limits, subschemas, other validation keywords, and annotations.
_NUMBER_LIMITS = {
    "minimum": ge,
    "maximum": le,
    "exclusiveMinimum": gt,
    "exclusiveMaximum": lt,
}
_LIMITS = {
    int: _NUMBER_LIMITS,
    float: _NUMBER_LIMITS,
    str: {"minLength": ge, "maxLength": le},
    list: {"minItems": ge, "maxItems": le},
    dict: {"minProperties": ge, "maxProperties": le},
}
_SINGLE_SCHEMA_KEYWORDS = ("items", "additionalProperties", "not")
_SCHEMA_LIST_KEYWORDS = ("allOf", "anyOf", "oneOf", "prefixItems")
_SCHEMA_MAP_KEYWORDS = ("properties", "$defs", "definitions")
_OTHER_VALIDATION_KEYWORDS = (
    "$ref",
    "type",
    "enum",
    "const",
    "required",
    "pattern",
    "multipleOf",
    "uniqueItems",
)
_ANNOTATION_KEYWORDS = (
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
)
_SUPPORTED_KEYWORDS = set(_ANNOTATION_KEYWORDS).union(
    _SINGLE_SCHEMA_KEYWORDS,
    _SCHEMA_LIST_KEYWORDS,
    _SCHEMA_MAP_KEYWORDS,
    _OTHER_VALIDATION_KEYWORDS,
    *_LIMITS.values(),
)
_ENCODER = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False
)


def _parse_number(literal: str) -> float | int:
    value = float(literal)
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _build_object(pairs: list[tuple[str, object]]) -> dict:
    if len(obj := dict(pairs)) < len(pairs):
        raise ValueError("an object repeats a key")
    return obj


def parse(text: str) -> object:
    """Parse JSON, converting whole numbers to integers. Raise ValueError if the text has no canonical form."""
    try:
        value = json.loads(
            text, parse_float=_parse_number, object_pairs_hook=_build_object
        )
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("the value is nested too deeply") from error
    return value


def canonical(value: object) -> str:
    """Serialise to JSON with sorted keys, no whitespace and minimal escaping, so equal values give equal strings."""
    return _ENCODER.encode(value)


def require_supported(schema: Schema) -> None:
    """Raise ValueError if a schema uses a keyword or a reference that ``find_violations`` would not enforce."""
    subschemas = [schema]
    for subschema in subschemas:
        if isinstance(subschema, bool):
            continue
        if not isinstance(subschema, Mapping):
            raise ValueError(f"not a JSON Schema: {subschema!r}")
        if unsupported := set(subschema) - _SUPPORTED_KEYWORDS:
            raise ValueError(
                f"unsupported JSON Schema keywords: {', '.join(sorted(unsupported))}"
            )
        if "$ref" in subschema:
            _resolve_ref(subschema["$ref"], schema)
        subschemas += [
            subschema[keyword]
            for keyword in _SINGLE_SCHEMA_KEYWORDS
            if keyword in subschema
        ]
        subschemas += [
            child
            for keyword in _SCHEMA_LIST_KEYWORDS
            for child in subschema.get(keyword, ())
        ]
        subschemas += [
            child
            for keyword in _SCHEMA_MAP_KEYWORDS
            for child in subschema.get(keyword, {}).values()
        ]


def find_violations(value: object, schema: Schema) -> list[str]:
    """Validate a parsed value against a JSON Schema and return each violation as its path and keyword."""
    try:
        return list(_iter_violations(value, schema, schema, "$"))
    except RecursionError:
        return ["$: nested too deeply"]


def _resolve_ref(reference: str, root: Schema) -> Schema:
    """Resolve a ``$ref`` to the root schema or one of its definitions. Remote references are never fetched."""
    match reference.split("/"):
        case ["#"]:
            return root
        case ["#", "$defs" | "definitions" as section, name] if name in root.get(
            section, {}
        ):
            return root[section][name]
    raise ValueError(f"unsupported JSON Schema reference: {reference}")


def _iter_violations(
    value: object, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    if isinstance(schema, bool):
        yield from () if schema else (f"{path}: not allowed",)
        return
    allowed_types = schema.get("type", _TYPES)
    if not any(
        type(value) in _TYPES[type_name]
        for type_name in (
            [allowed_types] if isinstance(allowed_types, str) else allowed_types
        )
    ):
        yield f"{path}: type"
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _satisfies_keyword(value, keyword, constraint, root)
    )
    if "$ref" in schema:
        yield from _iter_violations(
            value, _resolve_ref(schema["$ref"], root), root, path
        )
    for subschema in schema.get("allOf", ()):
        yield from _iter_violations(value, subschema, root, path)
    if isinstance(value, list):
        item_schemas = chain(
            schema.get("prefixItems", ()), repeat(schema.get("items", True))
        )
        for index, (item, subschema) in enumerate(zip(value, item_schemas)):
            yield from _iter_violations(item, subschema, root, f"{path}[{index}]")
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from _iter_violations(value[name], subschema, root, f"{path}.{name}")


def _satisfies_keyword(
    value: object, keyword: str, constraint: object, root: Schema
) -> bool:
    """Check a value against one keyword. Keywords that apply to its children or to other types always pass."""

    def equals(other: object) -> bool:
        return value == other and isinstance(value, bool) == isinstance(other, bool)

    def matches_schema(schema: Schema) -> bool:
        return not any(_iter_violations(value, schema, root, "$"))

    if compare := _LIMITS.get(type(value), {}).get(keyword):
        return compare(
            value if isinstance(value, int | float) else len(value), constraint
        )
    match keyword:
        case "const":
            return equals(constraint)
        case "enum":
            return any(map(equals, constraint))
        case "anyOf":
            return any(map(matches_schema, constraint))
        case "oneOf":
            return sum(map(matches_schema, constraint)) == 1
        case "not":
            return not matches_schema(constraint)
        case "pattern" if isinstance(value, str):
            return re.search(constraint, value) is not None
        case "multipleOf" if type(value) in _TYPES["number"]:
            return Fraction(str(value)) % Fraction(str(constraint)) == 0
        case "uniqueItems" if constraint and isinstance(value, list):
            return len(set(map(canonical, value))) == len(value)
    return True
