"""Canonical JSON serialization and validation against a common subset of JSON Schema."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from itertools import chain

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to the types it applies to and a predicate on (value, keyword argument).
_LIMITS = {
    "minimum": (_TYPES["number"], operator.ge),
    "maximum": (_TYPES["number"], operator.le),
    "minLength": ((str,), lambda value, min_length: len(value) >= min_length),
    "maxLength": ((str,), lambda value, max_length: len(value) <= max_length),
    "pattern": ((str,), lambda value, pattern: re.search(pattern, value)),
    "minItems": ((list,), lambda value, min_items: len(value) >= min_items),
    "maxItems": ((list,), lambda value, max_items: len(value) <= max_items),
}
_KEYWORDS = {
    *_LIMITS,
    *("type", "enum", "required", "properties", "additionalProperties", "items"),
    *("title", "description", "default", "examples", "format", "$schema"),
}
_STRING_OR_BRACKET = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^\[\]{}"]++', re.DOTALL
)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is no finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _iter_levels(value: object) -> Iterator[list]:
    """Traverse a value breadth-first, yielding the values at each nesting depth."""
    level = [value]
    while level:
        yield level
        dict_values = [item.values() for item in level if isinstance(item, dict)]
        level = list(
            chain(*dict_values, *[item for item in level if isinstance(item, list)])
        )


def _build_object(pairs: list[tuple[str, object]]) -> dict:
    if len(fields := dict(pairs)) < len(pairs):
        raise ValueError("A key is given twice")
    return fields


_decode = json.JSONDecoder(
    parse_float=_parse_number,
    parse_constant=_parse_number,
    object_pairs_hook=_build_object,
).decode
_encode = json.JSONEncoder(
    sort_keys=True, separators=(",", ":"), ensure_ascii=False
).encode


def _decode_deep(text: str) -> object:
    """Decode iteratively, one container at a time, with ``[]`` placeholders for nested ones."""
    fragments, children, stack = [], [], []
    for token in _STRING_OR_BRACKET.findall(text):
        if token in ("[", "{"):
            stack.append((fragments, children))
            fragments, children = [], []
        fragments.append(token)
        if token in ("]", "}"):
            value = _decode("".join(fragments))
            keys = range(len(value)) if isinstance(value, list) else value
            for key, child in zip([key for key in keys if value[key] == []], children):
                value[key] = child
            fragments, children = stack.pop()
            fragments.append("[]")
            children.append(value)
    if stack or _decode("".join(fragments)) != []:
        raise ValueError("Not one closed container")
    return children[0]


def _encode_deep(value: object) -> str:
    """Encode iteratively, using a stack of literal strings and pending values in 1-tuples."""
    fragments, stack = [], [(value,)]
    while stack:
        match stack.pop():
            case str(text):
                fragments.append(text)
            case (dict(fields),) if fields:
                stack.append("}")
                for key in sorted(fields, reverse=True):
                    stack += (fields[key],), f"{_encode(key)}:", ","
                stack[-1] = "{"
            case (list(items),) if items:
                stack.append("]")
                for item in reversed(items):
                    stack += (item,), ","
                stack[-1] = "["
            case (leaf,):
                fragments.append(_encode(leaf))
    return "".join(fragments)


def parse_object(text: str) -> dict | None:
    """Parse a JSON object of any nesting depth, normalizing ``1.0`` and ``1e0`` to ``1``.

    Return None if the text is not a valid object, or has duplicate keys, which would lose a value.
    """
    try:
        try:
            value = _decode(text)
        except RecursionError:
            value = _decode_deep(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def canonical(value: object) -> str:
    """Serialize a value as canonical JSON: sorted keys, no extra whitespace, minimal escaping."""
    try:
        text = _encode(value)
    except RecursionError:
        text = _encode_deep(value)
    return _LONE_SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", text)


def reference(value: object) -> str | None:
    """Return the call ID of a ``{"$result": ID}`` reference, or None for any other value."""
    if (
        isinstance(value, dict)
        and len(value) == 1
        and type(value.get("$result")) in (str, int)
    ):
        return str(value["$result"])
    return None


def find_references(value: object) -> set[str]:
    """Return the IDs of all calls referenced in a value, at any depth."""
    return set(map(reference, chain.from_iterable(_iter_levels(value)))) - {None}


def check_schema(schema: Mapping) -> None:
    """Raise ValueError if a schema uses keywords that :func:`iter_violations` does not support."""
    if unsupported := sorted(schema.keys() - _KEYWORDS):
        raise ValueError(f"Unsupported schema keywords: {unsupported}")
    subschemas = schema.get("items"), schema.get("additionalProperties")
    for subschema in (*schema.get("properties", {}).values(), *subschemas):
        if isinstance(subschema, Mapping):
            check_schema(subschema)


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``path:keyword`` for each schema violation. A reference may replace any value."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or reference(value) is not None:
        return
    type_names = schema.get("type", _TYPES)
    if not any(
        type(value) in _TYPES[name]
        for name in ([type_names] if type(type_names) is str else type_names)
    ):
        yield f"{path}:type"
        return
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path}:enum"
    for keyword, (types, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in types
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, dict):
        missing = [key for key in schema.get("required", ()) if key not in value]
        yield from (f"{path}.{key}:required" for key in missing)
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(key, additional_schema)
            yield from iter_violations(
                value[key], subschema, f"{path}.{canonical(key)[1:-1]}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
