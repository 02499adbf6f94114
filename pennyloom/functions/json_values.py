"""Strict JSON parsing and serialization.

Documents are parsed once into Spark's VARIANT, which preserves each value's type. This distinguishes ``5`` from
``"5"`` and a missing key from a JSON null, which a typed ``from_json`` cannot.
"""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    xxhash64,
)

INTEGER = "BIGINT"
BOOLEAN = "BOOLEAN"
STRING = "STRING"
JSON_NULL = "VOID"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(text: Column) -> Column:
    """Parse a string as a VARIANT, returning null unless it is exactly one JSON document.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is
    wrapped in an array with its own hash appended as a sentinel. If the sentinel is not parsed as the
    second element, the input had trailing content.
    """
    sentinel = xxhash64(text).cast("string")
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    validated = F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "string") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def parse_array_at(text: Column, path: str) -> Column:
    """Parse the array at a dotted path; null if there is none or ``text`` is not exactly one JSON document.

    Each element is parsed as a separate VARIANT, so the VARIANT size limit does not apply to the whole document.
    Trailing content is detected with a sentinel, as in ``parse_document``.
    """
    path_parts = path.split(".")
    sentinel = xxhash64(text)
    nested_type = reduce(
        lambda acc, name: f"struct<`{name}`: {acc}>",
        reversed(path_parts[1:]),
        "array<variant>",
    )
    wrapped = concat(
        lit("["), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped,
        f"array<struct<`{path_parts[0]}`: {nested_type}, _seal: long>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(array(parsed), lambda pair: get(pair, 1)["_seal"] == sentinel)
    return reduce(getitem, path_parts, get(get(validated, 0), 0))


def get_member(value: Column, path: str, data_type: str = "variant") -> Column:
    """Return the member at a dotted path, or null. Reading a non-string member as a string returns its JSON text."""
    return try_variant_get(value, f"$.{path}", data_type)


def members(value: Column) -> Column:
    """Return a JSON object as a map of variants, or null for any other value."""
    return try_variant_get(value, "$", "map<string,variant>")


def get_array_elements(value: Column) -> Column:
    """Return a JSON array's elements as variants, or null for any other value."""
    return try_variant_get(value, "$", "array<variant>")


def is_json_type(value: Column, json_type: str) -> Column:
    """Check whether a value has the given JSON type, such as ``INTEGER``; null if the value is missing."""
    return schema_of_variant(value) == json_type


def is_null_or_json_type(value: Column, json_type: str) -> Column:
    """Check whether a value is missing, JSON null or of the given JSON type."""
    return coalesce(schema_of_variant(value), lit(JSON_NULL)).isin(JSON_NULL, json_type)


def json_text(value: Column | str) -> Column:
    """Serialize a struct, array or map to JSON, preserving null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
