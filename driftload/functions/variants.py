"""Strict JSON parsing and typed access to the parsed values, using Spark's ``variant`` type."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    concat,
    expr,
    is_valid_utf8,
    lit,
    schema_of_variant,
    struct,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from driftload.functions.expressions import let

# The type that a JSON object is cast to in order to access its entries.
VARIANT_MAP_TYPE = "map<string,variant>"

NUMBER_KINDS = ("integer", "float")
SCALAR_KINDS = ("string", "boolean", *NUMBER_KINDS)
# The JSON kinds that each column type can represent faithfully.
COMPATIBLE_KINDS = {
    "string": ("string",),
    "boolean": ("boolean",),
    "bigint": ("integer",),
    "double": NUMBER_KINDS,
}
# The type that Spark infers for each JSON kind.
TYPE_OF_KIND = {
    "string": "string",
    "boolean": "boolean",
    "integer": "bigint",
    "float": "double",
    "object": "struct",
    "array": "array",
    "null": "void",
}

_PLAIN_KEY = re.compile(r"[\w .-]+")

# Maps the first two letters of a Spark type name to its JSON kind.
_KIND_BY_TYPE_PREFIX = """map(
    'ST', 'string', 'BI', 'integer', 'DE', 'float', 'DO', 'float',
    'BO', 'boolean', 'VO', 'null', 'OB', 'object', 'AR', 'array')"""


def parse_strict(text: Column) -> Column:
    """Parse ``text`` as exactly one strictly valid JSON value; null if it is anything else.

    Spark's parser is strict and even rejects duplicate keys, but stops reading after the first
    value. To detect trailing content, the text is wrapped in an array with its own hash appended
    as a sentinel. The sentinel is the second element only if the text was exactly one value.
    """
    sentinel = xxhash64(text)
    pair = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    return let(
        pair,
        lambda parsed: when(
            (try_variant_get(parsed, "$[1]", "bigint") == sentinel)
            & is_valid_utf8(text),
            variant_get(parsed, "$[0]", "variant"),
        ),
    )


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object. Unlike ``kind_of``, this skips its contents."""
    return value.try_cast("struct<>").isNotNull()


def array_length(value: Column, keys: Sequence[str] = ()) -> Column:
    """Return the length of the JSON array at path ``keys``; null if it is not an array."""
    return array_size(member(value, keys, "array<struct<>>")).cast("bigint")


def kind_of(value: Column) -> Column:
    """Return the JSON kind of the value.

    One of ``string``, ``boolean``, ``integer``, ``float``, ``null``, ``object`` or ``array``.
    An integer is a literal without fraction or exponent that fits in 64 bits, so 9.0 is a float.
    """
    return expr(_KIND_BY_TYPE_PREFIX)[substring(schema_of_variant(value), 1, 2)]


def member(value: Column, keys: Sequence[str], data_type: str = "variant") -> Column:
    """Extract the field at path ``keys`` as ``data_type``; null if missing or the cast fails."""
    path = "$"
    for key in keys:
        if _PLAIN_KEY.fullmatch(key):
            path += f'["{key}"]'
        else:
            # Variant paths have no escaping, so look up keys with special characters via a map.
            value = try_variant_get(value, path, VARIANT_MAP_TYPE)[key]
            path = "$"
    return try_variant_get(value, path, data_type)


def get_field_as_text(value: Column, keys: Sequence[str] = ()) -> Column:
    """Return the field at path ``keys`` as text, serializing non-strings as compact JSON."""
    text = member(value, keys, "string")
    lost_fraction = text.rlike(r"\A-?\d{1,18}\z") & (
        kind_of(member(value, keys)) == "float"
    )
    return when(lost_fraction, concat(text, lit(".0"))).otherwise(text)


def get_typed_field(value: Column, keys: Sequence[str], data_type: str) -> Column:
    """Return the field at path ``keys``; null if its kind is incompatible with ``data_type``."""
    is_compatible = kind_of(member(value, keys)).isin(*COMPATIBLE_KINDS[data_type])
    return when(is_compatible, member(value, keys, data_type))


def cast_to_declared_type(
    value: Column, declared_type: DataType, keys: Sequence[str] = ()
) -> Column:
    """Cast the value to a declared type, field by field. Key matching is case-sensitive.

    String fields accept any value, serialized as JSON if necessary. For other types, an
    incompatible value becomes null without affecting sibling fields or elements.
    """
    if isinstance(declared_type, StructType):
        fields = (
            cast_to_declared_type(value, f.dataType, (*keys, f.name)).alias(f.name)
            for f in declared_type
        )
        return when(member(value, keys, "struct<>").isNotNull(), struct(*fields))
    if isinstance(declared_type, ArrayType):
        elements = member(value, keys, "array<variant>")
        return transform(
            elements,
            lambda element: cast_to_declared_type(element, declared_type.elementType),
        )
    if isinstance(declared_type, StringType):
        return get_field_as_text(value, keys)
    return get_typed_field(value, keys, declared_type.simpleString())


def text_value(value: Column, kind: Column) -> Column:
    """Cast a JSON string or boolean to string; null for other kinds."""
    return when(kind.isin("string", "boolean"), value.cast("string"))


def number_value(value: Column, kind: Column) -> Column:
    """Cast a JSON number to the nearest double; null for other kinds."""
    return when(kind.isin(*NUMBER_KINDS), value.cast("double"))
