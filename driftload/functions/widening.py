"""Type widening rules for resolving column type conflicts, and the casts that apply them."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, struct, to_json, transform, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

# A double represents every integer up to this magnitude exactly; larger ones may be rounded.
MAX_EXACT_DOUBLE_INT = 2**53

_INTEGER_TEXT = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_TEXT = r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type that can represent the values of both types.

    Integers widen to bigint, other numbers to double, structs field by field and arrays by element
    type. Any other conflict falls back to string.
    """

    def both_are(type_class: type) -> bool:
        return isinstance(left, type_class) and isinstance(right, type_class)

    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if both_are(IntegralType):
        return LongType()
    if both_are(NumericType):
        return DoubleType()
    if both_are(ArrayType):
        return ArrayType(wider_type(left.elementType, right.elementType))
    if both_are(StructType):
        return wider_schema(left, right)
    return StringType()


def wider_schema(left: StructType, right: StructType) -> StructType:
    """Merge two schemas, widening conflicting types and sorting fields by name.

    Names are matched case-insensitively, and the casing from ``left`` is kept.
    """
    fields: dict[str, StructField] = {}
    for field in (*left, *right):
        existing = fields.get(field.name.lower(), field)
        widened_type = wider_type(existing.dataType, field.dataType)
        fields[field.name.lower()] = StructField(existing.name, widened_type)
    return StructType(sorted(fields.values(), key=lambda field: field.name))


def widen(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to a type returned by ``wider_type``. Never introduces nulls."""
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return when(
            value.isNotNull(), struct(*widen_fields(value.getField, source, target))
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return transform(
            value, lambda item: widen(item, source.elementType, target.elementType)
        )
    if isinstance(source, StructType | ArrayType | MapType):
        return to_json(value)
    if isinstance(source, DoubleType | FloatType) and isinstance(target, StringType):
        return _number_to_string(value)
    return value.cast(target)


def widen_fields(get_field, source: StructType, target: StructType) -> list[Column]:
    """Widen ``get_field(name)`` for each ``target`` field, using typed nulls for missing fields."""
    source_fields = {field.name.lower(): field for field in source}

    def widen_field(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            return lit(None).cast(target_field.dataType)
        return widen(
            get_field(source_field.name), source_field.dataType, target_field.dataType
        )

    return [
        widen_field(target_field).alias(target_field.name) for target_field in target
    ]


def cast_lossless(value: Column, source: DataType, target: DataType) -> Column:
    """Cast the value to ``target``; null if the conversion would be lossy or ambiguous."""
    converted = value.try_cast(target)
    if isinstance(target, StringType):
        return widen(value, source, target)
    if isinstance(source, StringType) and isinstance(target, NumericType):
        pattern = _INTEGER_TEXT if isinstance(target, IntegralType) else _NUMBER_TEXT
        return when(value.rlike(pattern), converted)
    if isinstance(source, NumericType) and isinstance(target, BooleanType):
        return when(value.isin(0, 1), converted)
    if isinstance(source, NumericType) and isinstance(target, IntegralType):
        # The double 2**63 casts to the maximum bigint and compares equal to it.
        in_range = True if isinstance(source, IntegralType) else value < float(2**63)
        return when((converted == value) & in_range, converted)
    if isinstance(source, BooleanType) and isinstance(target, NumericType):
        return lit(None).cast(target)
    return converted


def _number_to_string(number: Column) -> Column:
    """Format 9.0 as '9', so an integer gives the same string even if first widened to double."""
    decimal = number.try_cast("decimal(38,18)")
    digits = regexp_replace(decimal.try_cast("string"), r"\.?0+\z", "")
    return when(decimal.cast("double") == number, digits).otherwise(
        number.cast("string")
    )
