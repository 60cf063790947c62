"""Strict JSON parsing and serialization.

``from_json`` coerces ``7`` to a string and cannot distinguish a null field from a missing one, so documents are parsed
as variants and each value is converted only if it has the expected JSON type.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from fleetsignals.functions.evaluation import bind
from fleetsignals.functions.numbers import finite_or_null
from fleetsignals.functions.times import parse_instant

ANY_VALUE = VariantType()
ANY_ARRAY = ArrayType(ANY_VALUE)
ANY_OBJECT = MapType(StringType(), ANY_VALUE)

# Timestamp formats for serialized records.
MILLISECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def parse(text: Column, schema: DataType = ANY_VALUE) -> Column:
    """Parse text containing exactly one JSON value that matches ``schema``. Return null otherwise.

    Spark's parser rejects bare NaN and duplicate keys, but ignores trailing content after the first value. To detect
    it, the text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the second element
    only if the text contains exactly one value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", schema.simpleString()),
        ),
    )


def to_variant_schema(schema: DataType) -> DataType:
    """Return ``schema`` with every non-struct type replaced by a variant."""
    if isinstance(schema, StructType):
        return StructType(
            [
                StructField(field.name, to_variant_schema(field.dataType))
                for field in schema
            ]
        )
    return ANY_VALUE


def type_name(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "string")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number")
    )


def is_string(value: Column) -> Column:
    """Return whether the JSON value is a string."""
    return F.schema_of_variant(value) == "STRING"


def as_string(value: Column) -> Column:
    """Extract a JSON string, returning null for any other type."""
    return F.when(is_string(value), value.try_cast("string"))


def parse_number(text: Column, kind: DataType) -> Column:
    """Parse ``text`` as numeric type ``kind``, returning null if it does not fit or would lose a fractional part."""
    double_value = text.try_cast("double")
    if isinstance(kind, DoubleType):
        return double_value
    decimal_value = text.try_cast("decimal(38,18)")
    integer_value = F.when(
        (double_value == F.rint(double_value))
        & (decimal_value == F.floor(decimal_value)),
        decimal_value.try_cast(kind),
    )
    return F.coalesce(text.try_cast(kind), integer_value)


def as_number(value: Column, kind: DataType) -> Column:
    """Extract a finite JSON number that fits ``kind``, returning null for any other value.

    Only such values parse as numbers when serialized back to JSON. This is also much faster than a variant cast.
    """
    return F.when(~F.is_variant_null(value), parse_number(F.to_json(value), kind))


def as_type(
    value: Column,
    kind: DataType,
    convert_number: Callable[[Column, DataType], Column] = as_number,
) -> Column:
    """Convert from ``to_variant_schema(kind)`` to ``kind``. Mistyped or out-of-range leaf values become null."""
    match kind:
        case StructType():
            fields = [
                as_type(value[field.name], field.dataType, convert_number).alias(
                    field.name
                )
                for field in kind
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case StringType():
            return as_string(value)
        case TimestampType():
            return bind(as_string(value), parse_instant)
        case BooleanType():
            return F.when(
                F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
            )
        case DoubleType() | IntegerType() | LongType():
            return convert_number(value, kind)
        case ArrayType(elementType=StringType()):
            return F.when(
                F.forall(value.try_cast(ANY_ARRAY), is_string), value.try_cast(kind)
            )
    raise TypeError(f"cannot read JSON as {kind.simpleString()}")


def omit_fields(fields: Column, excluded_keys: Sequence[str]) -> Column:
    """Drop the map entries whose keys are in ``excluded_keys``."""
    return F.map_filter(fields, lambda key, _: ~key.isin(*excluded_keys))


def may_have_lossy_number(text: Column) -> Column:
    """Return whether JSON text may contain a number that a variant alters: scientific, very long or negative zero."""
    return text.rlike(r"[:,\[]\s*+(?:-?[0-9.]++[eE]|-?[0-9.]{38}|-0[0.]*+(?![1-9]))")


def rewrite_preserving_numbers(
    text: Column, rewrite: Callable[[Column], Column]
) -> Column:
    """Parse valid JSON ``text`` and ``rewrite`` it as an array of JSON strings, preserving numeric literals exactly.

    Numbers are temporarily quoted and prefixed with the text's hash so that they cannot collide with real strings.
    """

    def rewrite_with_marker(marker: Column) -> Column:
        # Capture everything up to the next number outside a string, then the number itself.
        next_number_pattern = (
            r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
        )
        quoted_text = F.regexp_replace(
            text,
            F.lit(next_number_pattern),
            F.concat(F.lit('$1"'), marker, F.lit('$2"')),
        )
        marked_number_pattern = F.concat(F.lit('"'), marker, F.lit('([^"]*)"'))
        parts = bind(F.try_parse_json(quoted_text), rewrite)
        return F.transform(
            parts, lambda part: F.regexp_replace(part, marked_number_pattern, "$1")
        )

    return bind(F.md5(text), rewrite_with_marker)


def serialize_object(
    fields: Column, extras: Column | None = None, time_format: str = MILLISECOND_FORMAT
) -> Column:
    """Serialize a struct to JSON, including null fields, and append the fields of the JSON string ``extras``."""
    text = F.to_json(
        fields,
        {
            "ignoreNullFields": "false",
            "timestampFormat": time_format,
            "timeZone": "UTC",
        },
    )
    if extras is None:
        return text
    extras_suffix = F.regexp_replace(
        F.regexp_replace(extras, r"\A\s*\{\s*", ""), r'\A"', ',"'
    )
    return F.concat(
        F.left(text, F.length(text) - 1), F.coalesce(extras_suffix, F.lit("}"))
    )


def nullify_non_finite(value: Column, kind: DataType) -> Column:
    """Replace NaN and infinite values, which JSON cannot represent, with null. Recurses into nested structs."""
    if isinstance(kind, StructType):
        fields = [
            nullify_non_finite(value[field.name], field.dataType).alias(field.name)
            for field in kind
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return finite_or_null(value) if isinstance(kind, DoubleType) else value
