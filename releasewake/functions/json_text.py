"""Strict JSON parsing for string columns.

Spark's parser returns the same text for the string "7" and the number 7, and reformats floats. To
avoid this, strings are prefixed with a one-character type tag before parsing, and floats are
converted to strings with a different tag. The resulting *raw values* preserve their JSON type and
original formatting regardless of session configuration. For duplicate keys, the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_TAG, _NUMBER_TAG = "s", "d"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_ANY_FRACTION = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"
_FRACTION = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+|-0)(?=\s*+[,\]}])"
)
_UP_TO_FRACTION = (
    rf'\G((?:[^"\d-]++|"{_STRING_BODY}"|(?!{_FRACTION})-?\d++)*+)({_FRACTION})'
)
_TAGGED_VALUE_PATTERN = rf'"{_NUMBER_TAG}([^"]*+)"|("){_STRING_TAG}({_STRING_BODY}")'
_TYPE_BY_FIRST_CHAR = {
    _STRING_TAG: "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def parse_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields as raw values, or null if ``text`` is not exactly one JSON object."""
    return _parse_complete_object(
        text, _build_string_schema(field_names, _STRING_TAG)
    ).cast(_build_string_schema(field_names))


def members(value: Column, field_names: Sequence[str]) -> Column:
    """Extract the given fields of a raw JSON object as raw values, or null for other types."""
    parsed = F.from_json(
        F.when(value.startswith("{"), value),
        _build_string_schema(field_names, _STRING_TAG),
    )
    return parsed.cast(_build_string_schema(field_names))


def array_elements(value: Column) -> Column:
    """Extract the elements of a raw JSON array as raw values, or null for other types."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def top_level_fields(text: Column) -> Column:
    """Return the ``key`` and raw ``value`` of each top-level field, or null for non-objects."""
    entries = F.map_entries(
        _parse_complete_object(text, MapType(StringType(), StringType()))
    )
    return F.transform(
        entries, lambda entry: entry.withField("key", _strip_type_tag(entry["key"]))
    )


def deduplicate_keys(fields: Column) -> Column:
    """Deduplicate `top_level_fields` entries by key, keeping the last occurrence."""
    keys = fields["key"]
    deduplicated = F.filter(
        fields,
        lambda field, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), field["key"]
        ),
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(fields)


def json_type(value: Column) -> Column:
    """Return the JSON type of a raw value: string, number, boolean, object, array or null."""
    type_expr = F.when(value.isNull(), "null")
    for first_char, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_expr = type_expr.when(value.startswith(first_char), type_name)
    return type_expr.otherwise("number")


def string_value(value: Column) -> Column:
    """Return a raw value as a string, or null if it is not a JSON string."""
    return F.when(value.startswith(_STRING_TAG), _strip_type_tag(value))


def integer_value(value: Column) -> Column:
    """Return a raw value as a long, or null if it is not a 64-bit JSON integer."""
    # Integers are the only raw values that start with a sign or digit, which sort before ":".
    is_integer = value < ":"
    return F.when(is_integer, value.try_cast("long")).when(
        value == f"{_NUMBER_TAG}-0", 0
    )


def boolean_value(value: Column) -> Column:
    """Return a raw value as a boolean, or null if it is not a JSON boolean."""
    return F.when(value.isin("true", "false"), value == "true")


def text_value(value: Column) -> Column:
    """Return `string_value` for strings, otherwise compact JSON with original number formatting."""
    is_tagged = value.startswith(_STRING_TAG) | value.startswith(_NUMBER_TAG)
    return F.when(is_tagged, _strip_type_tag(value)).otherwise(
        F.regexp_replace(value, _TAGGED_VALUE_PATTERN, "$1$2$3")
    )


def typed_value(value: Column, data_type: DataType) -> Column:
    """Convert a raw value to a string, boolean or integer type, or null if it is incompatible."""
    if data_type == StringType():
        return text_value(value)
    return (
        boolean_value(value)
        if data_type == BooleanType()
        else integer_value(value).try_cast(data_type)
    )


def _parse_complete_object(text: Column, data_type: DataType) -> Column:
    """Parse a single JSON object, returning null if it is malformed or has trailing content.

    Spark's parser stops at the first closing brace and continues past errors. To detect both, the
    text is wrapped in an outer object whose sentinel key must be reached with no errors or extra
    keys.
    """
    wrapped_json = F.concat(
        F.lit('{"keys":{"text":'), _add_type_tags(text), F.lit(',"end":null}}')
    )
    schema = (
        StructType()
        .add("keys", MapType(StringType(), data_type))
        .add("error", StringType())
    )
    parsed = F.from_json(
        wrapped_json, schema, STRICT_JSON | {"columnNameOfCorruptRecord": "error"}
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["error"].isNull() & (
            F.map_keys(wrapper["keys"]) == F.lit(["text", "end"])
        )
        return F.when(is_valid, wrapper["keys"]["text"])

    return F.get(F.transform(F.array(parsed), unwrap), 0)


def _add_type_tags(text: Column) -> Column:
    with_string_tags = F.regexp_replace(
        text, f'"({_STRING_BODY}"?)', f'"{_STRING_TAG}$1'
    )
    with_number_tags = F.regexp_replace(
        with_string_tags, _UP_TO_FRACTION, f'$1"{_NUMBER_TAG}$2"'
    )
    return F.when(text.rlike(_ANY_FRACTION), with_number_tags).otherwise(
        with_string_tags
    )


def _strip_type_tag(value: Column) -> Column:
    return F.substr(value, F.lit(2))


def _build_string_schema(field_names: Sequence[str], tag: str = "") -> StructType:
    return StructType([StructField(tag + name, StringType()) for name in field_names])
