"""Strict JSON parsing that requires the entire input to be well formed.

Spark's parsers stop after the first value and ignore trailing content. Here the text is wrapped
in an object with a trailing sentinel field, which the parser reaches only if the whole text is
valid. Any text that passes this check is decoded, and numbers read as strings keep their original
digits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    regexp_replace,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Matches potential numbers that Spark would reformat, such as 0.0001 to 1.0E-4.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?\d++[.eE])"

# Tagging turns the string "a" into ":a" and the number 1.50 into the string "1.50:".
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UNTAGGED_TOKEN_PATTERN = rf'"({_STRING_CONTENT_PATTERN})"|(-?\d[\d.eE+-]*+)'
_TAGGED_TOKEN_PATTERN = rf'("):({_STRING_CONTENT_PATTERN}")|"([^":]++):"'


def is_json_array(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON array, without decoding it. Never null."""
    return coalesce(
        _is_single_value(text, "[", "]") & _is_well_formed(text), lit(False)
    )


def parse_array(text: Column, schema: str) -> Column:
    """Parse a single well-formed JSON array as the array type ``schema``; otherwise return null."""
    return when(_is_single_value(text, "[", "]"), _parse_with_schema(text, schema))


def parse_object(text: Column, schema: str) -> Column:
    """Parse a single well-formed JSON object as the struct type ``schema``; otherwise return null."""
    return when(_is_single_value(text, "{", "}"), _parse_with_schema(text, schema))


def _parse_with_schema(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, setting only the mismatched values to null.

    ``from_json`` discards a whole array if one element has the wrong type, and rounds numbers
    that it reads as strings. The rare inputs affected fall back to recursive decoding.
    """
    parsed = from_json(
        _wrap_in_object(text),
        f"value {schema}, end boolean, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    tagged = regexp_replace(
        btrim(text, lit(" \t\r\n")), _UNTAGGED_TOKEN_PATTERN, '"$2:$1"'
    )
    fallback = _evaluate_once(
        tagged, lambda value: _decode_tagged_value(value, DataType.fromDDL(schema))
    )

    def resolve_value(result: Column) -> Column:
        is_lossless = (
            result["end"]
            & result["misfit"].isNull()
            & ~text.rlike(_LOSSY_NUMBER_PATTERN)
        )
        return when(is_lossless, result["value"]).when(_is_well_formed(text), fallback)

    return _evaluate_once(parsed, resolve_value)


def _decode_tagged_value(value: Column, data_type: DataType) -> Column:
    """Decode a tagged JSON value from a string to ``data_type``; return null on a type mismatch.

    The first and last characters identify the JSON type, so a string containing a serialised
    object is not mistaken for an object.
    """
    is_string = value.startswith(":")
    number = when(~is_string & value.endswith(":"), substring_index(value, ":", 1))
    untagged = regexp_replace(value, _TAGGED_TOKEN_PATTERN, "$1$2$3")
    if isinstance(data_type, StringType):
        return when(is_string, substr(value, lit(2))).otherwise(
            coalesce(number, untagged)
        )
    if isinstance(data_type, ArrayType):
        elements = when(value.startswith("["), from_json(value, "array<string>"))
        return transform(
            elements,
            lambda element: _decode_tagged_value(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        return when(value.startswith("{"), from_json(untagged, data_type))
    if not isinstance(data_type, StructType):
        return number.try_cast(data_type)

    def decode_fields(fields: Column) -> Column:
        return struct(
            *(
                _decode_tagged_value(fields[f":{f.name}"], f.dataType).alias(f.name)
                for f in data_type
            )
        )

    string_schema = StructType(
        [StructField(f":{name}", StringType()) for name in data_type.names]
    )
    return when(
        value.startswith("{"),
        _evaluate_once(from_json(value, string_schema), decode_fields),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, binding it as a lambda argument so it is evaluated only once."""
    return transform(array(value), func)[0]


def _wrap_in_object(text: Column) -> Column:
    return concat(lit('{"value":'), text, lit(',"end":true}'))


def _is_well_formed(text: Column) -> Column:
    return from_json(_wrap_in_object(text), "end boolean", _STRICT_JSON_OPTIONS)["end"]


def _is_single_value(text: Column, opening: str, closing: str) -> Column:
    """Reject other JSON types, and text like ``[],"x":[]`` that is valid only once wrapped."""
    has_one_closing_bracket = text.rlike(
        rf"\A\s*+\{opening}[^\{closing}]*+\{closing}\s*+\z"
    )
    is_single_element = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return has_one_closing_bracket | (
        text.rlike(rf"\A\s*+\{opening}") & is_single_element
    )
