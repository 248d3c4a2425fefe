"""Strict base64 and JSON encoding and decoding. Malformed input returns null and never fails a task."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_extract,
    replace,
    schema_of_variant,
    size,
    to_json,
    try_to_binary,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from triagekit.functions.columns import ColumnOrName, as_column, evaluate_once

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomize the field name so that input data cannot spoof the sentinel element.
_SENTINEL_FIELD = f"last_{uuid.uuid4().hex}"


def decode_base64(text: ColumnOrName) -> Column:
    """Decode strict base64 to bytes: standard alphabet only, padded to a multiple of four characters."""
    text = as_column(text)
    padding = when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    # Spark accepts whitespace and missing padding. Detect both by comparing the decoded and encoded lengths.
    return evaluate_once(
        try_to_binary(text, lit("base64")),
        lambda decoded: when(
            (octet_length(decoded) + padding) / 3 == octet_length(text) / 4, decoded
        ),
    )


def encode_base64(text: ColumnOrName) -> Column:
    """Encode a string's UTF-8 bytes as strict base64, removing the line breaks that Spark inserts."""
    return replace(base64(as_column(text).cast("binary")), lit("\r\n"))


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def parse_json_object(
    text: ColumnOrName, schema: StructType | MapType, raw_line_breaks: bool = False
) -> Column:
    """Parse a string that is exactly one JSON object, returning null for any other input.

    ``from_json`` alone ignores trailing content and parses truncated JSON as a row of nulls. Both are
    errors inside an array, so the input must form a valid two-element array with a trailing sentinel.
    """
    options = _STRICT_JSON | {"allowUnquotedControlChars": str(raw_line_breaks).lower()}
    is_struct = isinstance(schema, StructType)
    element_type = (
        StructType([*schema.fields, StructField(_SENTINEL_FIELD, StringType())])
        if is_struct
        else schema
    )

    def unwrap_object(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & get(elements, 1)[_SENTINEL_FIELD].isNotNull()
        return when(
            is_valid,
            elements[0].dropFields(_SENTINEL_FIELD) if is_struct else elements[0],
        )

    wrapped_json = concat(lit("["), text, lit(f',{{"{_SENTINEL_FIELD}": "1"}}]'))
    return evaluate_once(
        from_json(wrapped_json, ArrayType(element_type), options), unwrap_object
    )


def to_json_with_nulls(col: Column) -> Column:
    """Serialize a column to JSON, preserving null fields."""
    return to_json(col, {"ignoreNullFields": "false"})


def extract_braced_text(text: ColumnOrName) -> Column:
    """Return the substring from the first ``{`` to the last ``}``, or an empty string if there is no match."""
    return regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)


def json_type(col: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    return evaluate_once(
        schema_of_variant(col),
        lambda type_name: (
            when(type_name.isNull() | (type_name == "VOID"), "null")
            .when(type_name == "STRING", "string")
            .when(type_name == "BOOLEAN", "boolean")
            .when(type_name.startswith("ARRAY"), "array")
            .when(type_name.startswith("OBJECT"), "object")
            .otherwise("number")
        ),
    )
