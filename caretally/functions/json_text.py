"""Helpers for strict JSON parsing and for serializing JSON with sorted keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from caretally.functions import ColumnOrName, evaluate_once

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "trouble",
}


def with_parsed_json(
    df: DataFrame, text: ColumnOrName, schema: str, output_col: str
) -> DataFrame:
    """Add a struct column parsed from ``text`` using ``schema``; null unless the text is exactly one valid JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel, which is the second element only if the text is exactly one value. Both the array and the
    sentinel use a random key, so the input cannot close the array and spoof them.

    ``from_json`` is the fast path, but it does not distinguish malformed JSON from a field type mismatch.
    The few records that it flags as corrupt fall back to the variant parser.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    element_schema = schema.replace("struct<", f"struct<{_SENTINEL_KEY}: boolean, ", 1)
    envelope_schema = (
        f"struct<{_SENTINEL_KEY}: array<{element_schema}>, trouble: string>"
    )
    fast_parsed = col("_quick")
    parsed = col("_parsed")
    parsed_with_fallback = when(fast_parsed["trouble"].isNull(), fast_parsed).otherwise(
        try_variant_get(try_parse_json(envelope), "$", envelope_schema)
    )
    is_single_value = (size(parsed[_SENTINEL_KEY]) == 2) & get(
        parsed[_SENTINEL_KEY], 1
    )[_SENTINEL_KEY]
    document = when(
        is_single_value, get(parsed[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY)
    )
    return (
        df.withColumn(
            "_quick", from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("_parsed", evaluate_once(parsed_with_fallback))
        .select(*df.columns, document.alias(output_col))
    )


def sort_struct_fields(value: Column, data_type: DataType) -> Column:
    """Recursively sort struct fields by name, including structs nested in arrays."""
    if isinstance(data_type, StructType):
        fields = sorted(data_type.fields, key=lambda field: field.name)
        field_cols = [
            sort_struct_fields(value[f.name], f.dataType).alias(f.name) for f in fields
        ]
        return when(value.isNotNull(), struct(*field_cols))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: sort_struct_fields(element, data_type.elementType)
        )
    return value
