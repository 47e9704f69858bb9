"""Parse raw records that each carry their own header (see :mod:`caretally.sources.landing`) into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_union,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    map_keys,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.delimited import get_field_at, get_field_by_name
from caretally.functions.text_types import TEXT_TYPES, violates_type, convert

RAW_FIELDS = "raw_fields"

_RECORD_COLUMNS = ("header", "line", "fields")


def matches_header_length() -> Column:
    """Return whether a record has as many fields as its header. Always true for the header placeholder row."""
    return col("line").isNull() | (size("fields") == size("header"))


def parse_by_position(records_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Parse fields into typed columns by position. Malformed records get nulls, with the raw line in ``bad_line``."""
    fields = {
        name: get_field_at("fields", position) for position, name in enumerate(schema)
    }
    is_malformed = size("fields") != len(schema)
    for name, type_name in schema.items():
        is_malformed |= violates_type(fields[name], type_name)
    checked_df = records_df.where(all_not_null("line")).withColumn(
        "bad_line", when(is_malformed, col("line"))
    )
    is_valid = col("bad_line").isNull()
    typed_cols = [
        when(is_valid, convert(fields[name], type_name)).alias(name)
        for name, type_name in schema.items()
    ]
    return checked_df.select("file_name", *typed_cols, "bad_line")


def parse_by_header(
    records_df: DataFrame, schema: Mapping[str, str], existing_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse one column per header name, as a string unless ``schema`` gives a type. Other columns pass through.

    Any string is a valid column name. A field is left unmapped only if it has no header entry, or its name is empty,
    duplicated, or collides case-insensitively with another column. Names in ``schema`` and the table's
    ``existing_cols`` take precedence. No data is lost: a record with unmapped fields also stores all its names and
    values in ``raw_fields``, which is otherwise null.
    """
    passthrough_cols = [
        name for name in records_df.columns if name not in _RECORD_COLUMNS
    ]
    names = _resolve_column_names(
        records_df,
        preferred=[*existing_cols, *schema],
        taken=[*passthrough_cols, RAW_FIELDS],
    )
    fields = {name: get_field_by_name("fields", "header", name) for name in names}
    mapped_count = size(array_intersect("header", lit(names).cast("array<string>")))
    raw_fields = arrays_zip("header", "fields").cast(
        "array<struct<name: string, value: string>>"
    )
    return records_df.where(all_not_null("line")).select(
        *passthrough_cols,
        *(
            (convert(field, schema[name]) if name in schema else field).alias(name)
            for name, field in fields.items()
        ),
        when(mapped_count < size("fields"), raw_fields).alias(RAW_FIELDS),
    )


def validate_schema(
    records_df: DataFrame, expected_schema: Mapping[str, str]
) -> DataFrame:
    """Return the ``status`` (missing, extra, mistyped or ok) and ``bad_values`` count for each file and column.

    Records whose field count does not match their header are not type-checked.
    """
    map_entries = []
    for name, type_name in expected_schema.items():
        is_invalid = matches_header_length() & violates_type(
            get_field_by_name("fields", "header", name), type_name
        )
        map_entries += [lit(name), count_if(is_invalid)]
    files_df = records_df.groupBy("file_name", "header").agg(
        create_map(*map_entries).alias("bad_by_column")
    )
    columns_df = files_df.withColumn(
        "column_name", explode(array_union(map_keys("bad_by_column"), "header"))
    )
    invalid_count = try_element_at("bad_by_column", "column_name")
    status = (
        when(~array_contains("header", col("column_name")), "missing")
        .when(invalid_count.isNull(), "extra")
        .when(invalid_count > 0, "mistyped")
        .otherwise("ok")
    )
    return columns_df.select(
        "file_name",
        "column_name",
        status.alias("status"),
        coalesce(invalid_count, lit(0)).alias("bad_values"),
    )


def infer_types(records_df: DataFrame) -> DataFrame:
    """Return each header name's ``inferred_type`` (the narrowest that fits all its values) and ``value_count``.

    ``fits_storage`` is false for integer columns with values that overflow a bigint.
    """
    exploded_df = records_df.select(
        "fields", posexplode_outer("header").alias("position", "column_name")
    )
    values_df = exploded_df.select(
        "column_name", get_field_at("fields", col("position")).alias("value")
    )
    value = col("value")
    candidate_types = [
        when((count(value) > 0) & ~bool_or(violates_type(value, name)), name)
        for name in TEXT_TYPES
    ]
    inferred_type = coalesce(*candidate_types, lit("string"))
    return values_df.groupBy("column_name").agg(
        inferred_type.alias("inferred_type"),
        count(value).alias("value_count"),
        (
            (inferred_type != "integer")
            | (count(convert(value, "integer")) == count(value))
        ).alias("fits_storage"),
    )


def _resolve_column_names(
    records_df: DataFrame, preferred: Sequence[str], taken: Sequence[str]
) -> list[str]:
    """Return the header names to use as columns, ordered by their average position across files."""
    headers_df = records_df.where(col("line").isNull()).select(
        posexplode_outer("header").alias("position", "name")
    )
    stats_df = headers_df.groupBy("name").agg(
        count("*").alias("files"), avg("position").alias("position")
    )
    by_frequency = sorted(
        stats_df.where(col("name") != "").collect(),
        key=lambda row: (-row.files, row.name),
    )

    canonical_names = {name.casefold(): name for name in reversed(preferred)} | {
        name.casefold(): None for name in taken
    }
    selected = [
        row
        for row in by_frequency
        if canonical_names.setdefault(row.name.casefold(), row.name) == row.name
    ]
    return [
        row.name for row in sorted(selected, key=lambda row: (row.position, row.name))
    ]
