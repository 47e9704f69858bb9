"""Type validation and casting for string fields in delimited files."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from caretally.functions.numeric import INTEGER_PATTERN, NUMBER_PATTERN, parse_number
from caretally.functions.temporal import parse_iso_date
from caretally.functions.text import full_match


class TextType(NamedTuple):
    """A field type: ``fits`` validates a non-null string, and ``convert`` casts it, returning null if invalid."""

    fits: Callable[[Column], Column]
    convert: Callable[[Column], Column]


def _make_regex_type(pattern: str, sql_type: str) -> TextType:
    return TextType(
        fits=lambda text: full_match(text, pattern),
        convert=lambda text: when(full_match(text, pattern), text.try_cast(sql_type)),
    )


# Ordered from narrowest to widest; schema inference picks the first type that matches every value.
TEXT_TYPES = {
    "integer": _make_regex_type(INTEGER_PATTERN, "bigint"),
    "number": TextType(lambda text: full_match(text, NUMBER_PATTERN), parse_number),
    "date": TextType(lambda text: parse_iso_date(text).isNotNull(), parse_iso_date),
    "boolean": _make_regex_type("(?i)true|false", "boolean"),
    "string": TextType(lambda text: lit(True), lambda text: text),
}


def violates_type(text: Column, type_name: str) -> Column:
    """Check whether a value is non-null and invalid for the given type."""
    return text.isNotNull() & ~TEXT_TYPES[type_name].fits(text)


def convert(text: Column, type_name: str) -> Column:
    """Cast a string to the given type, returning null for invalid values."""
    return TEXT_TYPES[type_name].convert(text)
