"""Parsing of CSV lines whose field count is not known in advance.

``from_csv`` requires a fixed schema and does not expose a line's field count, which is needed to
validate a record against its file's header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from caretally.functions import ColumnOrName, as_column
from caretally.functions.text import empty_to_null

_CSV_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into untrimmed fields. Fields may be double-quoted, with inner quotes escaped by doubling.

    Lines with quotes are first unquoted and their delimiters replaced with newlines, which cannot occur in a line.
    """
    line = as_column(line)
    newline_delimited = regexp_replace(
        concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2"
    )
    unescaped = replace(substr(newline_delimited, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))


def trim_header_names(names: ColumnOrName) -> Column:
    """Trim leading and trailing spaces from each header name."""
    return transform(names, lambda name: trim(name))


def get_field_at(fields: ColumnOrName, index: Column | int) -> Column:
    """Return the field at a 0-based index, or null if it is missing or empty."""
    return empty_to_null(get(fields, index))


def get_field_by_name(
    fields: ColumnOrName, header: ColumnOrName, name: Column | str
) -> Column:
    """Return the field for the first header column matching ``name``, or null if it is missing or empty."""
    return get_field_at(fields, array_position(header, name).cast("int") - 1)
