"""String helpers for personal names, whitespace and pattern matching."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    collate,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    split,
    struct,
    upper,
    when,
)

from caretally.functions import ColumnOrName, as_column

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def to_upper(text: ColumnOrName) -> Column:
    """Convert to uppercase using the Unicode root locale, regardless of the executor's JVM locale."""
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def to_lower(text: ColumnOrName) -> Column:
    """Convert to lowercase using the Unicode root locale, regardless of the executor's JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole string matches a regex. Unlike ``$``, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def matches_glob(text: ColumnOrName, glob: str) -> Column:
    """Check whether the whole string matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    wildcards = {"*": ".*", "?": "."}
    return full_match(
        text, "(?s)" + "".join(wildcards.get(char) or re.escape(char) for char in glob)
    )


def is_in_ignore_case(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Check membership in ``values``, ignoring case. Null returns false, so the negation keeps nulls."""
    return coalesce(lower(text).isin([value.lower() for value in values]), lit(False))


def equals_code(text: ColumnOrName, code: str) -> Column:
    """Check whether the uppercased string equals ``code``. Null returns false."""
    return upper(text).eqNullSafe(code)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def full_name(
    first_name: ColumnOrName = "first_name", last_name: ColumnOrName = "last_name"
) -> Column:
    """Join the trimmed first and last names with a space, returning null if either is null."""
    return concat(strip(first_name), lit(" "), strip(last_name))


def parse_two_word_name(text: ColumnOrName) -> Column:
    """Normalize whitespace in a free-text name to ``First Last``, returning null unless it has exactly two words."""
    is_normalized = full_match(text, r"\P{IsWhite_Space}++ \P{IsWhite_Space}++")
    words = split(strip(text), WHITESPACE_PATTERN)
    return when(is_normalized, as_column(text)).when(
        size(words) == 2, array_join(words, " ")
    )


def first_match(text: ColumnOrName, pattern: str, groups: int = 0) -> Column:
    """Return the first regex match as ``struct<start, end, group_1, ...>``, or null if there is none.

    ``start`` is 0-based and ``end`` is exclusive, both in code points. ``regexp_instr`` is unsuitable because it
    counts UTF-16 code units, so its offsets are wrong after surrogate pairs such as emoji.
    """
    start = length(split(text, pattern, 2)[0])
    end = start + length(regexp_extract(text, pattern, 0))
    capture_groups = [
        regexp_extract(text, pattern, n).alias(f"group_{n}")
        for n in range(1, groups + 1)
    ]
    return when(
        as_column(text).rlike(pattern),
        struct(start.alias("start"), end.alias("end"), *capture_groups),
    )
