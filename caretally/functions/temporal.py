"""Date and wall-clock timestamp helpers. All results are independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    datediff,
    expr,
    floor,
    lit,
    make_dt_interval,
    make_ym_interval,
    month,
    timestamp_seconds,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from caretally.functions import ColumnOrName, as_column
from caretally.functions.text import full_match

ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
US_DATE_PATTERN = r"[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"
TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]"
SECONDS_PER_DAY = 86_400

_EVENT_TIME_ORIGIN = "0000-01-01"
# Regexes for datetime format fields. Fields not listed here are validated only by Spark's parser.
_DATETIME_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(["MM", "dd", "HH", "mm", "ss"], "[0-9]{2}"),
}


def timestamp_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date, datetime or ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def is_before(value: ColumnOrName, cutoff: date | str) -> Column:
    """Check whether a date or timestamp precedes the cutoff. Null returns false, so the negation keeps nulls."""
    return as_column(value).isNotNull() & (as_column(value) < timestamp_literal(cutoff))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(full_match(text, ISO_DATE_PATTERN), as_column(text).try_cast("date"))


def parse_date(text: ColumnOrName, other_formats: Sequence[str] = ()) -> Column:
    """Strictly parse a date as ``yyyy-MM-dd``, ``MM/dd/yyyy`` or one of ``other_formats``, or return null.

    Uses a regex-guarded cast because ``try_to_date`` incurs a Java exception for every format that fails.
    """
    text = as_column(text)
    us_as_iso = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    parsed_date = (
        when(full_match(text, ISO_DATE_PATTERN), text)
        .when(full_match(text, US_DATE_PATTERN), us_as_iso)
        .try_cast("date")
    )
    return (
        coalesce(parsed_date, parse_timestamp(text, other_formats).cast("date"))
        if other_formats
        else parsed_date
    )


def parse_timestamp(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` using the first Spark datetime format that matches the whole string, or return null.

    Parses in UTC to avoid daylight-saving gaps, and only attempts formats that pass a regex pre-check.
    """
    utc_text = concat(text, lit(" Z"))
    candidates = [
        when(
            full_match(text, _format_to_regex(fmt)),
            try_to_timestamp(utc_text, lit(f"{fmt} X")),
        )
        for fmt in formats
    ]
    return _offset_from_origin("1970-01-01", coalesce(*candidates))


def minute_of_day(time_of_day: ColumnOrName) -> Column:
    """Convert ``HH:mm`` (00:00 to 23:59) to minutes since midnight, returning null for invalid input."""
    time_of_day = as_column(time_of_day)
    minutes = time_of_day.substr(1, 2).try_cast("int") * 60 + time_of_day.substr(
        4, 2
    ).try_cast("int")
    return when(full_match(time_of_day, TIME_OF_DAY_PATTERN), minutes)


def combine_date_time(date_col: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date and an ``HH:mm`` string into a timestamp, returning null if either is missing or invalid."""
    return as_column(date_col).cast("timestamp_ntz") + make_dt_interval(
        mins=minute_of_day(time_of_day)
    )


def plus_days(timestamp: ColumnOrName, days: Column | int) -> Column:
    """Add whole days to a timestamp. ``days`` may be negative."""
    return as_column(timestamp) + make_dt_interval(days=lit(days))


def plus_months(timestamp: ColumnOrName, months: Column | int) -> Column:
    """Add calendar months to a timestamp, clamping the day to the end of a shorter month."""
    return as_column(timestamp) + make_ym_interval(months=lit(months))


def month_key(value: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return date_format(as_column(value).cast("date"), "yyyy-MM")


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, as a signed decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def elapsed_periods(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` elapsed, rounded toward negative infinity."""
    return floor(elapsed_seconds(start, end) / seconds).cast("long")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def to_event_time(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to an event-time instant, since watermarks only accept instants.

    A cast would depend on the session time zone and its daylight-saving gaps. Also, the initial watermark of
    1970-01-01 would treat earlier events as late data, so all values are shifted past it by a fixed number of days.
    """
    return timestamp_seconds(
        elapsed_seconds(timestamp_literal(_EVENT_TIME_ORIGIN), timestamp_ntz)
    )


def from_event_time(instant: ColumnOrName) -> Column:
    """Convert the output of :func:`to_event_time` back to a ``timestamp_ntz``."""
    return _offset_from_origin(_EVENT_TIME_ORIGIN, instant)


def _offset_from_origin(origin: str, instant: ColumnOrName) -> Column:
    return timestamp_literal(origin) + expr("INTERVAL 1 MICROSECOND") * unix_micros(
        instant
    )


def _format_to_regex(datetime_format: str) -> str:
    """Build a permissive regex that matches every string in the given datetime format."""
    if re.search(r"['\[]", datetime_format):
        return "(?s).*"
    fields = (match[0] for match in re.finditer(r"([A-Za-z])\1*|.", datetime_format))
    return "".join(
        (
            _DATETIME_FIELD_PATTERNS.get(field, ".+")
            if field.isalpha()
            else re.escape(field)
        )
        for field in fields
    )
