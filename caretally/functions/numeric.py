"""Numeric and monetary helpers that consistently treat NaN as null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nanvl, rint, when

from caretally.functions import ColumnOrName, as_column
from caretally.functions.text import full_match

INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
MONEY_TOTAL = "decimal(22,2)"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string as a double. Other formats, such as ``$1,200.00`` or ``1e3``, return null."""
    return when(full_match(text, NUMBER_PATTERN), as_column(text).try_cast("double"))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null so that it does not propagate through sums or sort above every number."""
    return nanvl(value, lit(None).cast("double"))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < float("inf"), number)


def fill_zero(value: ColumnOrName) -> Column:
    """Replace null and NaN with 0."""
    return coalesce(nan_to_null(value), lit(0.0))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum doubles, ignoring null and NaN. Returns 0 if there are no values."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


def sum_money(amount: ColumnOrName) -> Column:
    """Aggregate function: sum decimal amounts exactly. Returns 0 if there are no values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def round_half_even(value: ColumnOrName, decimals: int = 2) -> Column:
    """Round half to even by scaling, rounding and scaling back in double precision.

    This matches NumPy and can differ by a cent from both ``round`` and ``bround``, which operate on
    the number's decimal representation.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def floor_mod(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the remainder with the sign of the divisor, like Python's ``%``."""
    return (as_column(dividend) % divisor + divisor) % divisor


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity like Python's ``//``."""
    return call_function(
        "div", as_column(dividend) - floor_mod(dividend, divisor), lit(divisor)
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return _balanced_sum(
        [when(condition, 1).otherwise(0) for condition in conditions] or [lit(0)]
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum terms as a balanced expression tree, since chaining hundreds of additions overflows the optimizer's stack."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
