"""Array helpers with Python list semantics: indices are 0-based and removal affects only the first match."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    nullif,
    size,
    sort_array,
    try_element_at,
    when,
)

from caretally.functions import ColumnOrName, as_column


def remove_nulls(array: ColumnOrName) -> Column:
    """Remove null elements. A null array becomes an empty array."""
    return coalesce(array_compact(array), F.array())


def sorted_distinct(array: ColumnOrName) -> Column:
    """Return the distinct elements in ascending order."""
    return sort_array(array_distinct(array))


def index_of(array: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the index of the first occurrence of ``value``, or null if it is not found."""
    return (nullif(array_position(array, as_column(value)), lit(0)) - 1).cast("int")


def count_occurrences(array: ColumnOrName, value: ColumnOrName) -> Column:
    """Count the elements equal to ``value``. Nulls never match."""
    return size(F.filter(array, lambda element: element == as_column(value)))


def remove_first(array: ColumnOrName, value: ColumnOrName) -> Column:
    """Remove only the first occurrence of ``value``, unlike ``array_remove``, which removes all of them."""
    index = index_of(array, value)
    remaining = concat(F.slice(array, 1, index), F.slice(array, index + 2, size(array)))
    return when(index.isNull(), as_column(array)).otherwise(remaining)


def move_to_front(array: ColumnOrName, value: ColumnOrName) -> Column:
    """Move ``value`` to the front, prepending it if absent. A null value leaves the array unchanged."""
    reordered = concat(F.array(value), remove_first(array, value))
    return when(as_column(value).isNull(), as_column(array)).otherwise(reordered)


def last_element(array: ColumnOrName) -> Column:
    """Return the last element, or null for an empty array."""
    return try_element_at(array, lit(-1))


def drop_last(array: ColumnOrName) -> Column:
    """Return the array without its last element."""
    return F.slice(array, 1, greatest(size(array) - 1, lit(0)))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the conditions that are true for each row, in the order given."""
    return array_compact(
        F.array(*(when(condition, name) for name, condition in conditions.items()))
    )


def search_sorted(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than or equal to ``value`` in an ascending array, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
