"""Map column helpers. Spark maps are immutable and reject duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    sort_array,
    transform,
    try_element_at,
)

from caretally.functions import ColumnOrName


def deduplicate_keys(mapping: ColumnOrName) -> Column:
    """Keep the first value for each key. ``from_json`` allows duplicate keys, which break later map operations."""
    keys = array_distinct(map_keys(mapping))
    return map_from_arrays(
        keys, transform(keys, lambda key: try_element_at(mapping, key))
    )


def drop_keys(mapping: ColumnOrName, *keys: str) -> Column:
    """Remove the given keys from the map, ignoring any that are missing."""
    return map_filter(mapping, lambda key, _: ~key.isin(list(keys)))


def put_entry(mapping: ColumnOrName, key: str, value: Column | str) -> Column:
    """Set ``key`` to ``value``, overwriting any existing entry."""
    return map_concat(drop_keys(mapping, key), create_map(lit(key), lit(value)))


def sorted_entries(mapping: ColumnOrName) -> Column:
    """Return the entries as an array sorted by key, which, unlike a map, can be compared and grouped."""
    return sort_array(map_entries(mapping))
