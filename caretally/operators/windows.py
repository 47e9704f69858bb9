"""Exact window functions for groups that are too large for one task.

A Spark window sorts each group in a single task, and an unpartitioned window sorts the whole table in one.
:class:`SplitWindow` range-partitions large groups into consecutive blocks and evaluates the window within
each block. Cross-block state, such as the running total or the adjacent rows, comes from a summary with a
few rows per block. Groups of ordinary size are neither split nor summarised.

There are at most ``MAX_SLICES`` block boundaries, regardless of input size. This keeps every summary small
enough to broadcast. The input rows are shuffled once, however many functions are applied.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    first,
    from_json,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from caretally.functions import ColumnOrName, as_column
from caretally.functions.arrays import search_sorted
from caretally.functions.numeric import floor_div
from caretally.operators.joins import join_on
from caretally.operators.ranking import top_n_per_group
from caretally.runtime.parallelism import SAMPLED_ROWS_PER_SLICE, sample_slices

_BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK = -1
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class NavigationFunction(NamedTuple):
    """A window function that reads a row at most ``reach`` rows from the current row or the group's start or end."""

    function: Column
    reach: int
    from_an_end: bool


def lag(value: ColumnOrName, offset: int = 1) -> NavigationFunction:
    """Return the value ``offset`` rows before the current row."""
    return NavigationFunction(
        F.lag(_wrap_in_struct(value), offset), offset, from_an_end=False
    )


def lead(value: ColumnOrName, offset: int = 1) -> NavigationFunction:
    """Return the value ``offset`` rows after the current row."""
    return NavigationFunction(
        F.lead(_wrap_in_struct(value), offset), offset, from_an_end=False
    )


def nth_value(value: ColumnOrName, position: int) -> NavigationFunction:
    """Return the value at a 1-based position in the group, without skipping nulls."""
    return NavigationFunction(
        F.nth_value(_wrap_in_struct(value), position), position, from_an_end=True
    )


def last_value(value: ColumnOrName) -> NavigationFunction:
    """Return the value in the group's last row, without skipping nulls."""
    return NavigationFunction(last(_wrap_in_struct(value)), 1, from_an_end=True)


def ntile(position: ColumnOrName, size: ColumnOrName, num_tiles: int) -> Column:
    """Return the 1-based tile of a 1-based position when ``size`` rows are split evenly, larger tiles first."""
    index = as_column(position) - 1
    size = as_column(size)
    small_size = floor_div(size, num_tiles)
    num_large_tiles = size % num_tiles
    in_large_tile = index < num_large_tiles * (small_size + 1)
    small_tile = floor_div(index - num_large_tiles, greatest(small_size, lit(1)))
    return (
        when(in_large_tile, floor_div(index, small_size + 1)).otherwise(small_tile) + 1
    ).cast("int")


@dataclass(frozen=True, eq=False)
class SplitWindow:
    """A chainable window over grouped, ordered rows. Add columns with its methods, then call :meth:`result`.

    >>> SplitWindow.over(payments, by=["account"], order=["posted_at", "message_id"]) \\
    ...     .running_sum("balance", "amount").navigate(previous_amount=lag("amount")).result()
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    _rows: DataFrame
    _split_rows: DataFrame

    @classmethod
    def over(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        *,
        sample_from: DataFrame | None = None,
        extend: DataFrame | None = None,
    ) -> SplitWindow:
        """Create a window and assign rows to blocks. Null keys form their own group, and ``by`` may be empty.

        Args:
            order: Sort columns, ascending with nulls first. Must be unique within a group.
            sample_from: A cheaper DataFrame with a similar key distribution, such as ``df`` before deduplication.
            extend: The same rows with additional, expensive columns. The result is built from this DataFrame,
                but the window functions' arguments must be columns of ``df``.
        """
        block = _assign_blocks(df if sample_from is None else sample_from, by, order)
        return cls(
            tuple(by),
            tuple(order),
            (df if extend is None else extend).withColumn(_BLOCK_COLUMN, block.number),
            df.where(block.is_split).withColumn(_BLOCK_COLUMN, block.number),
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns."""
        return self._rows.drop(_BLOCK_COLUMN)

    def where(self, condition: Column) -> SplitWindow:
        """Filter the rows. Subsequent functions see only the remaining rows and need no extra shuffle."""
        filtered = self._rows.where(condition)
        return replace(
            self,
            _rows=filtered,
            _split_rows=filtered.where(col(_BLOCK_COLUMN) != _UNSPLIT_BLOCK),
        )

    def running_sum(
        self, name: str, value: ColumnOrName, total: str | None = None
    ) -> SplitWindow:
        """Add the running sum of a non-null value, including the current row, and optionally the group total."""
        block_sums = self._split_rows.groupBy(*self._block_key).agg(
            F.sum(value).alias("_sum")
        )
        summary = block_sums.select(
            *self._block_key,
            F.sum("_sum")
            .over(self._across(_BLOCK_COLUMN).rowsBetween(*_PRECEDING_FRAME))
            .alias("_earlier"),
            F.sum("_sum")
            .over(self._across(_BLOCK_COLUMN).rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_total"),
        )
        local_sum = F.sum(value).over(self._within.rowsBetween(*_CUMULATIVE_FRAME))
        columns = {name: coalesce("_earlier", lit(0)) + local_sum}
        if total:
            columns[total] = coalesce(
                "_total", F.sum(value).over(self._within.rowsBetween(*_UNBOUNDED_FRAME))
            )
        return self._add(columns, summary, self._block_key)

    def row_number(self, name: str, total: str | None = None) -> SplitWindow:
        """Add the 1-based row number as a bigint, and optionally the group's row count."""
        return self.running_sum(name, lit(1), total)

    def ranks(
        self, position: str, rank: str, dense_rank: str, total: str | None = None
    ) -> SplitWindow:
        """Add row number, rank and dense rank as bigints. Rows tie if their first order column is equal."""
        value = col(self.order[0])
        tie_counts = self._split_rows.groupBy(*self._block_key, value).agg(
            F.count("*").alias("_tied")
        )
        block_stats = tie_counts.groupBy(*self._block_key).agg(
            F.sum("_tied").alias("rows"),
            F.count("*").alias("values"),
            F.min(_wrap_in_struct(value)).alias("lowest"),
            F.max(_wrap_in_struct(value)).alias("highest"),
            max_by("_tied", _wrap_in_struct(value)).alias("highest_rows"),
        )
        group_window = self._across(_BLOCK_COLUMN)
        # Tied rows can span several blocks. They all take their rank from the block in which the tie starts.
        block_stats = block_stats.withColumns(
            {
                "continues": F.lag("highest")
                .over(group_window)
                .eqNullSafe(col("lowest")),
                "rows_so_far": F.sum("rows").over(
                    group_window.rowsBetween(*_CUMULATIVE_FRAME)
                ),
            }
        )
        new_value_count = col("values") - col("continues").cast("int")
        rank_of_highest = when(
            new_value_count > 0, col("rows_so_far") - col("highest_rows") + 1
        )
        carried_rank = F.max(rank_of_highest).over(
            group_window.rowsBetween(*_PRECEDING_FRAME)
        )
        summary = block_stats.select(
            *self._block_key,
            (col("rows_so_far") - col("rows")).alias("_rows_before"),
            (
                F.sum(new_value_count).over(
                    group_window.rowsBetween(*_CUMULATIVE_FRAME)
                )
                - col("values")
            ).alias("_values_before"),
            when(col("continues"), carried_rank).alias("_open_rank"),
            F.sum("rows")
            .over(group_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias("_total"),
        )

        rank_window = Window.partitionBy(*self._block_key).orderBy(value)
        rows_before = coalesce("_rows_before", lit(0))
        local_rank = F.rank().over(rank_window)
        columns = {
            position: rows_before + F.row_number().over(self._within),
            rank: coalesce(
                when(local_rank == 1, col("_open_rank")), rows_before + local_rank
            ),
            dense_rank: coalesce("_values_before", lit(0))
            + F.dense_rank().over(rank_window),
        }
        if total:
            columns[total] = coalesce(
                "_total", F.count("*").over(self._within.rowsBetween(*_UNBOUNDED_FRAME))
            )
        return self._add(columns, summary, self._block_key)

    def navigate(self, **functions: NavigationFunction) -> SplitWindow:
        """Add values from other rows: see :func:`lag`, :func:`lead`, :func:`nth_value`, :func:`last_value`.

        Only rows near a block boundary read from other blocks, and they only read other boundary rows. The
        same functions are therefore evaluated a second time over just the boundary rows.
        """
        group_window = self._across(*self.order)
        boundary_columns = []
        columns = {}
        for name, (function, _, from_an_end) in functions.items():
            if from_an_end:
                boundary_columns.append(
                    function.over(group_window.rowsBetween(*_UNBOUNDED_FRAME)).alias(
                        f"_{name}"
                    )
                )
                block_window = self._within.rowsBetween(*_UNBOUNDED_FRAME)
                wrapped = coalesce(
                    first(f"_{name}").over(block_window), function.over(block_window)
                )
            else:
                boundary_columns.append(function.over(group_window).alias(f"_{name}"))
                wrapped = coalesce(function.over(self._within), f"_{name}")
            columns[name] = wrapped["value"]
        boundary_rows = self._edge_rows(
            max(navigation.reach for navigation in functions.values())
        )
        row_key = [*self.by, *self.order]
        return self._add(
            columns, boundary_rows.select(*row_key, *boundary_columns), row_key
        )

    def aggregate(self, **aggregates: Column) -> SplitWindow:
        """Add group-level aggregates, such as ``F.max("amount")``, to every row of the group."""
        group_stats = self._split_rows.groupBy(*self.by).agg(
            collect_set(_BLOCK_COLUMN).alias(_BLOCK_COLUMN),
            struct(
                *(aggregate.alias(name) for name, aggregate in aggregates.items())
            ).alias("_group"),
        )
        block_window = self._within.rowsBetween(*_UNBOUNDED_FRAME)
        is_unsplit = col(_BLOCK_COLUMN) == _UNSPLIT_BLOCK
        columns = {
            name: when(is_unsplit, aggregate.over(block_window)).otherwise(
                col("_group")[name]
            )
            for name, aggregate in aggregates.items()
        }
        return self._add(
            columns,
            group_stats.withColumn(_BLOCK_COLUMN, explode(_BLOCK_COLUMN)),
            self._block_key,
        )

    @property
    def _block_key(self) -> list[str]:
        return [*self.by, _BLOCK_COLUMN]

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._block_key).orderBy(*self.order)

    def _across(self, *order: str) -> WindowSpec:
        """Return a window over the summary rows of each split group.

        If ``by`` is empty, the window spans all summary rows. Their number is bounded, so it is safe to
        partition by a key they all share, which avoids Spark's warning about an unpartitioned window.
        """
        return Window.partitionBy(
            *(self.by or [col(_BLOCK_COLUMN) != _UNSPLIT_BLOCK])
        ).orderBy(*order)

    def _edge_rows(self, n: int) -> DataFrame:
        """Return the first and last ``n`` rows of each block, selected before the shuffle."""
        df = self._split_rows
        if n == 1:
            row = struct(*df.columns)
            sort_key = struct(*self.order)
            first_and_last = array_distinct(
                array(min_by(row, sort_key), max_by(row, sort_key))
            )
            return (
                df.groupBy(*self._block_key)
                .agg(first_and_last.alias("_ends"))
                .select(inline("_ends"))
            )
        first_rows = top_n_per_group(
            df, self._block_key, [asc(name) for name in self.order], n
        )
        last_rows = top_n_per_group(
            df, self._block_key, [desc(name) for name in self.order], n
        )
        return first_rows.unionByName(last_rows).dropDuplicates([*self.by, *self.order])

    def _add(
        self, columns: dict[str, Column], summary: DataFrame, join_keys: list[str]
    ) -> SplitWindow:
        joined = join_on(
            self._rows, broadcast(summary), join_keys, "left", null_safe=True
        )
        temp_columns = [name for name in summary.columns if name not in join_keys]
        return replace(self, _rows=joined.withColumns(columns).drop(*temp_columns))


class _Block(NamedTuple):
    is_split: Column
    number: Column


def _assign_blocks(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> _Block:
    """Sample range boundaries from the sort order, and split the groups that contain more than one boundary.

    The boundaries are embedded in the plan as literals, so all plan branches and retried tasks use the same blocks.
    """
    keys = df.select(*by, *order)
    key = struct(*keys.columns)

    def hash_group_key(row: Column) -> Column:
        return xxhash64(lit(0), *(row[name] for name in by))

    sorted_keys = sort_array(collect_list(key))
    boundaries = F.filter(
        sorted_keys, lambda _, index: (index + 1) % SAMPLED_ROWS_PER_SLICE == 0
    )
    serialized = transform(
        boundaries,
        lambda x: struct(hash_group_key(x), to_json(x, _MICROSECOND_TIMESTAMP_OPTIONS)),
    )
    candidates = sample_slices(keys).agg(serialized).first()[0]

    large_groups = {
        group
        for group, count in Counter(group for group, _ in candidates).items()
        if count > 1
    }
    json_keys = [json_key for group, json_key in candidates if group in large_groups]
    boundary_keys = sort_array(
        from_json(
            lit(f"[{','.join(json_keys)}]"),
            ArrayType(keys.schema),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )
    is_split = hash_group_key(key).isin(list(large_groups))
    block_id = coalesce(
        when(is_split, search_sorted(boundary_keys, key, len(json_keys))),
        lit(_UNSPLIT_BLOCK),
    )
    return _Block(is_split, block_id)


def _wrap_in_struct(value: ColumnOrName) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(as_column(value).alias("value"))
