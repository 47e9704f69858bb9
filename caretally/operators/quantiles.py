"""Exact quantiles in bounded memory.

Spark's ``median`` and ``percentile`` hold every distinct value of a group in one task's memory. This module instead
counts values in one scan, computes cumulative counts with :class:`SplitWindow`, and selects the values by rank.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.numeric import floor_div, nan_to_null
from caretally.operators.windows import SplitWindow
from caretally.runtime.workspace import stage


def numeric_values(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` rows, dropping nulls and NaNs."""
    numeric_df = rows.select(
        *keep, *(nan_to_null(col(name).cast("double")).alias(name) for name in columns)
    )
    return numeric_df.unpivot(list(keep), list(columns), "column_name", "value").where(
        all_not_null("value")
    )


def medians(rows: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median`` (the mean of its middle values) and ``value_count``. Values must not be null."""
    agg_exprs = [
        _median(value_col).alias("median"),
        F.max("_size").alias("value_count"),
    ]
    return (
        _cumulative_counts(rows, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each group's nearest-rank quantiles: the value at rank ceil(p * n) for each named fraction p.

    Values must not be null.
    """
    agg_exprs = [
        _value_at(value_col, ceil(col("_size") * lit(Decimal(str(fraction))))).alias(
            name
        )
        for name, fraction in fractions.items()
    ]
    return (
        _cumulative_counts(rows, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the median of each column, or None for a column with no values."""
    return ColumnDistributions(rows, columns).medians()


class ColumnDistributions:
    """Cumulative value counts for numeric columns, computed in one scan and reused across queries."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._columns = columns
        self._counts = _cumulative_counts(
            numeric_values(rows, columns), ["column_name"], "value"
        )

    def medians(self) -> dict[str, float | None]:
        """Return the median of each column, or None for a column with no values."""
        return dict.fromkeys(self._columns) | dict(
            self._counts.groupBy("column_name").agg(_median("value")).collect()
        )

    def distributions(self, steps: int) -> dict[str, list[tuple[float, float]]]:
        """Return each column's CDF as distinct (value, cumulative share) pairs at ``steps`` evenly spaced quantiles."""
        rank = col("_last_position")
        size = col("_size")
        points_df = self._counts.where(
            floor(rank * steps / size) > floor((rank - col("_count")) * steps / size)
        )
        cdf_df = points_df.groupBy("column_name").agg(
            sort_array(collect_list(array("value", rank / size)))
        )
        return {name: [] for name in self._columns} | {
            name: list(map(tuple, cdf)) for name, cdf in cdf_df.collect()
        }


def _median(value_col: str) -> Column:
    lower = _value_at(value_col, floor_div(col("_size") + 1, 2))
    upper = _value_at(value_col, floor_div(col("_size"), 2) + 1)
    return lower / 2 + upper / 2


def _cumulative_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value with its cumulative count (its highest rank) and the size of its group."""
    counts_df = stage(
        rows.groupBy(*group_cols, value_col).agg(count("*").alias("_count"))
    )
    return (
        SplitWindow.over(counts_df, group_cols, [value_col])
        .running_sum("_last_position", "_count", total="_size")
        .result()
    )


def _value_at(value_col: str, rank: Column) -> Column:
    return F.min(when(col("_last_position") >= rank, col(value_col)))
