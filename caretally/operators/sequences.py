"""Sequence gap detection and gapless key generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caretally.operators.windows import SplitWindow, lag


def find_sequence_gaps(
    df: DataFrame, sequence_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first row after each gap in an integer sequence, with ``gap_start``, ``gap_end``, ``missing_count``.

    Rows in a group that share a sequence number must be exact duplicates.
    """
    window = SplitWindow.over(df.distinct(), group_cols, [sequence_col], sample_from=df)
    expected = col("_previous") + 1
    current = col(sequence_col)
    gap_cols = {
        "gap_start": expected,
        "gap_end": current - 1,
        "missing_count": current - expected,
    }
    after_gap_df = (
        window.navigate(_previous=lag(sequence_col)).result().where(current > expected)
    )
    return after_gap_df.withColumns(gap_cols).drop("_previous")


def assign_sequential_keys(
    df: DataFrame, order_by: Sequence[str], key_col: str, start: int, step: int = 1
) -> DataFrame:
    """Assign keys ``start``, ``start + step``, ... in ``order_by`` order, which must uniquely identify each row."""
    numbered_df = SplitWindow.over(df, [], order_by).row_number(key_col).result()
    return numbered_df.withColumn(key_col, (col(key_col) - 1) * step + start)
