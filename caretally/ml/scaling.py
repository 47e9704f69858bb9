"""Per-column standardisation using the population standard deviation.

MLlib's ``StandardScaler`` uses the sample standard deviation and operates on vectors, which cannot hold nulls.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, lit, stddev_pop, struct


class ScalerStats(NamedTuple):
    """A column's mean (None if it has no non-null values) and standard deviation (1 if it has no variance)."""

    mean: float | None
    deviation: float

    def apply(self, value: Column) -> Column:
        """Centre and scale a value."""
        return (value - lit(self.mean).cast("double")) / self.deviation


def fit_scaler_stats(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerStats]:
    """Compute scaler statistics for each column in a single scan, ignoring nulls."""
    return scaler_stats_from_moments(
        columns, train_df.agg(*map(moments, columns)).first()
    )


def moments(column: str) -> Column:
    """Return an aggregate expression for a struct of the column's mean and population standard deviation."""
    return struct(avg(column), stddev_pop(column))


def scaler_stats_from_moments(
    columns: Sequence[str], column_moments: Sequence[Row]
) -> dict[str, ScalerStats]:
    """Build scaler statistics for each column from its :func:`moments`."""
    return {
        name: ScalerStats(mean, stddev or 1.0)
        for name, (mean, stddev) in zip(columns, column_moments, strict=True)
    }
