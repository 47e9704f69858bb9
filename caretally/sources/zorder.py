"""Z-order clustering on multiple columns, so that file statistics enable data skipping on any of them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    getbit,
    inline,
    lit,
    shiftleft,
    struct,
    unix_date,
)

from caretally.functions import all_of
from caretally.functions.arrays import search_sorted
from caretally.functions.numeric import nan_to_null
from caretally.sources.parquet import write_table

BITS_PER_COLUMN = 8

# Inclusive lower and upper bounds by column name.
Ranges = Mapping[str, tuple[Any, Any]]


def write_zordered(
    df: DataFrame, path: str, columns: Sequence[str], row_key: str, num_files: int
) -> DataFrame:
    """Write about ``num_files`` files, Z-ordered by numeric or date columns, and return the written table.

    Quantile buckets are interleaved instead of raw values, so each column has equal weight regardless of scale.
    ``row_key`` breaks ties, which allows a skewed Z-value to span multiple files.
    """
    buckets = _quantile_buckets(df, columns)
    bits = [
        shiftleft(
            getbit(name, lit(bit)).cast("long"), bit * len(buckets) + column_index
        )
        for column_index, name in enumerate(buckets)
        for bit in range(BITS_PER_COLUMN)
    ]
    z_value_df = (
        df.withColumns(buckets)
        .withColumn("_z", reduce(lambda a, b: a.bitwiseOR(b), bits))
        .drop(*buckets)
    )
    sorted_df = z_value_df.repartitionByRange(
        num_files, "_z", row_key
    ).sortWithinPartitions("_z", row_key)
    return write_table(sorted_df.drop("_z"), path)


def in_ranges(ranges: Ranges) -> Column:
    """Return a predicate that is true for rows within all the given ranges."""
    return all_of(col(name).between(low, high) for name, (low, high) in ranges.items())


def compute_file_ranges(table_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``file`` of a table, with its ``row_count``, ``min_<column>`` and ``max_<column>``."""
    dtypes = dict(table_df.dtypes)
    values = {
        name: nan_to_null(name) if dtypes[name] == "double" else col(name)
        for name in columns
    }
    return table_df.groupBy(col("_metadata.file_name").alias("file")).agg(
        count("*").alias("row_count"),
        *(F.min(value).alias(f"min_{name}") for name, value in values.items()),
        *(F.max(value).alias(f"max_{name}") for name, value in values.items()),
    )


def skippable_files(
    file_ranges_df: DataFrame, range_filters: Mapping[str, Ranges]
) -> DataFrame:
    """Count total and skippable files for each named range filter, using the output of :func:`compute_file_ranges`."""
    metrics = []
    for filter_name, ranges in range_filters.items():
        overlaps = (
            (col(f"max_{n}") >= low) & (col(f"min_{n}") <= high)
            for n, (low, high) in ranges.items()
        )
        skippable_count = count("*") - count_if(all_of(overlaps))
        metrics.append(
            struct(
                lit(filter_name).alias("probe"),
                count("*").alias("file_count"),
                skippable_count.alias("skippable_files"),
            )
        )
    return file_ranges_df.agg(array(*metrics).alias("figures")).select(
        inline("figures")
    )


def _quantile_buckets(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a quantile bucket index expression for each column. Nulls map to bucket 0."""
    if not 0 < len(columns) * BITS_PER_COLUMN < 64:
        raise ValueError(f"Z-order takes from 1 to {63 // BITS_PER_COLUMN} columns.")
    dtypes = dict(df.dtypes)
    num_buckets = 1 << BITS_PER_COLUMN
    numeric_cols = {
        f"_cell_{name}": (
            unix_date(name) if dtypes[name] == "date" else col(name)
        ).cast("double")
        for name in columns
    }
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    quantiles = df.withColumns(numeric_cols).approxQuantile(
        list(numeric_cols), probabilities, 0.25 / num_buckets
    )
    return {
        name: search_sorted(lit(bounds).cast("array<double>"), numeric_col, len(bounds))
        for (name, numeric_col), bounds in zip(
            numeric_cols.items(), quantiles, strict=True
        )
    }
