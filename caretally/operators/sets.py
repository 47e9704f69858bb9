"""Set and multiset comparisons between DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, xxhash64


def union_with_label(
    tables: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union tables with the same schema, prepending a ``label_col`` column that identifies each row's source."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_occurrences(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct row with one occurrence count column per table. Nulls are treated as equal.

    Union, intersection and both kinds of difference are filters on this result, so one shuffle covers them all.
    """
    union_df = union_with_label(tables, "_table")
    count_exprs = [count_if(col("_table") == name).alias(name) for name in tables]
    return union_df.groupBy(*union_df.columns[1:]).agg(*count_exprs)


def fingerprint(
    rows: DataFrame, during: Callable[[DataFrame], None] | None = None
) -> int:
    """Compute an order-independent checksum by summing 64-bit row hashes.

    ``xxhash64`` skips nulls, so a null flag for each column is included in the hash.

    If given, ``during`` must be an action that reads every row passed to it. The checksum is then collected as an
    observed metric, avoiding a separate scan. A retried stage may count its rows twice, so in this mode a checksum
    mismatch does not prove that the data differs.
    """
    row_hash = xxhash64(*rows.columns, *(col(name).isNull() for name in rows.columns))
    hashed_df = rows.withColumn("_row_hash", row_hash)
    checksum = F.sum(col("_row_hash").cast("decimal(28,0)"))
    if during is None:
        return int(hashed_df.agg(checksum).first()[0] or 0)
    observation = Observation()
    during(hashed_df.observe(observation, checksum.alias("checksum")).drop("_row_hash"))
    return int(observation.get["checksum"] or 0)


def differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Count the rows in the symmetric difference of two DataFrames, including duplicates."""
    count_diff = F.abs(col("_left") - col("_right"))
    return (
        count_occurrences({"_left": left, "_right": right})
        .agg(F.sum(count_diff))
        .first()[0]
        or 0
    )
