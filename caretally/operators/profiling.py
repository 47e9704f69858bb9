"""Column profiling with exact statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)

from caretally.functions import all_not_null
from caretally.functions.numeric import nan_to_null
from caretally.functions.text import strip
from caretally.operators.quantiles import numeric_values, quantiles
from caretally.runtime.literals import literal_table
from caretally.runtime.parallelism import repartition_if_small

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``frequency`` and ``share`` of each value, including null, in the given string columns."""
    values_df = df.unpivot([], list(columns), "column_name", "column_value")
    counts_df = values_df.groupBy("column_name", "column_value").agg(
        count("*").alias("frequency")
    )
    return counts_df.withColumn("share", col("frequency") / df.agg(count("*")).scalar())


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, data type, and row, non-null, blank and distinct counts."""
    values_df = _unpivot_non_null_values(repartition_if_small(df))
    stats_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("non_null_count"),
            F.sum(when(strip("string") == "", col("count"))).alias("blank_count"),
            count("*").alias("distinct_count"),
        )
    )
    columns = [
        (name, ordinal, dtype)
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    schema_df = literal_table(
        df.sparkSession, columns, "column_name string, ordinal int, data_type string"
    )
    profile_df = schema_df.withColumn("row_count", df.agg(count("*")).scalar())
    return profile_df.join(stats_df, "column_name", "left").fillna(0)


def summary_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each numeric column."""
    stat_structs = [
        struct(
            lit(name).alias("column_name"),
            count(value).alias("value_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_dev"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        for name, value in ((name, nan_to_null(name)) for name in columns)
    ]
    stats_df = df.agg(array(*stat_structs).alias("described")).select(
        inline("described")
    )
    quartiles_df = quantiles(
        numeric_values(df, columns), ["column_name"], "value", QUARTILES
    )
    return stats_df.join(quartiles_df, "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _unpivot_non_null_values(df: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null, non-NaN value, with one column per data type to avoid type coercion."""
    dtypes = dict.fromkeys(["string", *(dtype for _, dtype in df.dtypes)])

    def to_typed_struct(name: str, source_dtype: str) -> Column:
        value = nan_to_null(name) if source_dtype in ("float", "double") else col(name)
        fields = [
            (value if dtype == source_dtype else lit(None)).cast(dtype).alias(dtype)
            for dtype in dtypes
        ]
        return when(value.isNotNull(), struct(*fields)).alias(name)

    values_df = df.select(*(to_typed_struct(*column) for column in df.dtypes)).unpivot(
        [], None, "column_name", "cell"
    )
    return values_df.where(all_not_null("cell")).select("column_name", "cell.*")
