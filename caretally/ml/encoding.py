"""Ordinal and one-hot encoding for high-cardinality categorical columns, such as providers.

MLlib's ``StringIndexer`` holds all labels in memory on the driver and in every task. Here they stay in a
lookup table that is joined to the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    when,
    xxhash64,
)

from caretally.operators.joins import get_broadcast_threshold, salted_join
from caretally.operators.windows import SplitWindow
from caretally.runtime.parallelism import get_slice_count
from caretally.runtime.workspace import stage

_BYTES_PER_ENTRY = 32
_VOCABULARY_KEY_COLUMNS = ("column_name", "value")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The distinct values of a set of string columns, indexed from 0 in code-point order within each column."""

    missing: str
    sizes: Mapping[str, int]
    _bytes: Mapping[str, int]
    _hot: Mapping[int, int]
    _codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], missing: str) -> Vocabulary:
        """Fit all columns and detect their hot keys in a single scan. Nulls are treated as the string ``missing``."""
        unpivoted = (
            df.select(*columns)
            .fillna(missing)
            .unpivot([], None, *_VOCABULARY_KEY_COLUMNS)
        )
        numbered = SplitWindow.over(
            stage(unpivoted.groupBy(*_VOCABULARY_KEY_COLUMNS).count()),
            ["column_name"],
            ["value"],
        ).row_number("code")
        codes = stage(
            numbered.result().withColumn("code", (col("code") - 1).cast("int"))
        )
        entry_bytes = octet_length("value") + _BYTES_PER_ENTRY
        column_stats = (
            codes.groupBy("column_name")
            .agg(count("*"), F.sum(entry_bytes), F.sum("count"))
            .collect()
        )
        sizes, sizes_in_bytes = (
            dict.fromkeys(columns, 0) | {row[0]: row[i] for row in column_stats}
            for i in (1, 2)
        )

        hot_keys = {}
        if large_stats := [
            row
            for row in column_stats
            if row[2] > get_broadcast_threshold(df.sparkSession)
        ]:
            n_salts = ceil(
                col("count")
                / sum(row[3] for row in large_stats)
                * get_slice_count(df.sparkSession)
            )
            hot_values = codes.where(
                col("column_name").isin([row[0] for row in large_stats]) & (n_salts > 1)
            )
            hot_keys = dict(
                hot_values.select(xxhash64(*_VOCABULARY_KEY_COLUMNS), n_salts).collect()
            )
        return cls(missing, sizes, sizes_in_bytes, hot_keys, codes.drop("count"))

    def encode(self, df: DataFrame, key: str, suffix: str = "_enc") -> DataFrame:
        """Add each column's ordinal code, or null for unseen values. ``key`` must be unique in ``df``.

        A column's lookup table is broadcast if its measured size is within the threshold. All other columns are encoded
        together in one narrow salted join, so the wide rows are shuffled only once regardless of the column count.
        """
        broadcast_threshold = get_broadcast_threshold(df.sparkSession)
        encoded = df
        large_columns = [
            name for name in self.sizes if self._bytes[name] > broadcast_threshold
        ]
        if large_columns:
            unpivoted = (
                df.select(key, *large_columns)
                .fillna(self.missing, large_columns)
                .unpivot([key], large_columns, *_VOCABULARY_KEY_COLUMNS)
            )
            joined = salted_join(
                unpivoted, self._codes, _VOCABULARY_KEY_COLUMNS, known_hot=self._hot
            )
            codes = [
                F.max(when(col("column_name") == name, col("code"))).alias(
                    name + suffix
                )
                for name in large_columns
            ]
            encoded = df.join(joined.groupBy(key).agg(*codes), key, "left")
        for name in (name for name in self.sizes if name not in large_columns):
            lookup = (
                self._codes.where(col("column_name") == name)
                .select("value", "code")
                .toDF("_value", name + suffix)
            )
            with_join_key = encoded.withColumn(
                "_value", coalesce(name, lit(self.missing))
            )
            encoded = with_join_key.join(broadcast(lookup), "_value", "left").drop(
                "_value"
            )
        return encoded

    def one_hot(self, df: DataFrame, key: str) -> DataFrame:
        """Add a sparse one-hot vector over the categories of all columns, as ``width`` and ``hot_positions``."""
        *offsets, width = accumulate(self.sizes.values(), initial=0)
        positions = [
            col(f"{name}_hot") + offset
            for name, offset in zip(self.sizes, offsets, strict=True)
        ]
        return self.encode(df, key, "_hot").select(
            *df.columns,
            lit(width).alias("width"),
            array_compact(array(*positions)).alias("hot_positions"),
        )
