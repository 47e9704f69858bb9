"""Top-N, latest-record and head/tail selection. Each operator reduces rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from caretally.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    place: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows of each group. If given, ``place`` names a column for the 1-based row number.

    Spark also applies the limit in each map task, so a large group shuffles only its top rows.
    """
    rank_col = place or "_place"
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= n).drop("_place")


def nth_distinct_value(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    n: int,
    *,
    descending: bool,
) -> DataFrame:
    """Return each group's ``n``-th distinct non-null value. Groups with fewer than ``n`` such values are omitted."""
    values_df = (
        df.where(col(value_col).isNotNull()).select(*group_cols, value_col).distinct()
    )
    ranked_df = top_n_per_group(
        values_df,
        group_cols,
        [desc(value_col) if descending else asc(value_col)],
        n,
        "_position",
    )
    return ranked_df.where(col("_position") == n).drop("_position")


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    copies: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by`` (nulls first). Null keys are treated as equal.

    If given, ``copies`` names an added column with each key's row count before deduplication.
    """
    payload = struct(*(name for name in df.columns if name not in keys))
    count_cols = [copies] if copies else []
    # This is a sort-based aggregate. Leading with a hash means the sort rarely has to compare the full keys.
    group_cols = [xxhash64(*keys).alias("_hash"), *keys] if len(keys) > 1 else keys
    latest_df = df.groupBy(*group_cols).agg(
        max_by(payload, struct(*order_by)).alias("_latest"),
        *(count("*").alias(name) for name in count_cols),
    )
    return latest_df.select(*keys, "_latest.*", *count_cols).select(
        *df.columns, *count_cols
    )


def head_and_tail(
    df: DataFrame, order_by: Sequence[Column], head_count: int, tail_count: int
) -> DataFrame:
    """Return the first and last rows with their ``side`` and overall row number (``place``), without a global sort.

    ``order_by`` sorts ascending with nulls first and must uniquely identify each row.
    """
    keyed_df = df.select(
        struct(*order_by).alias("key"), struct(*df.columns).alias("row")
    )

    def take_rows(side: str, n: int, ascending: bool, place: Column) -> DataFrame:
        limited_df = keyed_df.orderBy("key", ascending=ascending).limit(n)
        sorted_df = limited_df.agg(
            sort_array(collect_list(struct("key", "row")), ascending).alias("kept")
        )
        indexed_df = sorted_df.select(posexplode("kept").alias("index", "entry"))
        return indexed_df.select(
            lit(side).alias("side"), place.cast("long").alias("place"), "entry.row.*"
        )

    row_count = df.agg(count("*")).scalar()
    head_rank = col("index") + 1
    tail_rank = row_count - col("index")
    return take_rows("head", head_count, True, head_rank).unionByName(
        take_rows("tail", tail_count, False, tail_rank)
    )
