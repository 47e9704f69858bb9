"""Equi-joins that handle data skew, where one join key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on its partitioning. That excludes the most common case here: joining a DataFrame to its own
aggregate. AQE also considers only input sizes, while the cost of a many-to-many join is their product. These joins
therefore salt their hot keys explicitly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from caretally.functions import all_not_null
from caretally.operators.sets import count_occurrences
from caretally.runtime.parallelism import (
    SAMPLED_ROWS_PER_SLICE,
    estimate_size_bytes,
    get_slice_count,
    sample_slices,
    get_task_count,
)
from caretally.runtime.workspace import stage

_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on same-named key columns, keeping one copy of each. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {key: f"_right_{key}" for key in on}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def natural_join_keys(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns common to both DataFrames. Raise if there are none, as that would be a cross join."""
    common_cols = [name for name in left.columns if name in right.columns]
    if not common_cols:
        raise ValueError("The tables have no column in common.")
    return common_cols


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Stage ``df`` unless it can be broadcast, so that it is cheap to reread and the optimizer knows its size."""
    return df if can_broadcast(df) else stage(df)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    many_to_many: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join with skew handling: let Spark broadcast ``right`` if it is small, otherwise salt the hot keys."""
    if can_broadcast(right):
        return join_on(left, right, on, how, null_safe=null_safe)
    return salted_join(
        left,
        right,
        on,
        how,
        null_safe=null_safe,
        many_to_many=many_to_many,
        sample_from=sample_from,
    )


def join_aggregate(
    df: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run :func:`skew_join` against an aggregate that is usually small, but not guaranteed to be.

    The optimizer estimates an aggregate to be as large as its input. Staging ``agg_df`` exposes its actual size,
    and if it is small enough to broadcast, ``df`` is not shuffled.
    """
    return skew_join(df, materialize_if_large(agg_df), on, how, null_safe=null_safe)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    many_to_many: bool = False,
    sample_from: DataFrame | None = None,
    known_hot: Mapping[int, int] | None = None,
) -> DataFrame:
    """Join with each hot key of ``left`` salted in proportion to its row count. The result matches a plain join.

    Only right-side rows with hot keys are replicated, once per salt value. If ``left`` is expensive to compute,
    pass a cheaper DataFrame for :func:`find_hot_keys` as ``sample_from``, or precomputed hot keys as ``known_hot``.
    With ``many_to_many``, hot keys are detected by output row count and each is split into a grid of smaller joins.
    """
    if how not in _SALTABLE_JOIN_TYPES or (
        many_to_many and how not in ("inner", "left")
    ):
        raise ValueError(f"A {how} join cannot be salted in this way.")
    if many_to_many:
        return _grid_join(left, right, on, how, null_safe)
    hot_keys = (
        find_hot_keys(left if sample_from is None else sample_from, on)
        if known_hot is None
        else known_hot
    )
    if not hot_keys:
        return join_on(left, right, on, how, null_safe=null_safe)
    left, right = _add_salt(left, right, _salt_count(on, hot_keys), "_left_salt")
    return join_on(left, right, [*on, "_left_salt"], how, null_safe=null_safe).drop(
        "_left_salt"
    )


def compute_salt_grids(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> dict[int, tuple[int, int]]:
    """Map the hash of each key that exceeds one slice of the join's cost to its left and right split counts.

    Both sides are counted exactly, in one pass. A key's cost is its output rows plus its input rows. Its grid has about
    one cell per slice of that cost and is shaped to minimize replication. The result has at most one key per slice.
    """
    key = xxhash64(*on).alias("key")
    cost = col("left").cast("double") * col("right") + col("left") + col("right")
    stats_df = count_occurrences(
        {"left": left.select(key), "right": right.select(key)}
    ).withColumn("work", cost)
    cost_per_slice = stats_df.agg(F.sum("work")).scalar() / get_slice_count(
        left.sparkSession
    )
    cells = col("work") / greatest(cost_per_slice, lit(SAMPLED_ROWS_PER_SLICE))
    grids = {}
    for key_hash, left_count, right_count, num_cells in (
        stats_df.withColumn("work", cells).where("work > 1").collect()
    ):
        left_splits = max(
            math.ceil(
                min(math.sqrt(num_cells * left_count / max(right_count, 1)), num_cells)
            ),
            1,
        )
        grids[key_hash] = left_splits, math.ceil(num_cells / left_splits)
    return grids


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that spans more than one slice of ``df`` to its estimated slice count.

    The number of hot keys is bounded by the number of slices.
    """
    sample_df = sample_slices(df.select(xxhash64(*on).alias("key")))
    counts_df = (
        sample_df.groupBy("key").count().where(col("count") > SAMPLED_ROWS_PER_SLICE)
    )
    return {
        key: math.ceil(count / SAMPLED_ROWS_PER_SLICE)
        for key, count in counts_df.collect()
    }


def rebalance(df: DataFrame, on: Sequence[str], num_partitions: int) -> DataFrame:
    """Repartition by key, salting hot keys across partitions while keeping the rows of other keys co-located."""
    is_hot = xxhash64(*on).isin(list(find_hot_keys(df, on)))
    salted_df = df.withColumn(
        "_salt",
        _row_salt(df, when(is_hot, num_partitions * num_partitions).otherwise(1)),
    )
    return salted_df.repartition(num_partitions, *on, "_salt").drop("_salt")


def _grid_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    right = right if null_safe else right.where(all_not_null(*on))
    grids = compute_salt_grids(left, right, on)
    if not grids:
        return join_on(left, right, on, how, null_safe=null_safe)

    left_splits, right_splits = (
        {key: grid[side] for key, grid in grids.items()} for side in (0, 1)
    )
    salt_cols = ["_left_salt", "_other_salt"]
    num_tasks = get_task_count(left.sparkSession)
    salted_left, salted_right = _add_salt(
        left, right, _salt_count(on, left_splits), salt_cols[0]
    )
    salted_right, salted_left = _add_salt(
        salted_right, salted_left, _salt_count(on, right_splits), salt_cols[1]
    )
    # Use an explicit partition count, or AQE would coalesce the grid cells because their inputs are small.
    salted_left, salted_right = (
        df.repartition(num_tasks, *on, *salt_cols) for df in (salted_left, salted_right)
    )
    if how == "inner" or max(right_splits.values()) == 1:
        return join_on(
            salted_left, salted_right, [*on, *salt_cols], how, null_safe=null_safe
        ).drop(*salt_cols)
    # A replicated left row may match in one cell but not another, so unmatched rows need a separate anti join.
    matched = join_on(
        salted_left, salted_right, [*on, *salt_cols], null_safe=null_safe
    ).drop(*salt_cols)
    cells = {key: math.prod(grid) for key, grid in grids.items()}
    unmatched = salted_join(
        left,
        right.select(*on).distinct(),
        on,
        "left_anti",
        null_safe=null_safe,
        known_hot=cells,
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def _salt_count(on: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the salt count for each row's key, rounded up to a power of two so only a few set lookups are needed."""
    keys_by_salt_count = defaultdict(list)
    for key, num_slices in hot_keys.items():
        keys_by_salt_count[1 << (num_slices - 1).bit_length()].append(key)
    cases = [
        when(xxhash64(*on).isin(keys), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    ]
    return coalesce(*cases, lit(1))


def _row_salt(df: DataFrame, num_salts: Column) -> Column:
    """Return a salt that is stable across task retries. Hashing the partition ID spreads out duplicate rows."""
    return when(
        num_salts > 1, pmod(F.hash(*df.columns, spark_partition_id()), num_salts)
    ).otherwise(0)


def _add_salt(
    split_df: DataFrame, replicated_df: DataFrame, num_salts: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    return (
        split_df.withColumn(salt_col, _row_salt(split_df, num_salts)),
        replicated_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )
