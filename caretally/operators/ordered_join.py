"""A many-to-many join that produces sorted output without shuffling the joined rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, least, lit, xxhash64

from caretally.operators.joins import can_broadcast, salted_join
from caretally.operators.windows import SplitWindow
from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import stage


def ordered_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_order: Sequence[str],
    right_order: Sequence[str],
) -> DataFrame:
    """Return the inner join, sorted ascending by ``left_order`` and then by ``right_order``.

    ``left_order`` must uniquely identify each left row. The left side is range-partitioned before the join, one range
    per task. If the right side is too large to broadcast, the ranges are balanced by output row count and each receives
    the right rows for its keys. This also distributes keys with few input rows but high fan-out across tasks.
    """
    num_tasks = get_task_count(left.sparkSession)
    if can_broadcast(right):
        joined_df = left.repartitionByRange(num_tasks, *left_order).join(
            broadcast(right), list(on)
        )
        return joined_df.sortWithinPartitions(*left_order, *right_order)

    # Stage the counts so that both sides come directly from a shuffle, which lets AQE split skewed partitions.
    weighted_df = stage(
        left.join(stage(right.groupBy(*on).agg(count("*").alias("_pairs"))), list(on))
    )
    total_pairs = weighted_df.agg(F.sum("_pairs")).first()[0] or 1
    cumulative_df = (
        SplitWindow.over(weighted_df, [], left_order)
        .running_sum("_so_far", "_pairs")
        .result()
    )
    fraction = (col("_so_far") - col("_pairs")) / total_pairs
    left_df = stage(
        cumulative_df.select(
            *left.columns,
            least(fraction * num_tasks, lit(num_tasks - 1)).cast("int").alias("_range"),
        )
    )
    key_ranges_df = stage(left_df.select(*on, "_range").distinct())
    hot_keys = (
        key_ranges_df.groupBy(xxhash64(*on))
        .count()
        .where("count > 1")
        .orderBy(desc("count"))
        .take(num_tasks)
    )
    right_df = salted_join(right, key_ranges_df, on, known_hot=dict(hot_keys))
    # Co-partition both sides so that partition n holds range n. The join preserves this partitioning.
    left_df, right_df = (
        df.repartitionById(num_tasks, "_range") for df in (left_df, right_df)
    )
    joined_df = left_df.join(right_df.hint("merge"), [*on, "_range"]).drop("_range")
    return joined_df.sortWithinPartitions(*left_order, *right_order)
