"""Cube aggregation with an exact distinct count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, getbit, lit, when

from caretally.runtime.parallelism import get_task_count
from caretally.runtime.workspace import stage

COPIES_PER_TASK = 1_000_000


def cube_with_distinct(
    totals_df: DataFrame,
    dimensions: Sequence[str],
    distinct_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """For every grouping set, sum ``sum_cols`` and count distinct non-null values as ``<distinct_col>_count``.

    ``totals_df`` must be pre-aggregated by ``distinct_col`` and the dimensions, which bounds the rows per hot key.
    ``rolled_up`` is the grouping set's ``grouping_id``.

    ``cube`` with ``count_distinct`` shuffles each value once per grouping set. Partitioning by ``distinct_col`` lets
    rows be exploded and deduplicated locally, so only the cell totals are shuffled afterwards. Partitions are sized
    by the exploded row count, because Spark would otherwise size them by the much smaller shuffle input.
    """
    staged_df = stage(totals_df)
    grouping_ids = list(range(1 << len(dimensions)))
    num_partitions = max(
        get_task_count(totals_df.sparkSession),
        math.ceil(staged_df.count() * len(grouping_ids) / COPIES_PER_TASK),
    )
    exploded_df = staged_df.repartition(num_partitions, distinct_col).withColumn(
        "rolled_up", explode(lit(grouping_ids))
    )
    grouping_sets_df = exploded_df.withColumns(
        {
            name: when(getbit("rolled_up", lit(bit)) == 0, col(name))
            for bit, name in enumerate(reversed(dimensions))
        }
    )
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    per_value_df = grouping_sets_df.groupBy("rolled_up", *dimensions, distinct_col).agg(
        *sum_exprs
    )
    return per_value_df.groupBy("rolled_up", *dimensions).agg(
        *sum_exprs, count(distinct_col).alias(f"{distinct_col}_count")
    )
