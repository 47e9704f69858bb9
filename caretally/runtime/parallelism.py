"""Helpers for sizing partitions, sampling data to choose partition boundaries, and running concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_SLICES = 8192
SLICES_PER_TASK = 4
SAMPLED_ROWS_PER_SLICE = 32
MAX_CONCURRENT_JOBS = 8
ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the number of slices used to estimate load: ``SLICES_PER_TASK`` per task, capped at ``MAX_SLICES``."""
    return min(SLICES_PER_TASK * get_task_count(spark), MAX_SLICES)


def sample_slices(df: DataFrame) -> DataFrame:
    """Sample approximately ``SAMPLED_ROWS_PER_SLICE`` rows per slice of the input.

    The slice count is capped at ``MAX_SLICES``, so the sample size is bounded regardless of the input size.
    The sample only affects how rows are assigned to tasks, never the result.
    """
    sample_size = get_slice_count(df.sparkSession) * SAMPLED_ROWS_PER_SLICE
    return df.sample(sample_size / max(df.count(), sample_size), seed=0)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores before expensive per-row work, if it is too small for a parallel scan.

    A table with at least one file per core, or larger than one row group, is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        estimate_size_bytes(df) <= ROW_GROUP_BYTES and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if is_small else df


def run_concurrently(
    actions: Iterable[Callable[[], T]], spark: SparkSession
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
