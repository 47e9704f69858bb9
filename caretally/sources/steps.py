"""Checkpointing for jobs that write several tables in sequence and resume after a failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from caretally.runtime.filesystem import (
    list_child_names,
    is_write_complete,
    make_folder,
)
from caretally.sources.parquet import read_with_same_schema, write_table

log = logging.getLogger(__name__)


class ResumableSteps:
    """Track a job's output tables, listed in write order, so that an interrupted run can resume.

    A resumed run reuses the tables before the first incomplete one and writes the rest. After a successful run, all
    tables are rewritten, so a rerun never returns stale results. Each run records a completion marker per table
    under ``_runs``, because a complete table could also be left over from the previous run.
    """

    def __init__(self, spark: SparkSession, folder: str, table_names: Sequence[str]):
        run_id = max(map(int, list_child_names(spark, f"{folder}/_runs")), default=1)
        completed_tables = list_child_names(spark, f"{folder}/_runs/{run_id}")
        if table_names[-1] in completed_tables:
            run_id, completed_tables = run_id + 1, []
        self._folder = folder
        self._ticks = f"{folder}/_runs/{run_id}"
        self._kept = set(
            takewhile(
                lambda name: name in completed_tables
                and is_write_complete(spark, f"{folder}/{name}"),
                table_names,
            )
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        write: Callable[[DataFrame, str], DataFrame] = write_table,
    ) -> DataFrame:
        """Write ``df`` as the named table, unless the interrupted run already completed it, and return the table."""
        path = f"{self._folder}/{name}"
        if name in self._kept:
            log.info("Keeping %s from the interrupted run", path)
            return read_with_same_schema(df, path)
        written_df = write(df, path)
        make_folder(df.sparkSession, f"{self._ticks}/{name}")
        return written_df
