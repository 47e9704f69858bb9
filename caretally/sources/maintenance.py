"""Parquet table maintenance: write modes, backfills and compaction."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caretally.runtime.filesystem import (
    list_child_names,
    get_folder_size,
    resolve_hadoop_path,
)
from caretally.sources.parquet import repartition_for_write, write_table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024


def try_write(df: DataFrame, folder: str, mode: str) -> bool:
    """Write in ``append``, ``overwrite``, ``ignore`` or ``error`` mode. Return False if ``error`` finds the path exists."""
    try:
        df.write.parquet(folder, mode=mode)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        log.warning("Nothing was written to %s, which already holds data", folder)
        return False
    return True


def overwrite_day_partitions(
    df: DataFrame,
    folder: str,
    day_column: str,
    row_key: str,
    first_day: date,
    last_day: date = date.max,
    *,
    empty_missing_days: bool = False,
) -> None:
    """Overwrite the daily partitions in an inclusive date range, leaving all other partitions unchanged.

    An existing partition in the range with no replacement rows usually indicates data loss in the source, so it is
    truncated only if ``empty_missing_days`` is set.

    Raises:
        ValueError: If a row is outside the range, or a partition would be truncated without ``empty_missing_days``.
            Raised before anything is written.
    """
    incoming_days = {row[0] for row in df.select(day_column).distinct().collect()}
    if out_of_range_days := sorted(
        str(day)
        for day in incoming_days
        if day is None or not first_day <= day <= last_day
    ):
        raise ValueError(
            f"Replacement rows lie outside {first_day} to {last_day}: {', '.join(out_of_range_days)}."
        )
    prefix = f"{day_column}="
    existing_days = {
        name.removeprefix(prefix)
        for name in list_child_names(df.sparkSession, folder)
        if name.startswith(prefix)
    }
    existing_days_in_range = {
        day
        for day in existing_days
        if first_day.isoformat() <= day <= last_day.isoformat()
    }
    missing_days = sorted(
        existing_days_in_range - {day.isoformat() for day in incoming_days}
    )
    if missing_days and not empty_missing_days:
        raise ValueError(
            f"Stored days have no replacement rows: {', '.join(missing_days)}."
        )

    writer = repartition_for_write(df, day_column, row_key).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder, mode="overwrite", partitionBy=day_column)
    for day in missing_days:
        write_table(df.drop(day_column).limit(0), f"{folder}/{prefix}{day}")


@dataclass(frozen=True)
class CompactionReport:
    """A table's data file count and total size before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    schema: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> CompactionReport:
    """Compact the small files in ``source`` into files of about the target size in ``target``, preserving every row.

    The source is not modified, so readers can keep using it until they switch to the target.
    """
    source_path, target_path = (
        f"{resolve_hadoop_path(spark, folder)[1].toString()}/"
        for folder in (source, target)
    )
    if source_path.startswith(target_path) or target_path.startswith(source_path):
        raise ValueError(
            "The compacted table needs a folder apart from the small files."
        )
    source_size = get_folder_size(spark, source)
    num_files = max(1, math.ceil(source_size.size_bytes / target_file_bytes))
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(source)
    # Coalescing avoids a shuffle, but limits read parallelism to the number of output files.
    should_coalesce = (
        spark.sparkContext.defaultParallelism <= num_files <= df.rdd.getNumPartitions()
    )
    write_table(
        df.coalesce(num_files) if should_coalesce else df.repartition(num_files), target
    )
    report = CompactionReport(*source_size, *get_folder_size(spark, target))
    log.info("Compacted %s into %s: %s", source, target, report)
    return report
